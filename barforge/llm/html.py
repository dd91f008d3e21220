"""Main text of web pages, with each site's own template removed.

Menus, footers, adverts and the like are known by their elements and class
names. What a site repeats beyond that is found from its pages: every element
subtree is hashed, Spark counts with how many different texts of its host each
one occurs, and subtrees with more than half of the host's texts are deleted.
Copies of a page count once, so an article is no template however often its
site repeats it.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import staged

#: Pages with different texts that a subtree must occur on to belong to a template, besides half of the host's.
MIN_PAGES = 10

#: Hosts with templates whose lists are sent to every task; with more of them the lists are shuffled.
BROADCAST_HOSTS = 20_000

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    # Only a quote at the start of a value encloses it.
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>"""
    r"""|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Elements whose start ends an open one of the same kind.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}

NOT_TEXT = frozenset("head nav footer aside form button select menu dialog svg object video audio canvas".split())

NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)


#: Elements that hold text themselves: a name with an advert's or a menu's word in it may speak of their content.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dl dt dd table tr td th figure figcaption".split())


@dataclass
class Element:
    """An open or closed element; ``parts`` holds its texts and children in page order.

    ``digest`` sums up its start tag, texts and children; closed inline elements have none.
    """

    tag: str
    digest: int = 0
    dropped: bool = False
    parts: list = field(default_factory=list)

    def take(self, value: int) -> None:
        self.digest = (self.digest * 0x9E3779B97F4A7C15 + value) % 2**63


def _is_dropped(tag: str, attributes: str, opened: Counter[str]) -> bool:
    if tag in NOT_TEXT:
        return True
    if tag == "header":
        return not (opened["article"] or opened["main"])
    if tag in ("html", "body", "main", "article") and "comment" not in attributes.lower():
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    if tag in TEXT_BLOCKS:
        return not NOT_TEXT_NAMES.isdisjoint(names.lower().split())
    return bool(names) and not NOT_TEXT_NAMES.isdisjoint(re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))


def parse(page: str) -> Element:
    """Element tree of a page; unclosed, misnested and cut-off elements end where browsers end them.

    Takes time in proportion to the page, however deep its elements are nested.
    """
    root = Element("")
    stack = [root]
    # Positions of open block elements in the stack, and how many elements of each kind are open.
    blocks = [0]
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        while len(stack) > depth:
            e = stack.pop()
            opened[e.tag] -= 1
            stack[-1].take(e.digest)
            if e.tag in INLINE:
                e.digest = 0
            else:
                blocks.pop()

    def add(text: str) -> None:
        stack[-1].parts.append(text)
        stack[-1].take(xxhash.xxh3_64_intdigest(text))

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if m["close"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag not in INLINE:
            # A paragraph ends where another block begins.
            if stack[blocks[-1]].tag == "p":
                close(blocks[-1])
            if opened[tag] and tag in SIBLINGS:
                for i in reversed(blocks):
                    if stack[i].tag in SIBLINGS[tag]:
                        break
                    if stack[i].tag == tag:
                        close(i)
                        break
        e = Element(tag, xxhash.xxh3_64_intdigest(m[0]) >> 1, _is_dropped(tag, m["attributes"], opened))
        stack[-1].parts.append(e)
        if tag in VOID or m["attributes"].endswith("/"):
            stack[-1].take(e.digest)
            e.digest = 0
            continue
        if tag not in INLINE:
            blocks.append(len(stack))
        stack.append(e)
        opened[tag] += 1
    if at < len(page):
        add(page[at:])
    close(1)
    root.digest = 0
    return root


def elements(root: Element) -> Iterator[Element]:
    """Every element that is not dropped, in page order."""
    todo = [root]
    while todo:
        e = todo.pop()
        if not e.dropped:
            yield e
            todo += [x for x in reversed(e.parts) if isinstance(x, Element)]


def subtree_hashes(root: Element) -> list[int]:
    """Distinct hashes of the block elements that hold text."""
    return list({e.digest for e in elements(root) if e.digest and e.tag not in ("html", "body", "article", "main")})


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """Text blocks of the page's articles, or of the whole page if it has none, without ``template`` subtrees."""
    for kind in ("article", "main"):
        tops = [e for e in elements(root) if e.tag == kind]
        if tops:
            root = Element("", parts=tops if kind == "main" else _outermost(root))
            break
    blocks: list[str] = []
    line: list[str] = []

    def flush() -> None:
        text = " ".join(entities.unescape("".join(line)).split())
        if text:
            blocks.append(text)
        line.clear()

    todo: list = [root]
    while todo:
        e = todo.pop()
        if isinstance(e, str):
            line.append(e)
        elif e is None:
            flush()
        elif e.tag == "br":
            line.append(" ")
        elif not e.dropped and e.digest not in template:
            if e.tag not in INLINE:
                flush()
                todo.append(None)
            todo += reversed(e.parts)
        elif e.tag not in INLINE:
            flush()
    flush()
    return "\n\n".join(blocks)


def _outermost(root: Element) -> list[Element]:
    found, todo = [], [root]
    while todo:
        e = todo.pop()
        if e.dropped:
            continue
        if e.tag == "article":
            found.append(e)
        else:
            todo += [x for x in reversed(e.parts) if isinstance(x, Element)]
    return found


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``template``: hashes of the subtrees on more than half, and at least ``min_pages``, of its pages with different texts."""

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            rows = []
            for root in map(parse, htmls.fillna("")):
                # A page without subtrees still counts as one of its host's.
                rows.append((xxhash.xxh3_64_intdigest(main_text(root)) >> 1, [0, *subtree_hashes(root)]))
            yield pd.DataFrame(rows, columns=["text", "subtrees"])

    hashes = F.pandas_udf(hashed, "text long, subtrees array<long>")("html")
    found = pages.select(host_of("url"), hashes.alias("page")).select("host", "page.text", F.explode("page.subtrees").alias("subtree"))
    counts = found.distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    sizes = counts.where("subtree = 0").select("host", F.col("n").alias("pages"))
    common = counts.where("subtree != 0").join(sizes, "host").where("2 * n > pages")
    return common.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def host_of(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "://([^/?#]*)", 1)).alias("host")


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    ``text`` holds the main text's blocks joined by an empty line; it is empty
    for a null or empty html and for pages without main text. Pages without a
    url share one empty host. Repeated rows give equal texts.
    """
    pages = pages.select("page_id", "url", "html")
    templates = staged(site_templates(pages, min_pages), "templates")

    def extracted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, lists in batches:
            yield pd.Series([main_text(parse(h or ""), frozenset(() if t is None else t)) for h, t in zip(htmls, lists, strict=True)], dtype=object)

    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    joined = pages.withColumn("host", host_of("url")).join(templates, "host", "left")
    text = F.pandas_udf(extracted, "string")("html", "template")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
