"""URL filters: fixed rules, then a naive Bayes model over segmented host names.

Host names run words together. They are split by the most probable sequence of
words (Viterbi over word frequencies, which are counted from the pages' own
text), and a multinomial naive Bayes model scores the words of host and path.
It learns from the urls that the rules decide, so it carries their judgement
over to urls that no rule fits. Each rule votes once for every word that it
meets, however many urls it decides, so a busy site speaks no louder than a
quiet one and verdicts stay the same when the table grows.

All counts stay in tables. Hosts and paths are segmented and scored once each,
and are joined only with the words that they can hold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import staged

#: Longest word that a host name is split into.
WORD_CHARS = 20

#: Odds of blocking a url that no rule fits before its words are known. Rules are written for chosen
#: cases, so how often they block says nothing about other urls.
PRIOR_ODDS = 0.1

#: Host words that speak for blocking without being seen, and how many times as common among blocked urls
#: as among allowed ones each of them counts, whatever the number of urls.
SUSPECT = ("adult", "bet", "betting", "casino", "crack", "gambling", "loan", "pills", "porn", "poker", "sex", "spam", "torrent", "viagra", "warez", "xxx")
SUSPECT_FACTOR = 100

#: Votes of a rule for the words of the hosts and of the paths it fits. One that judges whole hosts says much
#: about their names; one for a path says little about them and more about the path's other words.
HOST_RULE_VOTES = {"host": 40.0, "path": 0.1}
PATH_RULE_VOTES = {"host": 0.1, "path": 1.0}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), pattern, k) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


class Rules:
    """Looks up the longest rule that fits a url; each rule is (verdict, host, path)."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_host: dict[str, list[tuple[int, str, str, str]]] = {}
        for verdict, host, path in rules:
            self.by_host.setdefault(host, []).append((len(host + path), path, host + path, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        best = None
        while host:
            for size, start, name, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and (best is None or size > best[0]):
                    best = size, name, verdict
            host = host.partition(".")[2]
        return best and best[1:]


class Segmenter(dict):
    """Words of a host label, by the most probable split; unknown stretches cost more than any word."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        """``counts`` may leave out words that no label holds when ``total`` gives the sum over all words."""
        super().__init__()
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total) + 1

    def __missing__(self, label: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(label) + 1):
            options = []
            for start in range(max(0, end - WORD_CHARS), end):
                # An unknown stretch costs by its length, so it is no way around known words.
                cost = self.cost.get(label[start:end], self.unknown + 4 * (end - start))
                options.append((best[start][0] + cost, start))
            best.append(min(options))
        words, end = [], len(label)
        while end:
            start = best[end][1]
            words.append(label[start:end])
            end = start
        self[label] = words[::-1]
        return self[label]


def path_words(path: str) -> list[str]:
    """Words of a path, lower-cased; every number is the word ``0``."""
    return ["0" if w[0].isdigit() else w for w in re.findall(r"[^\W\d_]+|\d+", path.lower())]


def host_parts(host: str) -> list[str]:
    """Stretches of letters in a host without its top-level domain; every other stretch is ``0``."""
    parts = [p for label in host.split(".")[:-1] for p in re.findall("[a-z]+|[0-9]+|[^a-z0-9-]+", label)]
    return [p if p.isalpha() else "0" for p in parts]


def listed(split: Callable[[str], list[str]], column: str) -> Column:
    """``split`` of every value of a text column."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([split(t) for t in texts], dtype=object)

    return F.pandas_udf(each, "array<string>")(column)


def log_odds(block: Column, n: Column, share: Column) -> Column:
    """What a word with ``n`` votes, ``block`` of them for blocking, says for blocking when ``share`` of all votes do.

    Both classes are compared with the number expected by the share, each plus one, so a
    word that few rules meet, or that is judged like all others, says little.
    """
    return F.log((block + 1) / (n * share + 1)) - F.log((n - block + 1) / (n * (1 - share) + 1))


def word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``count`` for every word of the pages' text that a host name may be split into."""
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>|&\w+;", " "))
    words = pages.select(F.explode(F.split(text, "[^a-z]+")).alias("word"))
    return words.where(F.length("word").between(1, WORD_CHARS)).groupBy("word").count()


def segmented(parts: DataFrame, words: DataFrame) -> DataFrame:
    """``part`` and the ``words`` that it is split into, for every distinct ``part``."""
    total = words.agg(F.sum("count")).first()[0] or 0
    parts = parts.select("part").distinct()
    starts = parts.select("part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(WORD_CHARS), F.length("part") - F.col("start") + 1))
    spelled = starts.select("part", "start", F.explode(sizes).alias("size"))
    spelled = spelled.select("part", F.substring("part", F.col("start"), F.col("size")).alias("word")).distinct()
    known = spelled.join(words, "word").groupBy("part")
    known = known.agg(F.collect_list("word").alias("known"), F.collect_list("count").alias("counts"))

    def split(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([Segmenter({} if w is None else dict(zip(w, n, strict=True)), total)[p] for p, w, n in zip(*batch, strict=True)], dtype=object)

    return parts.join(known, "part", "left").select("part", F.pandas_udf(split, "array<string>")("part", "known", "counts").alias("words"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], words: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for every row of ``pages``.

    ``rules`` are (``"allow"`` or ``"block"``, host, path). A rule fits its host
    and all subdomains when the path starts with the rule's; the longest one
    wins and ``rule`` names it. Where none fits, ``rule`` is null and the model
    decides: ``block`` when ``block_score``, its log odds, is above 0. A url
    without tokens, such as a null one, is allowed. ``words`` replaces the
    pages' own :func:`word_counts`.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    shared = pages.sparkSession.sparkContext.broadcast(list(rules))

    def ruled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = Rules(shared.value)
        for hosts, paths in batches:
            rows = [known.find(h, p) or (None, None) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(rows, columns=["rule", "verdict"])

    urls = urls.select("*", F.pandas_udf(ruled, "rule string, verdict string")("host", "path").alias("r"))
    urls = staged(urls.select("page_id", "host", "path", "r.*"), "urls")

    # Words that path rules test are left out: they say where a rule applies, not what else to block.
    tested = {"host": set(), "path": set()}
    for _, host_name, start in rules:
        if start.strip("/"):
            tested["host"].update(host_parts(host_name))
            tested["path"].update(path_words(start))
    parts = staged(urls.select("host").distinct().select("host", F.explode(listed(host_parts, "host")).alias("part")), "host-parts")
    split = segmented(parts, staged(word_counts(pages), "words") if words is None else words)
    hosts = parts.join(split, "part").select("host", F.explode("words").alias("word"))
    paths = urls.select("path").distinct().select("path", F.explode(listed(path_words, "path")).alias("word"))

    def scores(found: DataFrame, key: str) -> DataFrame:
        """Sum of the log odds of each key's words; decimals add up alike in any order."""
        found = staged(found.where(~F.col("word").isin(sorted(tested[key]))), "url-words")
        judged = urls.where("rule is not null").select(key, "rule", "verdict").distinct()
        votes = F.when(F.col("rule").rlike("^[^/]*/?$"), HOST_RULE_VOTES[key]).otherwise(PATH_RULE_VOTES[key])
        met = found.join(judged, key).select("word", "rule", "verdict").distinct().withColumn("votes", votes)
        blocked = F.coalesce(F.sum(F.when(F.col("verdict") == "block", F.col("votes"))), F.lit(0.0)).alias("block")
        counts = staged(met.groupBy("word").agg(blocked, F.sum("votes").alias("n")), "votes")
        block, n = counts.agg(F.sum("block"), F.sum("n")).first()
        odds = log_odds(F.coalesce("block", F.lit(0.0)), F.coalesce("n", F.lit(0.0)), F.lit((block or 0) / (n or 1)))
        if key == "host":
            odds += F.when(F.col("word").isin(*SUSPECT), math.log(SUSPECT_FACTOR)).otherwise(0.0)
        known = found.select("word").distinct().join(counts, "word", "left").select("word", odds.cast("decimal(18,12)").alias("odds"))
        return found.join(known, "word").groupBy(key).agg(F.sum("odds").cast("double").alias(f"{key}_score"))

    urls = urls.join(scores(hosts, "host"), "host", "left").join(scores(paths, "path"), "path", "left")
    score = F.lit(math.log(PRIOR_ODDS)) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    judged = F.coalesce("verdict", F.when(score > 0, "block").otherwise("allow"))
    return urls.select("page_id", "host", "path", "rule", judged.alias("verdict"), score.alias("block_score"))
