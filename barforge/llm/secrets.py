"""Secret scans: credential patterns and windows of high Shannon entropy.

Three patterns give the base findings. Beside them, long runs of characters
that are used in keys are scanned with a sliding window: the window's character
counts are updated by the one that enters and the one that leaves, so its
entropy costs the same at any run length. A run whose entropy reaches the limit
of its character class is reported unless the allow list explains it or it
reads like plain words.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of finding, in the order that ties at one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

#: Character classes of candidates, from narrow to wide, with the entropy (bits a character) a window must reach:
#: what 99 % of windows reach that are drawn at random from the class's letters and digits.
CLASSES = (
    (re.compile(r"[0-9/_=+-]+"), math.inf),
    (re.compile(r"[0-9a-f/_=+-]+|[0-9A-F/_=+-]+"), 2.87),
    (re.compile(r"[a-z/_=+-]+|[A-Z/_=+-]+"), 3.2),
    (re.compile(r"[0-9a-z/_=+-]+|[0-9A-Z/_=+-]+"), 3.34),
    (re.compile(r"[A-Za-z/_=+-]+"), 3.54),
    (re.compile(r".+"), 3.64),
)

#: What looks random but is no secret: UUIDs, dates with times and numbers with exponents. Plain words are told by their letter pairs.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|\d{4}-\d\d-\d\dT?[\d-]*|[\d_]+[eE][+-]?\d+")

#: Letter pairs that make up most of English, French, German and Spanish words, and a quarter of all pairs.
PAIRS = (
    "ab ac ad ai al am an ap ar as at au be bj bl br ca ce ch ci ck cl co ct da de di do ea ec ed ee ef ei el em en ep er es et eu ex fa fi fo fr ft fu ga "
    "ge gi go gt gu ha he hi hl ho hr ht ic id ie ig il im in io ir is it iv je ke la le lf li ll lo ls lt lu ly ma me mi mo mp na nc nd ne ng ni no ns nt "
    "ob oc od ol om on op or os ot ou ow pa pe pl po pr pt qu ra rd re rg ri rm rn ro rr rs rt ru ry sa sc se si so sp ss st su ta te th ti tl to tr ts tt "
    "tu ty tz ue ui ul um un ur us ut va ve vo wa we wh wi xt yp yt ze zu "
).split()
COMMON = frozenset(form for p in PAIRS for form in (p, p.title(), p.upper()))

_TERMS = [0.0] + [c / WINDOW * math.log2(c / WINDOW) for c in range(1, WINDOW + 1)]


def peak_entropy(run: str) -> float:
    """The largest Shannon entropy, in bits a character, of any window of the run that is not made of plain words.

    A window is when half of its pairs of neighbours are common in words; pairs
    of digits and pairs with a separator do not count.
    """
    pairs = [run[i : i + 2] for i in range(len(run) - 1)]
    signs = [0 if not p.isalnum() or p.isdigit() else -1 if p in COMMON else 1 for p in pairs]
    unlike = list(accumulate(signs, initial=0))
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[c] = n + 1
        if i >= WINDOW - 1:
            if unlike[i] > unlike[i - WINDOW + 1]:
                best = max(best, -total)
            old = run[i - WINDOW + 1]
            n = counts[old]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[old] = n - 1
    return best


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern findings, by start, then kind; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def entropy_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """High-entropy runs that no known finding, given by start, overlaps."""
    starts = [start for start, _, _ in known]
    ends = list(accumulate((end for _, _, end in known), max))
    found = []
    for m in CANDIDATE.finditer(text):
        run = m[0]
        limit = next(limit for shape, limit in CLASSES if shape.fullmatch(run))
        if limit == math.inf or ALLOWED.fullmatch(run) or peak_entropy(run) < limit:
            continue
        before = bisect_left(starts, m.end())
        if not before or ends[before - 1] <= m.start():
            found.append((m.start(), 3, m.end()))
    return found


def scan(text: str | None) -> tuple[int, int, int, str, str]:
    """Counts of the three pattern kinds, the digest of their spans, and all spans as text."""
    base = base_spans(text) if text else []
    listed = lambda spans: ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)
    every = sorted(base + entropy_spans(text, base)) if text else []
    counts = [sum(k == kind for _, k, _ in base) for kind in range(3)]
    return *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(every)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` with the secrets found in each whole text; one row per row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the pattern findings,
    ``base_sha256`` is the digest of their ``kind:start:end`` list and
    ``spans`` lists all findings, those by entropy included. Positions count
    code points. A null or empty text has no findings: counts 0 and an empty
    list. Other columns of ``docs`` are not carried.
    """

    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t) for t in texts], columns=names)

    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    kind = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", F.pandas_udf(scanned, kind)(F.col(text)).alias("_found")).select("doc_id", "_found.*")
