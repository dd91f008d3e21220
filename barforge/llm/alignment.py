"""Alignment of the tokens that two tokenizers give for the same texts.

Both token sequences cover the same bytes. Where a token of each ends at the
same byte, the text can be cut; the tokens between two cuts form a group. The
byte positions at which tokens end are compared by **diagonal run skipping**:

* In a one-to-one stretch the end arrays are equal at a constant index shift.
  Its length is probed exponentially, one comparison of whole slices a probe,
  and then halved down to the first difference.
* Where the ends differ, both sequences are walked token by token until they
  meet again. That gives the irregular group's links, and the shift from there on.

Two tokens are linked when their byte ranges overlap. How often each pair of ids
is linked in the whole corpus tells which token of one vocabulary usually stands
for one of the other.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.packing import PATTERN, byte_alphabet
from barforge.llm.tokens import SPACE_MARK, load_model
from barforge.session import staged

#: Id pairs whose counts are sent to the executors at a time.
PAIRS = 2_000_000

_aligners: dict[int, Aligner] = {}


class Vocabulary:
    """A tokenizer with the bytes that each of its ids stands for."""

    def __init__(self, encode: Callable[[str], list[int]], spelling: list[bytes]):
        self.encode, self.spelling = encode, spelling
        self.sizes = np.array([len(s) for s in spelling], np.int64)

    def ids(self, text: str) -> np.ndarray | None:
        """Ids of the text led by a space, or null where their bytes differ from it."""
        ids = self.encode(text)
        spelt = b"".join(map(self.spelling.__getitem__, ids)) == b" " + text.encode("utf-8", "replace")
        return np.array(ids, np.int64) if spelt else None


def byte_vocabulary(tokenizer: bytes) -> Vocabulary:
    """A byte-level BPE ``tokenizer.json``; special strings are plain text."""
    import tiktoken

    spec = json.loads(tokenizer)
    byte_of = byte_alphabet()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    spelling = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelling[i] = token
    return Vocabulary(lambda text: bpe.encode_ordinary(" " + text), spelling)


def piece_vocabulary(model: bytes) -> Vocabulary:
    """A SentencePiece model that puts a space before what it encodes."""
    sp = load_model(model)

    def spell(i: int) -> bytes:
        piece = sp.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if sp.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    return Vocabulary(sp.encode, [spell(i) for i in range(sp.get_piece_size())])


def stretch(a: bytes, b: bytes, at: int, to: int) -> int:
    """How many 8-byte ends from byte ``at`` of ``a`` and ``to`` of ``b`` on are equal one to one, the first being so."""
    done, step, most = 8, 16, min(len(a) - at, len(b) - to)
    while done < most and a[at + done : at + done + step] == b[to + done : to + done + step]:
        done += step
        step *= 2
    while step > 8 and done < most:
        step //= 2
        if a[at + done : at + done + step] == b[to + done : to + done + step]:
            done += step
    return min(done, most) // 8


def irregular_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked tokens outside one-to-one stretches, in order."""
    a, b = ends_a.tobytes(), ends_b.tobytes()
    at_a, at_b = ends_a.tolist(), ends_b.tolist()
    i = j = 0
    links_a: list[int] = []
    links_b: list[int] = []
    while i < len(at_a):
        x, y = at_a[i], at_b[j]
        if x == y:
            run = stretch(a, b, 8 * i, 8 * j)
            i += run
            j += run
            continue
        while x != y:
            links_a.append(i)
            links_b.append(j)
            if x < y:
                i += 1
                x = at_a[i]
            else:
                j += 1
                y = at_b[j]
        links_a.append(i)
        links_b.append(j)
        i += 1
        j += 1
    return np.array(links_a, np.int64), np.array(links_b, np.int64)


class Aligner:
    """Aligns the tokens of two vocabularies, the second of which counts pairs of ids."""

    def __init__(self, tokenizer: bytes, model: bytes):
        self.first, self.second = byte_vocabulary(tokenizer), piece_vocabulary(model)
        self.width = len(self.second.spelling)
        names = range(max(len(self.first.spelling), self.width))
        # An id and what follows it: another id of its side, the other side, or the next group.
        self.written = [f"{i}{mark}" for i in names for mark in ",|;"]

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of each side, groups, links, the groups' digest, and the linked id pairs with their numbers."""
        a = self.first.ids(text) if text else None
        b = self.second.ids(text) if text else None
        if a is None or b is None:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends_a, ends_b = self.first.sizes[a].cumsum(), self.second.sizes[b].cumsum()
        odd_a, odd_b = irregular_links(ends_a, ends_b)
        last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
        even_a, even_b = last_a.copy(), last_b.copy()
        last_a[odd_a] = last_b[odd_b] = even_a[odd_a] = even_b[odd_b] = False
        met = ends_a[odd_a] == ends_b[odd_b]
        last_a[odd_a[met]] = last_b[odd_b[met]] = True

        # Written group by group, each with the ids of the first side before those of the second.
        cuts_a, cuts_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + np.append(0, cuts_b)[last_a.cumsum() - last_a]] = 3 * a + last_a
        marks[np.arange(len(b)) + cuts_a[last_b.cumsum() - last_b]] = 3 * b + 2 * last_b
        groups = "".join(map(self.written.__getitem__, marks.tolist()))
        digest = hashlib.sha256(groups[:-1].encode()).hexdigest()

        pairs = np.concatenate([a[even_a] * self.width + b[even_b], a[odd_a] * self.width + b[odd_b]])
        pairs, numbers = np.unique(pairs, return_counts=True)
        return len(a), len(b), int(last_a.sum()), int(numbers.sum()), digest, pairs, numbers


def _looked_up(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the counts of the pairs in ``counts`` to ``n_best`` and ``count_sum``."""
    table = counts.toArrow()
    if not table.num_rows:
        return aligned
    pair, count, best = (table[c].to_numpy() for c in ("pair", "count", "best"))
    order = np.argsort(pair)
    shared = aligned.sparkSession.sparkContext.broadcast((pair[order], count[order], best[order].astype(np.int64)))

    def looked_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pair, count, best = shared.value
        for pairs, numbers in batches:
            ends = pairs.map(len).to_numpy(np.int64).cumsum()
            joined = np.concatenate([*pairs, np.zeros(0, np.int64)]).astype(np.int64)
            times = np.concatenate([*numbers, np.zeros(0, np.int64)]).astype(np.int64)
            at = np.minimum(np.searchsorted(pair, joined), len(pair) - 1)
            times = np.where(pair[at] == joined, times, 0)
            sums = {}
            for name, values in (("best", times * best[at]), ("sum", times * count[at])):
                total = np.concatenate([[0], values.cumsum()])
                sums[name] = np.diff(total[np.concatenate([[0], ends])])
            yield pd.DataFrame(sums)

    found = aligned.withColumn("_f", F.pandas_udf(looked_up, "best long, sum long")("pairs", "numbers"))
    added = {"n_best": F.col("n_best") + F.col("_f.best"), "count_sum": F.col("count_sum") + F.col("_f.sum")}
    return found.withColumns(added).drop("_f")


def align_tokens(docs: DataFrame, tokenizer: bytes, model: bytes, block: int = PAIRS) -> DataFrame:
    """Align both tokenizers' tokens of every text; one row per row of ``docs``.

    ``tokenizer`` holds the bytes of a byte-level BPE ``tokenizer.json``, which
    encodes the text led by a space, and ``model`` those of a SentencePiece
    model, which adds that space itself. Special strings are plain text.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is linked as often in the whole
    table as any pair with the same second id), ``count_sum`` (how often the
    links' pairs are linked in the whole table, summed) and ``groups_sha256``,
    the digest of the groups written as ``a1,a2|b1;a3|b2,b3``. Null and empty
    texts, and those that either tokenizer does not spell byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows count each; other columns
    of ``docs`` are not carried.

    The counts of at most ``block`` pairs are sent to the executors at a time;
    more pairs take more passes over the aligned rows, not more memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "numbers"]

    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        key = hash(shared.value)
        aligner = _aligners.get(key) or _aligners.setdefault(key, Aligner(*shared.value))
        for texts in batches:
            yield pd.DataFrame([aligner.align(t) for t in texts], columns=columns)

    kind = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, numbers array<long>"
    rows = docs.select("doc_id", F.pandas_udf(aligned, kind)("text").alias("_a")).select("doc_id", "_a.*")
    rows = staged(rows, "aligned")
    second = F.col("pair") % load_model(model).get_piece_size()
    counts = rows.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("numbers").alias("number"))))
    counts = counts.groupBy("pair").agg(F.sum("number").alias("count"))
    # A second id has as many pairs as the first vocabulary has entries, at most.
    highest = F.max("count").over(Window.partitionBy(second))
    counts = staged(counts.withColumn("best", F.col("count") == highest), "pair-counts")

    out = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    blocks = -(-counts.count() // block)
    for k in range(blocks):
        out = _looked_up(out, counts.where(F.pmod("pair", F.lit(blocks)) == k))
        if k + 1 < blocks:
            out = staged(out, "aligned")
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
