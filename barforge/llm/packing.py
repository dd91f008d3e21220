"""Packing of tokenised documents into training sequences with little padding.

Every document becomes its token ids and an end id. Whole stretches of
``length`` ids fill sequences of their own. What is left of each document, the
tail, is cut into smaller pieces, and the pieces of a group of tails are dealt
into windows by Karmarkar-Karp multiway differencing: starting from one partial
partition per piece, the two with the largest imbalance are merged again and
again, the fullest window of one with the emptiest of the other, until one
partition is left whose windows are nearly equal. When a window comes out above
the capacity, the window count rises by one and the group is dealt again.

Each task packs the documents of its own partition, group by group, so nothing
is shuffled, no document's ids meet another task, and memory holds one group.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
import zlib
from bisect import insort
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Windows that one group of tails fills.
GROUP_WINDOWS = 256

#: Remembered words per Python worker, and the longest word that is remembered.
MEMO_WORDS = 500_000
MEMO_CHARS = 48

OUTPUT = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

_encoders: dict[int, WordEncoder] = {}


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level BPE vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder(dict):
    """Ids, as little-endian unsigned 32-bit integers, of a word led by one space.

    The split pattern starts a new word at every space before a visible
    character, so a text's ids are those of its space-led words joined.
    """

    def __init__(self, tokenizer: bytes):
        import tiktoken

        spec = json.loads(tokenizer)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = byte_alphabet()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        # Texts with white space after a space, or with a special string, are encoded whole.
        self.whole = re.compile("|".join([r" \s", " $", *map(re.escape, special)]))
        super().__init__()

    def __missing__(self, word: str) -> bytes:
        found = self.bpe.encode_ordinary(" " + word)
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.whole.search(text):
            return np.asarray(self.bpe.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.asarray(self.bpe.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


def difference(sizes: Sequence[int], k: int) -> list[list[int]]:
    """Deal pieces into ``k`` windows of nearly equal sums; returns each window's piece numbers."""
    # A partial partition is its windows as (sum, number of its first piece, pieces), smallest first.
    # One that still holds a single piece is that piece's number.
    heap: list[tuple] = [(-size, i, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1 or (heap and isinstance(heap[0][2], int)):
        _, i, windows = heapq.heappop(heap)
        if isinstance(windows, int):
            windows = [(0, -1, []) for _ in range(k - 1)] + [(sizes[i], i, [i])]
        if heap:
            _, j, others = heapq.heappop(heap)
            if isinstance(others, int):
                total, _, pieces = windows.pop(0)
                insort(windows, (total + sizes[j], j, [*pieces, j]), key=itemgetter(0, 1))
            else:
                paired = zip(windows, reversed(others), strict=True)
                windows = sorted(((a + b, max(m, n), x + y) for (a, m, x), (b, n, y) in paired), key=itemgetter(0, 1))
        heapq.heappush(heap, (windows[0][0] - windows[-1][0], i, windows))
    return [pieces for _, _, pieces in heap[0][2]] if heap else [[] for _ in range(k)]


def balanced_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """The fewest nearly equal windows, from the total's share upwards, that keep to ``capacity``."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, k)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return [w for w in windows if w]
        k += 1


def pack(docs: DataFrame, tokenizer: bytes, length: int = 1024, end_id: int = 0, text: str = "text") -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``length`` ids; one row per piece.

    ``tokenizer`` holds the bytes of a byte-level BPE ``tokenizer.json``; the
    ids are those its library gives without added special tokens, followed by
    ``end_id``. Returns ``doc_id`` and, for each piece, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in that sequence, gapless from 0. A null or
    empty text is one piece that holds the end id. Repeated rows are packed
    each on their own; other columns of ``docs`` are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    piece = max(1, length // 8)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(shared.value)
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(shared.value))
        end = np.asarray([end_id], "<u4").tobytes()
        # Ids of the partition's sequences: its number, then a running count.
        sequence = TaskContext.get().partitionId() << 33
        tails: list[tuple] = []
        waiting = 0
        # Windows that are not quite equal take one more than this; over a group, that is little padding.
        goal = GROUP_WINDOWS * length

        def close(tails: list[tuple]) -> list[tuple]:
            nonlocal sequence
            rows = []
            for window in balanced_windows([t[2] for t in tails], length):
                offset = 0
                for i in sorted(window):
                    rows.append((*tails[i], sequence, offset))
                    offset += tails[i][2]
                sequence += 1
            return rows

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, body in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(body) + end
                n = len(ids) // 4
                start = 0
                while start < n:
                    whole = n - start >= length
                    size = length if whole else min(piece, n - start, goal - waiting)
                    row = (doc_id, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), n)
                    start += size
                    if whole:
                        rows.append((*row, sequence, 0))
                        sequence += 1
                        continue
                    tails.append(row)
                    waiting += size
                    if waiting == goal:
                        rows += close(tails)
                        tails, waiting = [], 0
            yield pd.DataFrame(rows, columns=columns)
        if tails:
            yield pd.DataFrame(close(tails), columns=columns)

    columns = ["doc_id", *(c.split()[0] for c in OUTPUT.split(", "))]
    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return picked.mapInPandas(packed, f"doc_id long, {OUTPUT}")
