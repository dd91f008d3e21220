"""Exact duplicates, found by grouping equal texts, and an index of them on shared files.

Rows are grouped by a 64-bit hash and the whole text without white space, so
different texts with one hash stay apart. Copies are combined before they are
shuffled, so a text that makes up a third of all rows is dealt as one row per task.

The index has one entry per distinct text. A directory over the hash's leading
bits lays out its files: a bucket that is too full is split by the next bit, and
the directory doubles when that bit lies beyond its depth. Each bucket is a key
range that one task writes, sorted, in the shared folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import staged

#: Entries that a bucket holds before it is split.
BUCKET_ENTRIES = 1_000_000

#: Leading key bits that the directory uses at most; it has up to ``2 ** MAX_DEPTH`` slots.
MAX_DEPTH = 14

WHITE_SPACE = " \t\n\x0b\x0c\r"

_LAST_ID = 2**63 - 1

#: Ids differ by less than this, so multiples of it order longer texts before smaller ids.
_STEP = Decimal(2**64)


def without_white_space(text: Column) -> Column:
    """The text with every character of ``[\\x20\\x09-\\x0D]`` deleted; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def directory(loads: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """Split buckets until none is overfull; returns (first slot, depth) of each bucket in order.

    ``loads`` holds the entries of each slot of the deepest directory. A bucket
    of depth d covers ``2 ** (max_depth - d)`` slots.
    """
    buckets, todo = [], [(0, 0)]
    while todo:
        first, depth = todo.pop()
        width = 2 ** (max_depth - depth)
        if depth < max_depth and sum(loads.get(s, 0) for s in range(first, first + width)) > capacity:
            todo += [(first + width // 2, depth + 1), (first, depth + 1)]
        else:
            buckets.append((first, depth))
    return buckets


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Index the distinct texts of ``docs``: ``key``, ``text_sha256``, ``keep_id``, ``group_size``.

    ``keep_id`` is the row with the most code points in its original text, then
    the smallest id. Rows without an id count in ``group_size`` only.
    """
    length = F.coalesce(F.length("text"), F.lit(0)).cast("decimal(10,0)")
    # One number orders a group's rows: longer texts first, then smaller ids.
    rank = length * F.lit(_STEP) + (_LAST_ID - F.col("doc_id").cast("decimal(20,0)"))
    rows = docs.select(without_white_space(F.col("text")).alias("bytes"), rank.cast("decimal(38,0)").alias("rank"))
    links = (
        rows.groupBy(F.xxhash64("bytes").alias("key"), "bytes")
        .agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("group_size"))
        .select(
            "key",
            F.sha2("bytes", 256).alias("text_sha256"),
            (_LAST_ID - F.col("rank") % F.lit(_STEP)).cast("long").alias("keep_id"),
            "group_size",
        )
    )
    links = staged(links, "text-links")
    # At most 2 ** MAX_DEPTH counts reach the driver, whatever the number of texts.
    loads = {r["slot"]: r["count"] for r in links.groupBy(_slot(F.col("key")).alias("slot")).count().collect()}
    buckets = directory(loads, bucket_entries)
    starts = F.array(*[F.lit(first) for first, _ in buckets[1:]]).cast("array<int>")
    bucket = F.size(F.filter(starts, lambda s: s <= _slot(F.col("key"))))
    owned = links.repartition(len(buckets), bucket).sortWithinPartitions("key", "text_sha256")
    return staged(owned, "text-index")


def find_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row of ``docs``.

    Texts are equal when they are identical without white space; a null text
    counts as empty, and empty texts are equal. Of equal texts the row with the
    most code points stays, then the one with the smallest ``doc_id``. A row
    that repeats the id and text of the row that stays is marked ``kept`` too;
    a row without an id never is. Columns with the new names are replaced.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    index = build_index(docs, bucket_entries)
    text = without_white_space(F.col("text"))
    keyed = docs.drop(*added).withColumns({"_key": F.xxhash64(text), "_sha256": F.sha2(text, 256)})
    index = index.select(F.col("key").alias("_key"), F.col("text_sha256").alias("_sha256"), "keep_id", "group_size")
    found = keyed.join(index, ["_key", "_sha256"])
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return found.withColumns({"kept": kept, "text_sha256": F.col("_sha256")}).drop("_key", "_sha256")
