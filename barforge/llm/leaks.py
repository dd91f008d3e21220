"""Benchmark decontamination: documents that hold a benchmark item's text.

Texts are compared as shingles of five words, without case and punctuation. A
window of a document that is similar to an item shares shingles with it, so
windows of the item's size are laid only where a document and an item agree,
once for each stretch of agreement. Each window gets a 64-bit SimHash. The
fingerprint is cut into one block more than the search radius, so any two within
the radius are equal in some block: windows meet the items of their size that
hold a shingle which placed them through these blocks, and all their fingerprints
within the radius are found. The exact similarity of the weighted shingles then
decides.

Scripts that are written without spaces count each character as a word. Items
shorter than a shingle are looked up as one whole sequence.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import staged

WORDS = 5

#: Differing bits up to which fingerprints are compared. Sets with a similarity of 0.8 differ
#: in 10 of 64 bits on average, with a standard deviation of 3.
RADIUS = 20

#: Benchmark shingles that are sent to every task at once; a larger benchmark is searched in several parts.
BROADCAST_SHINGLES = 1_000_000


#: A character of a script that is written without spaces.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingles(text: Column, words: int = WORDS) -> Column:
    """Hashes of the text's ``words``-word shingles, in text order; none for a shorter or null text."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    split = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")

    def joined(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (words - 1), F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, words)]))

    return bound(F.transform(split, lambda w: F.xxhash64(w)), joined)


def weighted(found: Column) -> Column:
    """The shingles as a set in which the n-th occurrence of one differs from its first, so repeats keep their weight."""
    number = lambda ordered: F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))
    return bound(F.array_sort(found), number)


def simhash(members: Column) -> Column:
    """64-bit fingerprint: each bit is the one that most members have there."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def fingerprint(hashes: Column) -> Column:
        def bit(b: Column) -> Column:
            count = lambda n, h: n + F.call_function("shiftrightunsigned", h, b).bitwiseAND(one)
            ones = F.aggregate(hashes, zero, count)
            return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", one, b)).otherwise(zero)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, lambda value, b: value.bitwiseOR(bit(b)))

    return bound(members, fingerprint)


def blocks(value: Column, radius: int = RADIUS) -> Column:
    """The fingerprint's bits in ``radius + 1`` blocks of nearly equal width."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.shiftrightunsigned(value, a).bitwiseAND(2 ** (b - a) - 1).cast("int") for a, b in zip(edges, edges[1:], strict=False)])


def short_leaks(docs: DataFrame, benchmark: DataFrame) -> list[DataFrame]:
    """Results for the items of fewer words than a shingle has: one table for each number of words that occurs."""
    items = benchmark.select("item_id", "text", F.size(shingles(F.col("text"), 1)).alias("size")).where(F.col("size").between(1, WORDS - 1))
    found = []
    for size in sorted(r["size"] for r in items.select("size").distinct().collect()):
        wanted = items.where(F.col("size") == size).select("item_id", F.explode(shingles(F.col("text"), size)).alias("sequence"))
        held = docs.select("doc_id", F.explode(F.array_distinct(shingles(F.col("text"), size))).alias("sequence"))
        found.append(held.join(wanted, "sequence").select("doc_id", "item_id", F.lit(1.0).alias("similarity")).distinct())
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` for every benchmark item that a document holds.

    A document holds an item when one of its windows and the item have a
    weighted Jaccard similarity of ``percent`` / 100 or more. An item of fewer
    than five words is held where all its words follow each other. Null and
    empty texts match nothing. Repeated rows give one result per pair of ids.
    """
    short = short_leaks(docs, benchmark)
    items = benchmark.select("item_id", shingles(F.col("text")).alias("found")).where(F.size("found") > 0)
    items = staged(items.withColumns({"size": F.size("found"), "members": weighted(F.col("found"))}), "items")
    anchors = items.select("size", "found", F.posexplode("found").alias("place", "shingle"))
    anchors = anchors.select("shingle", "place", "size", F.get("found", F.col("place") - 1).alias("before")).distinct()
    anchors = staged(anchors, "anchors")

    texts = docs.select("doc_id", shingles(F.col("text")).alias("found"))
    spots = texts.select("doc_id", "found", F.posexplode("found").alias("at", "shingle"))
    # Where the shingle before agrees too, the same window was laid there already.
    starts = ~F.get("found", F.col("at") - 1).eqNullSafe(F.col("before")) | (F.col("at") == 0) | (F.col("place") == 0)
    parts = -(-anchors.count() // BROADCAST_SHINGLES)
    windows = []
    for k in range(max(parts, 1)):
        part = anchors.where(F.pmod("shingle", F.lit(max(parts, 1))) == k)
        met = spots.join(F.broadcast(part), "shingle").where(starts)
        first = F.col("at") - F.col("place")
        shown = F.slice("found", F.greatest(first, F.lit(0)) + 1, F.col("size") + F.least(first, F.lit(0)))
        windows.append(met.select("doc_id", "size", shown.alias("window"), "shingle"))
    # A window has as many stretches of agreement as shingles, at most.
    placed = reduce(DataFrame.union, windows).groupBy("doc_id", "size", "window").agg(F.collect_set("shingle").alias("placed"))
    windows = staged(placed, "windows")

    def keyed(df: DataFrame, print_: str) -> DataFrame:
        df = df.withColumn(print_, simhash(F.col("members")))
        return df.select("*", F.posexplode(blocks(F.col(print_), radius)).alias("block", "bits"))

    ours = keyed(windows.select("doc_id", "size", "placed", weighted(F.col("window")).alias("members")), "print")
    ours = ours.withColumn("shingle", F.explode("placed"))
    theirs = keyed(items.select("item_id", "size", "found", "members"), "item_print").withColumnRenamed("members", "item_members")
    theirs = theirs.withColumn("shingle", F.explode(F.array_distinct("found")))
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair that is equal in several blocks is taken at the first of them.
    first_equal = F.array_position(blocks(differing, radius), 0) == F.col("block") + 1
    pairs = ours.join(theirs, ["size", "shingle", "block", "bits"]).where((F.bit_count(differing) <= radius) & first_equal)
    common = F.size(F.array_intersect("members", "item_members"))
    union = F.size("members") + F.size("item_members") - common
    pairs = pairs.select("doc_id", "item_id", common.alias("common"), union.alias("union"))
    similar = pairs.where(100 * F.col("common") >= percent * F.col("union"))
    found = similar.groupBy("doc_id", "item_id").agg(F.max(F.col("common") / F.col("union")).alias("similarity"))
    return reduce(DataFrame.union, short, found)
