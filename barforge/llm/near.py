"""MinHash near-duplicates with tensored banding.

Documents are sets of word shingles. Ordinary banding needs a fresh group of
minhashes for each of its tables. Here two small collections of ``BANDS``
groups each give ``BANDS ** 2`` tables: the key of table (i, j) combines group i
of the first collection with group j of the second, so 100 tables cost 20
groups. Documents that share a table key are candidates.

Candidates are verified on their full sets in batches. A batch gathers the
documents that share group i of the first collection and, within it, a table
key. A large batch is first dealt into tiles of bounded size, twice at random,
each document to one tile a time: that connects the members of a large group of
near copies, in rows that grow with their number. Then only documents outside
the batch's largest group are left to compare with the others. A tile returns
only the links that connect its documents, so copies are never expanded into
all pairs, and no link between different groups is lost. Equal sets are one node
from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import connected_components
from barforge.session import staged

#: Groups in each of the two collections, and minhashes in a group. Two sets with a similarity
#: of 0.8 share a table key with a probability of 0.9985, more similar ones with a higher one.
BANDS = 10
ROWS = 3

#: Documents of one block, and their shingles, about; a tile compares two blocks at most.
BLOCK = 256
BLOCK_SHINGLES = 2_000_000

#: Ids of texts to compare that are sent to every task, 8 bytes each; more are joined by a shuffle of all texts.
SENT_IDS = 4_000_000

MEMO_WORDS = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash by word, remembered within a bound."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= MEMO_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = value
        return value


_words = WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles of the text, A-Z lower-cased.

    A shorter text is one shingle of all its words; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total = (total ^ (total >> np.uint64(29))) * _MIX + hashes[k : len(hashes) - size + 1 + k]
    return np.unique(total)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_groups(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The hashes of both collections' minhash groups: ``2 * BANDS`` integers."""
    mixed = shingles ^ (shingles >> np.uint64(31))
    least = np.array([(mixed * m).min() for m in multipliers], np.uint64).reshape(2 * BANDS, ROWS)
    total = least[:, 0]
    for k in range(1, ROWS):
        total = (total ^ (total >> np.uint64(29))) * _MIX + least[:, k]
    return total.view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (digest of the set, null if empty) and the two collections."""

    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        multipliers = _multipliers()
        for texts in batches:
            rows = []
            for text in texts:
                s = shingle_set(text, words)
                if len(s):
                    groups = band_groups(s, multipliers)
                    rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), groups[:BANDS], groups[BANDS:]))
                else:
                    rows.append((0, None, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "first", "second"])

    kind = "n_shingles long, node binary, first array<long>, second array<long>"
    return docs.select("doc_id", F.pandas_udf(signed, kind)("text").alias("s")).select("doc_id", "s.*")


def candidates(nodes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Batches of nodes to compare: ``batch``, ``node`` and the batch's ``blocks``, for nodes that share a table key."""
    spread = nodes.select("node", "n_shingles", "second", F.posexplode("first").alias("i", "group"))
    shared = spread.groupBy("i", "group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    spread = spread.join(shared, ["i", "group"]).withColumn("batch", F.xxhash64("i", "group"))
    keys = spread.select("batch", "node", "n_shingles", F.posexplode("second").alias("j", "other"))
    keys = keys.select("batch", "node", "n_shingles", F.xxhash64("batch", "j", "other").alias("key"))
    met = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = keys.join(met, "key", "left_semi").groupBy("batch", "node").agg(F.max("n_shingles").alias("n_shingles"))
    members = staged(members, "batches")
    # Near-copies meet in several batches with the same members: one of them is enough.
    content = members.groupBy("batch").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("content")
    )
    once = content.groupBy("content", "size", "shingles").agg(F.min("batch").alias("batch"))
    blocks = F.greatest(F.ceil(F.col("size") / block), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")
    return members.join(once.select("batch", blocks), "batch").select("batch", "node", "blocks")


def _place(blocks: Column, deal: int | Column = 0) -> Column:
    """The block of a batch that a node falls into; ``deal`` numbers independent ways to deal them."""
    return F.pmod(F.xxhash64("node", F.lit(deal) if isinstance(deal, int) else deal), blocks)


def first_tiles(members: DataFrame) -> DataFrame:
    """Every node once in a tile of its batch, and once more in another deal where the batch has several blocks."""
    deals = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = members.select("batch", "node", "blocks", F.explode(deals).alias("deal"))
    return dealt.select(F.xxhash64("batch", "deal", _place(F.col("blocks"), F.col("deal"))).alias("tile"), "node")


def last_tiles(members: DataFrame, roots: DataFrame, block: int = BLOCK) -> DataFrame:
    """Tiles in which all nodes of a large batch meet that are not connected yet.

    ``roots`` names each linked node's group. The nodes of a batch outside its
    largest group are the rest. Blocks of the rest meet each other and all blocks
    of the largest group, whose own nodes need not meet again.
    """
    large = members.where("blocks > 1").join(roots, "node", "left")
    # A node without links is a group of its own.
    large = large.withColumn("root", F.coalesce(F.col("root").cast("string"), F.concat(F.lit("#"), F.hex("node"))))
    large = staged(large, "large-batches")
    groups = large.groupBy("batch", "root").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.groupBy("batch").agg(F.max_by("root", "n").alias("main"), (F.sum("n") - F.max("n")).alias("rest"))
    open_ = large.join(groups.where("rest > 0"), "batch")
    rest_blocks = F.ceil(F.col("rest") / block)
    in_main = F.col("root") == F.col("main")
    own = F.when(in_main, _place(F.col("blocks"))).otherwise(-1 - _place(rest_blocks))
    # Blocks of the largest group are numbered from 0 up, those of the rest from -1 down.
    others = F.sequence(-rest_blocks, F.when(in_main, F.lit(-1).cast("long")).otherwise(F.col("blocks") - 1))
    met = open_.select("batch", "node", own.alias("own"), F.explode(others).alias("other"))
    return met.select(F.xxhash64("batch", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "node")


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links, by position, that connect the sets with a similarity of ``percent`` or more.

    Walks from set to set: each is compared with those that no walk has reached
    yet, so connected sets are not compared again with each other.
    """
    left = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    found = []
    while left:
        todo = [left.pop()]
        while todo and left:
            i = todo.pop()
            own = sets[i]
            near = [j for j in left if 100 * min(len(sets[j]), len(own)) >= percent * max(len(sets[j]), len(own))]
            if not near:
                continue
            joined = np.concatenate([sets[j] for j in near])
            sizes = np.array([len(sets[j]) for j in near])
            place = np.minimum(np.searchsorted(own, joined), len(own) - 1)
            common = np.add.reduceat((own[place] == joined).astype(np.int64), np.concatenate([[0], sizes.cumsum()[:-1]]))
            hits = [near[k] for k in np.flatnonzero(100 * common >= percent * (sizes + len(own) - common))]
            found += [(i, j) for j in hits]
            todo += hits
            gone = set(hits)
            left = [j for j in left if j not in gone]
    return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have
    100 * intersection >= ``percent`` * union. ``component_id`` is the smallest
    ``doc_id`` that links reach, and ``kept`` marks that document. A null text
    counts as empty; empty texts are linked with nothing, not even with each
    other. Rows that repeat an id and its text are all marked alike. A row
    without an id links no others: it belongs to the rows with an equal set, and
    is kept only where none of these has an id.
    """
    signed = staged(signatures(docs, words), "signatures")
    # Equal sets are one node, named by their smallest id.
    nodes = signed.where("node is not null and doc_id is not null").groupBy("node", "n_shingles", "first", "second")
    nodes = nodes.agg(F.min("doc_id").alias("doc_id"))
    members = staged(candidates(nodes, block), "candidates")
    names = nodes.select("node", "doc_id")

    def gathered(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, words).tobytes() for t in texts]
            yield pd.DataFrame({"node": [xxhash.xxh3_128_digest(s) for s in sets], "shingles": sets})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, ids, held = None, [], []
        for batch in batches:
            found = []
            for key, node, shingles in zip(batch["tile"], batch["node"], batch["shingles"], strict=True):
                if key != tile:
                    found += [(ids[a], ids[b]) for a, b in linked(held, percent)]
                    tile, ids, held = key, [], []
                ids.append(node)
                held.append(np.frombuffer(shingles, np.uint64))
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame([(ids[a], ids[b]) for a, b in linked(held, percent)], columns=["a", "b"])

    def links(tiles: DataFrame) -> DataFrame:
        # Only texts in a tile are read again for their sets, one text per node.
        wanted = staged(tiles.select("node").distinct().join(names, "node").select("doc_id").distinct(), "compared")
        wanted = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted
        texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
        # Called nondeterministic, it stays above the join and makes no sets of other texts.
        gather = F.pandas_udf(gathered, "node binary, shingles binary").asNondeterministic()
        sets = texts.select(gather("text").alias("s")).select("s.*")
        tiled = tiles.join(sets.dropDuplicates(["node"]), "node").repartition("tile").sortWithinPartitions("tile")
        found = staged(tiled.mapInPandas(compared, "a binary, b binary"), "links")
        # Linked nodes go by their names, so the smallest one names the group.
        for end in ("a", "b"):
            found = found.join(names.select(F.col("node").alias(end), F.col("doc_id").alias(f"{end}_id")), end).drop(end)
        return found

    groups = connected_components(links(first_tiles(members))).withColumnRenamed("node", "doc_id")
    left = staged(last_tiles(members, names.join(groups, "doc_id").select("node", "root"), block), "tiles")
    if not left.isEmpty():
        groups = connected_components(links(left).union(groups)).withColumnRenamed("node", "doc_id")

    named = names.join(groups, "doc_id", "left").select("node", F.coalesce("root", "doc_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
