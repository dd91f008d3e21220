"""SimHash near-duplicates, linked through BK-trees.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles, so similar texts differ in few bits. Fingerprints within
a small Hamming radius are linked.

Fingerprints that differ in two bits at most agree in one of three blocks of
bits, so they are dealt into shards that agree in a block. A shard is held by a
BK-tree: the children of a node are keyed by their distance to it, and a search
follows only the edges whose key lies within the radius of its own distance to
the node. Each tree stays in the task that holds its shard.

A shard above ``TREE_NODES`` fingerprints, as a large group of close ones makes,
gets no tree. Two fingerprints differ in two bits or fewer exactly when changing
one bit at most in each can make them equal, so there each fingerprint is
grouped with all its one-bit neighbours, which finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import connected_components
from barforge.session import staged

BITS = 64

#: Linked fingerprints differ in this many bits at most; the one-bit neighbours rely on its being 2.
RADIUS = 2

#: Most fingerprints in one tree.
TREE_NODES = 4096

#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16

SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 without words.

    Hashes the ``words``-word shingles, repeats included, of the text with A-Z
    lower-cased. A text with fewer words is one shingle.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    size = min(words, len(found))
    starts = [0, *ends[: len(found) - size]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])), "<u8", len(starts))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view("<i8")[0])


class Tree:
    """A BK-tree of fingerprints that remembers which of them links connect."""

    def __init__(self) -> None:
        # A node is its fingerprint, its name and its children by distance.
        self.root: tuple[int, int, dict] | None = None
        self.parent: dict[int, int] = {}

    def _group(self, name: int) -> int:
        while self.parent[name] != name:
            self.parent[name] = name = self.parent[self.parent[name]]
        return name

    def search(self, value: int) -> Iterator[int]:
        """Names of the fingerprints within the radius of ``value``."""
        todo = [self.root] if self.root else []
        while todo:
            other, name, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= RADIUS:
                yield name
            if children:
                near = range(distance - RADIUS, distance + RADIUS + 1)
                todo += [children[d] for d in near if d in children]

    def insert(self, value: int, name: int) -> None:
        node = (value, name, {})
        if self.root is None:
            self.root = node
            return
        at = self.root
        while (after := at[2].setdefault((value ^ at[0]).bit_count(), node)) is not node:
            at = after

    def add(self, value: int, name: int) -> list[tuple[int, int]]:
        """Insert a fingerprint; returns links that connect it to groups it was not connected to."""
        self.parent.setdefault(name, name)
        links = []
        for other in self.search(value):
            mine, theirs = self._group(name), self._group(other)
            if mine != theirs:
                self.parent[mine] = theirs
                links.append((name, other))
        self.insert(value, name)
        return links


def _blocks(value: Column) -> Column:
    """The ``RADIUS + 1`` blocks of bits of a fingerprint, as an array."""
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(F.shiftleft(value, BITS - b), BITS - b + a) for a, b in zip(edges, edges[1:])])


def tree_links(shards: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the names of fingerprints that share a shard."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, tree = None, Tree()
        for batch in batches:
            links = []
            for block, bits, value, name in zip(*(batch[c].tolist() for c in ("block", "bits", "fingerprint", "doc_id"))):
                if (block, bits) != shard:
                    shard, tree = (block, bits), Tree()
                links += tree.add(value % (1 << BITS), name)
            yield pd.DataFrame(links, columns=["a", "b"])

    return shards.repartition("block", "bits").sortWithinPartitions("block", "bits").mapInPandas(linked, "a long, b long")


def neighbour_links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the names of fingerprints that differ in two bits or fewer."""
    flipped = F.expr(f"transform(sequence(0, {BITS - 1}), k -> fingerprint ^ shiftleft(1L, k))")
    keys = nodes.select("doc_id", F.explode(F.concat(F.array("fingerprint"), flipped)).alias("key"))
    # A key has 64 one-bit neighbours and itself: no set holds more than 65 names.
    met = keys.groupBy("key").agg(F.collect_set("doc_id").alias("names")).where(F.size("names") > 1)
    return met.select(F.explode("names").alias("a"), F.array_min("names").alias("b")).where("a != b").distinct()


def similar_fingerprints(docs: DataFrame, words: int = 3, tree_nodes: int = TREE_NODES) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in two bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach. Null and
    empty texts have fingerprint zero and are linked like any other. Repeated
    rows get equal results, and different texts under one id are linked. A row
    without an id links no others; it gets the component of the rows with its
    fingerprint, or null where none of them has an id. Other columns of
    ``docs`` are not carried.
    """

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    signed = staged(docs.select("doc_id", F.pandas_udf(prints, "long")("text").alias("fingerprint")), "fingerprints")
    # Equal fingerprints are one node, named by their smallest id.
    nodes = signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("doc_id"))
    nodes = staged(nodes, "nodes")

    dealt = nodes.select("*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "bits"))
    sizes = dealt.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shards = staged(dealt.join(sizes, ["block", "bits"]), "shards")
    links = tree_links(shards.where(F.col("size") <= tree_nodes))
    crowded = shards.where(F.col("size") > tree_nodes).select("fingerprint", "doc_id").distinct()
    roots = connected_components(links.union(neighbour_links(crowded))).withColumnRenamed("node", "doc_id")

    named = nodes.join(roots, "doc_id", "left").select("fingerprint", F.coalesce("root", "doc_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return signed.join(named, "fingerprint", "left").select("doc_id", digits.alias("fingerprint"), "component_id")
