"""Ranked lexical search: the documents that score highest for each of a set of queries.

Scores are those of BM25 in whole numbers: a document is a vector of *impacts*
(what a term's occurrences in it are worth), a query one of term weights, and
the score is their inner product.

The search follows LEMP. Each task orders its impact vectors by length and cuts
them into buckets. A query keeps its best documents so far, whose worst score is
the threshold that others must reach:

* By the Cauchy-Schwarz inequality no score exceeds the product of both
  lengths, so once that falls below the threshold, this bucket and all shorter
  ones are left out.
* Inside a bucket the query's coordinates are taken from the largest weight
  down until the rest cannot reach the threshold. Only documents with one of
  these coordinates can, and of them only those whose partial score and the
  bound of their other coordinates add up to it.

The documents that survive are scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.session import staged

#: BM25 in whole numbers: the impact of tf occurrences is SCALE * tf div (1000 * tf + K * m), and m is
#: 100 - B plus B times the document's share of the mean length.
SCALE = 1_000_000_000
K = 8
B = 90

#: Terms of the queries that are searched in one pass over the documents.
QUERY_TERMS = 1_000_000

#: Documents ordered by length at a time, and those of one bucket.
RUN = 32_768
BUCKET = 2_048

#: Letters and digits in lower case; other ASCII characters part terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

#: Bounds are floating-point numbers; this much is added so that none falls below the score it bounds.
_ROOM = 1 + 1e-9


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The highest-scoring documents of one query so far."""

    def __init__(self, coordinates: np.ndarray, weights: np.ndarray, top: int):
        order = np.argsort(-weights, kind="stable")
        self.coordinates, self.weights, self.top = coordinates[order], weights[order], top
        # Length of the part of the query from each coordinate on.
        squares = self.weights.astype(float) ** 2
        self.rest = np.sqrt(np.append(squares[::-1].cumsum()[::-1], 0)) * _ROOM
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.threshold = 1

    def take(self, ids: np.ndarray, scores: np.ndarray) -> None:
        met = scores >= self.threshold
        ids, scores = np.concatenate([self.ids, ids[met]]), np.concatenate([self.scores, scores[met]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.top:
            self.threshold = int(self.scores[-1])


class Bucket:
    """Impact vectors of similar length, by document and by coordinate."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, coordinates: np.ndarray, impacts: np.ndarray):
        self.ids, self.lengths, self.sizes = ids, lengths, sizes
        self.starts = np.concatenate([[0], sizes.cumsum()])
        self.coordinates, self.impacts = coordinates, impacts
        order = np.argsort(coordinates, kind="stable")
        self.sorted = coordinates[order]
        self.holders = np.repeat(np.arange(len(ids)), sizes)[order]
        self.held = impacts[order]

    def survivors(self, query: Best) -> np.ndarray:
        """Positions of the documents that may reach the query's threshold."""
        focus = int(np.searchsorted(-query.rest * self.lengths[0], -query.threshold, side="right"))
        part = np.zeros(len(self.ids))
        squares = np.zeros(len(self.ids))
        low = np.searchsorted(self.sorted, query.coordinates[:focus])
        high = np.searchsorted(self.sorted, query.coordinates[:focus], side="right")
        for a, b, w in zip(low, high, query.weights[:focus]):
            if a < b:
                impacts = self.held[a:b].astype(float)
                part[self.holders[a:b]] += w * impacts
                squares[self.holders[a:b]] += impacts**2
        bound = part + query.rest[focus] * np.sqrt(np.maximum(self.lengths**2 - squares, 0))
        return np.flatnonzero((squares > 0) & (bound * _ROOM >= query.threshold))

    def search(self, query: Best, weights: np.ndarray) -> None:
        """Score the surviving documents; ``weights`` holds the query's weight of every coordinate."""
        found = self.survivors(query)
        if len(found):
            sizes = self.sizes[found]
            begins = np.concatenate([[0], sizes.cumsum()[:-1]])
            at = np.arange(sizes.sum()) + np.repeat(self.starts[found] - begins, sizes)
            scores = np.add.reduceat(weights[self.coordinates[at]] * self.impacts[at], begins)
            query.take(self.ids[found], scores)


def buckets(vectors: pd.DataFrame, mean_share: tuple[int, int]) -> Iterator[Bucket]:
    """Impact vectors from counted documents, in buckets from the longest on."""
    documents, occurrences = mean_share
    sizes = vectors["terms"].map(len).to_numpy(np.int64)
    coordinates = np.concatenate(vectors["terms"].to_list())
    counts = np.concatenate(vectors["counts"].to_list()).astype(np.int64)
    m = 100 - B + (B * vectors["n"].to_numpy(np.int64) * documents) // occurrences
    impacts = SCALE * counts // (1000 * counts + K * np.repeat(m, sizes))
    starts = sizes.cumsum() - sizes
    lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts)) * _ROOM
    order = np.argsort(-lengths, kind="stable")
    for k in range(0, len(order), BUCKET):
        own = order[k : k + BUCKET]
        at = np.arange(sizes[own].sum()) + np.repeat(starts[own] - (sizes[own].cumsum() - sizes[own]), sizes[own])
        ids = vectors["doc_id"].to_numpy(np.int64)[own]
        yield Bucket(ids, lengths[own], sizes[own], coordinates[at], impacts[at])


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and the ``terms`` of the vocabulary in it with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value.get
        for texts in batches:
            rows = []
            for text in texts:
                found = terms(text)
                numbers = np.fromiter(map(known, found, repeat(-1)), np.int32, len(found))
                rows.append((len(found), *np.unique(numbers[numbers >= 0], return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    count = F.pandas_udf(counted, "n long, terms array<int>, counts array<int>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), count("text").alias("c")).select("doc_id", "c.*")


def _search_block(docs: DataFrame, queries: list[tuple], item_type: str, top: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, found in queries for t in found}))}
    counted = staged(count_terms(docs, vocabulary).where("n > 0"), "counted-terms")
    documents, occurrences = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    items = [item for item, _ in queries]
    wanted = [np.array([vocabulary[t] for t in found], np.int64) for _, found in queries]
    shared = docs.sparkSession.sparkContext.broadcast((items, wanted, weights))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, wanted, weights = shared.value
        best = [Best(c, weights[c], top) for c in wanted]
        own = np.zeros(len(weights), np.int64)

        def search(run: list[pd.DataFrame]) -> None:
            for bucket in buckets(pd.concat(run), (documents, occurrences)):
                for query in best:
                    if query.rest[0] * bucket.lengths[0] >= query.threshold:
                        own[query.coordinates] = query.weights
                        bucket.search(query, own)
                        own[query.coordinates] = 0

        run: list[pd.DataFrame] = []
        for batch in batches:
            run.append(batch)
            if sum(map(len, run)) >= RUN:
                search(run)
                run = []
        if run:
            search(run)
        for item, query in zip(items, best):
            rows = {"item_id": pd.Series([item] * len(query.ids), dtype=object), "doc_id": query.ids, "score": query.scores}
            yield pd.DataFrame(rows)

    ranked = counted.where("doc_id is not null and size(terms) > 0")
    return ranked.mapInPandas(searched, f"item_id {item_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``top`` documents of ``docs`` for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only scores above 0 are ranked; equal ones by ascending ``doc_id``. A query
    is a row of ``queries`` (``item_id``, ``text``); rows that share an id are
    one query with the terms of all of them, and a null id is an id like any
    other. Queries without terms, and null texts on either side, find nothing.
    Repeated documents are ranked each on their own; documents without an id
    count in the corpus statistics but are not ranked. Queries are searched in
    blocks of about ``query_terms`` terms, each with one pass over all documents.
    """

    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list(set(terms(t))) for t in texts])

    item_type = queries.schema["item_id"].dataType.simpleString()
    wanted = queries.select("item_id", F.explode(F.pandas_udf(split, "array<binary>")("text")).alias("term")).distinct()
    wanted = staged(wanted, "query-terms")
    blocks = max(1, -(-wanted.count() // query_terms))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for k in range(blocks):
        own = wanted.where(block == k).groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).collect()
        part = _search_block(docs, [(r.item_id, [bytes(t) for t in r.terms]) for r in own], item_type, top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
