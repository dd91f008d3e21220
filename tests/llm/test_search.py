"""Ranked search against a brute-force version, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from barforge.llm import search


def plain_terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs: list[tuple], item: str | None, top: int) -> list[tuple]:
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    scores = []
    for i, c in counts:
        m = 10 + (90 * c.total() * len(counts)) // total
        score = 0
        for t in set(plain_terms(item)):
            holding = sum(t in other for _, other in counts)
            w = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding + 1)))
            score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
        if score > 0 and i is not None:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]


def test_pruning_loses_nothing(monkeypatch):
    import numpy as np
    import pandas as pd

    monkeypatch.setattr(search, "BUCKET", 50)
    rng = np.random.default_rng(1)
    terms = [np.unique(rng.zipf(1.3, 60) % 400).astype(np.int32) for _ in range(2000)]
    counts = [rng.integers(1, 4, len(t)).astype(np.int32) for t in terms]
    n = [int(c.sum() + rng.integers(0, 200)) for c in counts]
    vectors = pd.DataFrame({"doc_id": range(2000), "n": n, "terms": terms, "counts": counts})
    holding = np.bincount(np.concatenate(terms), minlength=400)
    weights = np.array([search.weight(2000, int(h)) for h in holding])
    own = np.zeros(400, np.int64)
    coordinates = np.array([1, 2, 5, 30, 80, 81, 200, 399])
    own[coordinates] = weights[coordinates]
    query = search.Best(coordinates, weights[coordinates], 10)
    scored = 0
    scores = {}
    for bucket in search.buckets(vectors, (2000, sum(n))):
        for k, i in enumerate(bucket.ids):
            at = slice(bucket.starts[k], bucket.starts[k + 1])
            scores[int(i)] = int((own[bucket.coordinates[at]] * bucket.impacts[at]).sum())
        scored += len(bucket.survivors(query))
        bucket.search(query, own)
    want = sorted((-s, i) for i, s in scores.items() if s)[:10]
    assert list(zip((-query.scores).tolist(), query.ids.tolist())) == want
    assert scored < 1000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "amber")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "amber")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), queries).collect() == []
    assert search.rank_documents(docs, queries.limit(0)).collect() == []
