"""SimHash links against a brute-force version, on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from barforge.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    while True:
        linked = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if linked == root:
            return root
        root = linked


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.similar_fingerprints(docs).collect() == []


def test_tree_finds_all_within_the_radius():
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    values = list({centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) & (1 << 64) - 1 for _ in range(400)})
    tree = simhash.Tree()
    for i, value in enumerate(values):
        assert set(tree.search(value)) == {j for j in range(i) if (values[j] ^ value).bit_count() <= 2}
        tree.insert(value, i)
