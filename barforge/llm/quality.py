"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of a whole text (:data:`STATISTICS`) are computed in Arrow batches.
The trees are fitted on a bounded sample of labelled texts, whose statistics
are all that reaches Spark's driver, and are kept as flat arrays: every tree is
a complete binary tree, so a batch of documents walks down all levels at once
with numpy.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000

STATISTICS = (
    "log_chars", "upper", "lower", "digit", "space", "newline", "sentence_marks", "pipes", "exclamations", "symbols",
    "beyond_ascii", "byte_entropy", "word_chars", "distinct_words", "repeated_next", "capital_words", "log_lines",
    "distinct_lines", "line_words", "top_word",
)


def _byte_table() -> np.ndarray:
    """Class of each byte value: 0 others, 1 upper, 2 lower, 3 digit, 4 space, 5 newline, 6 . , ; : ?, 7 |, 8 !, 9 symbols, 10 beyond ASCII."""
    table = np.zeros(256, np.int64)
    for k, chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\r\n", ".,;:?", "|", "!", "#$%&*@^~<>{}[]=+_\\"), 1):
        table[list(chars.encode())] = k
    table[128:] = 10
    return table


BYTE_CLASS = _byte_table()


def statistics(text: str | None) -> list[float]:
    """The values of :data:`STATISTICS` for one text; all 0 for an empty or null one."""
    if not text:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n = counts.sum()
    shares = np.bincount(BYTE_CLASS, weights=counts, minlength=11) / n
    p = counts[counts > 0] / n
    words = text.split()
    lines = [x for x in text.split("\n") if x]
    w = max(len(words), 1)
    tally = Counter(words)
    return [
        float(np.log1p(len(text))), *shares[1:], float(-(p * np.log2(p)).sum()), sum(map(len, words)) / w, len(tally) / w,
        sum(map(operator.eq, words, words[1:])) / w, sum(map(str.istitle, words)) / w, float(np.log1p(len(lines))),
        len(set(lines)) / max(len(lines), 1), float(np.log1p(w / max(len(lines), 1))),
        max(tally.values(), default=0) / w,
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted complete binary trees; row t of each array is tree t, nodes level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15) -> Trees:
    """Fit by Newton steps on the logistic loss, splitting on histograms of quantile bins.

    Without both labels the model gives the labels' smoothed mean: 0.5 with no rows.
    """
    mean = (y.sum() + 1) / (len(y) + 2)
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], 1)
    features = x.shape[1]
    score = np.full(len(y), model.base)
    flat = binned + np.arange(features) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width = 2**level
            slot = (node[:, None] * features * bins + flat).ravel()
            shape = (width, features, bins)
            g = np.bincount(slot, np.repeat(gradient, features), width * features * bins).reshape(shape).cumsum(2)
            h = np.bincount(slot, np.repeat(curve, features), width * features * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(1)
            feature, cut = best // bins, best % bins
            useful = gain.reshape(width, -1).max(1) > 1e-9
            for i in np.flatnonzero(useful):
                model.feature[t, width - 1 + i] = feature[i]
                model.threshold[t, width - 1 + i] = cuts[feature[i]][cut[i]] if cut[i] < len(cuts[feature[i]]) else np.inf
            right = useful[node] & (binned[np.arange(len(y)), feature[node]] > cut[node])
            node = 2 * node + right
        g = np.bincount(node, gradient, inner + 1)
        h = np.bincount(node, curve, inner + 1)
        model.leaf[t] = rate * g / (h + 1)
        score += model.leaf[t][node]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: crc32 of its id's text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on the texts of at most ``sample_rows`` labelled rows that are not held out.

    Rows without a label or without a document are left out; a document with
    several labels counts once with each.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    picked = known.select("doc_id", F.col(label).cast("double").alias("_label"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "_label").limit(sample_rows)
    # The sample's size is bounded, so it can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = texts.select(F.pandas_udf(_batches, "array<double>")("text").alias("x"), "_label", "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "_label"])
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit(x, (rows["_label"].to_numpy(float) > 0).astype(float))


def _batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([statistics(t) for t in texts], dtype=object)


def score(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``.

    Only the text is looked at. A null text scores like an empty one, whose
    statistics are all 0. Columns of ``docs`` with the new names are replaced.
    """

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))
            yield pd.Series(model.predict(x))

    out = docs.withColumn("score", F.pandas_udf(scored, "double")(F.col("text")))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
