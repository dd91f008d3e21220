"""Pipeline from raw documents to packed training sequences.

Each stage of :data:`STAGES` takes ``(spark, docs, data_dir)`` and works on all
that the stage before it kept. All but the last return the columns of
``documents``; the last returns the packed sequences. A row without an id is
treated like any other, and a row that was delivered twice is kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import exact, leaks, near, packing, quality
from barforge.llm.queries import tokenizer_file
from barforge.plans.queries import table
from barforge.session import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones among them, accepts."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    return quality.score(docs, model).where("predicted = 1").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    rows = _identified(docs)
    index = exact.build_index(rows.select(F.col("_id").alias("doc_id"), "text"))
    return _one_each(rows, index.select(F.col("keep_id").alias("_id"))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates under five-word shingles."""
    rows = _identified(docs)
    groups = near.near_duplicates(rows.select(F.col("_id").alias("doc_id"), "text"))
    return _one_each(rows, groups.where("kept").select(F.col("doc_id").alias("_id"))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _identified(docs)
    found = leaks.find_leaks(rows.select(F.col("_id").alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_id")).distinct(), "_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids placed in training sequences of 1,024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


def _identified(docs: DataFrame) -> DataFrame:
    """Add ``_id``: the ``doc_id``, or where that is missing a number above all ids, made from the text."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), made))


def _one_each(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of ``ids``; of rows that repeat an id with its text, one."""
    return rows.join(ids, "_id", "left_semi").dropDuplicates(["_id", "text"])


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
