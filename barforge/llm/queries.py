"""The operators of this package over the document and page tables of one folder.

Each function takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import (
    alignment,
    exact,
    html,
    leaks,
    near,
    packing,
    quality,
    search,
    secrets,
    simhash,
    tokens,
    urls,
    warc,
)
from barforge.plans.queries import table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by trees fitted on labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, table(spark, data_dir, "labels"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a SentencePiece model, and whether they exceed a 4,096-token window."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays among texts equal up to white space."""
    found = exact.find_copies(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under a similarity of 0.8 between sets of two-word shingles."""
    return near.near_duplicates(table(spark, data_dir, "documents"), words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids placed in training sequences of 1,024."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived as a WARC record and read back."""
    return warc.archive_pages(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_text(table(spark, data_dir, "pages"))


#: Site rules: what they say, the host with its subdomains, and the start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's url is allowed, by :data:`URL_RULES` or the model learnt from them."""
    return urls.filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a byte-level and a SentencePiece vocabulary, aligned."""
    docs = table(spark, data_dir, "documents")
    return alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under fingerprints of three-word shingles that differ in two bits at most."""
    return simhash.similar_fingerprints(table(spark, data_dir, "documents"))
