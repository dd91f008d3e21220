"""Typed, validated and deduplicated candles from landed CSV lines.

The steps run in this order: parse numbers strictly,
normalise the epoch, fill the quote volume, drop incomplete rows, keep the
valid time range, and keep one candle per exact instant. The winner among
repeated candles is the line from the latest file, then the latest line.

Rank and line number are packed into one number, so that all that the
deduplication keeps for an instant is numbers of fixed width, which Spark
combines by hash, without sorting the lines first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numeric import finite_or_null, parse_number
from barforge.functions.timefmt import epoch_seconds, instant_in_range
from barforge.schema import CANDLE_VALUES, PRICES
from barforge.sources.landed import csv_multi_scan


#: Bits of a line number; the bits above them hold the file's rank.
LINE_BITS = 32


def impute_quote_volume(quote_volume: Column, close: Column, base_volume: Column) -> Column:
    """Quote volume, else close x base volume; a zero quote volume stays zero."""
    return F.coalesce(quote_volume, finite_or_null(close * base_volume))


def typed_lines(scan: DataFrame) -> DataFrame:
    """Parse the logical text fields of :func:`csv_multi_scan` rows into numbers.

    Adds ``unix`` (seconds), ``ts`` (NULL out of range), the four prices,
    ``base_volume``, the raw ``quote_volume`` and the filled
    ``quote_volume_filled``. No row is dropped.
    """
    unix = epoch_seconds(parse_number(F.col("epoch_text")))
    typed = scan.select(
        *[c for c in scan.columns if not c.endswith("_text")],
        unix.alias("unix"),
        *[parse_number(F.col(f"{p}_text")).alias(p) for p in PRICES],
        parse_number(F.col("base_volume_text")).alias("base_volume"),
        parse_number(F.col("quote_volume_text")).alias("quote_volume"),
    )
    return typed.withColumn("ts", instant_in_range(F.col("unix"))).withColumn(
        "quote_volume_filled",
        impute_quote_volume(F.col("quote_volume"), F.col("close"), F.col("base_volume")),
    )


def normalize_epoch(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per line of an accepted file: epoch seconds, UTC instant and whether it is in range."""
    t = typed_lines(csv_multi_scan(feed_files, feed_lines, with_rank=False))
    return t.select("file_id", "line_no", "unix", "ts", F.col("ts").isNotNull().alias("in_range"))


def quote_volume_fill(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per line of an accepted file: close, base volume and the filled quote volume."""
    t = typed_lines(csv_multi_scan(feed_files, feed_lines, with_rank=False))
    return t.select("file_id", "line_no", "close", "base_volume", "quote_volume_filled")


def is_candidate() -> Column:
    """A line is a candidate when its instant is in range and all four prices are present."""
    ok = F.col("ts").isNotNull()
    for p in PRICES:
        ok = ok & F.col(p).isNotNull()
    return ok


def line_order() -> Column:
    """One number that orders lines: by file rank, then by line number (below ``2 ** LINE_BITS``)."""
    return F.shiftleft(F.col("file_rank").cast("long"), LINE_BITS) + F.col("line_no").cast("long")


def dedupe_keep_last(typed: DataFrame, keys: tuple[str, ...] = ("symbol", "ts")) -> DataFrame:
    """One row per ``keys`` among candidate lines: the winning line's values, its
    ``file_id`` and ``line_no``, and ``candidates``, the number of candidate
    lines at that key.

    The candidate test is part of the aggregate rather than a filter before
    it: a filter would be pushed below the parsing projection and parse every
    field twice. ``max_by`` ignores rows whose ordering is NULL, and it is a
    partial aggregate, so repeated keys are combined before the shuffle and a
    hot key never lands whole on one task.
    """
    typed = typed.withColumn("_order", F.when(is_candidate(), line_order()))
    winner = {c: "quote_volume_filled" if c == "quote_volume" else c for c in ["file_id", "line_no", *CANDLE_VALUES]}
    agg = typed.groupBy(*keys).agg(
        F.max("_order").alias("_order"),
        *[F.max_by(source, "_order").alias(c) for c, source in winner.items()],
        F.count("_order").alias("candidates"),
    )
    return agg.where(F.col("_order").isNotNull()).drop("_order")


def clean_candles_from_typed(typed: DataFrame) -> DataFrame:
    """Clean candle rows (symbol, ts, unix, prices, volumes) from typed lines."""
    winners = dedupe_keep_last(typed)
    return winners.select("symbol", "ts", *CANDLE_VALUES)


def clean_candles(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """One clean candle per instrument and exact instant from all landed lines."""
    return clean_candles_from_typed(typed_lines(csv_multi_scan(feed_files, feed_lines)))


def dedupe_report(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The winning line per (symbol, ts) and the number of candidate lines there."""
    typed = typed_lines(csv_multi_scan(feed_files, feed_lines))
    return dedupe_keep_last(typed).select("symbol", "ts", "file_id", "line_no", "candidates")
