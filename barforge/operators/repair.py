"""Keeping the candle archive current from exchange responses.

Fresh candles are kept when they fall inside the closed-minute horizon that
ends at ``as_of``, reduced per key to the first healthy arrival (else the
last), and merged into the archive with one full outer join: new keys are
inserted, defective stored candles replaced, healthy ones kept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.timefmt import to_utc_datetime
from barforge.schema import ARCHIVE_COLUMNS
from barforge.sources.archive import healthy

#: Default fetch horizon, in days, and the span of one request, in minutes.
DEFAULT_DAYS = 3
SPAN_MINUTES = 300


def horizon(as_of: str | _dt.datetime, days: int = DEFAULT_DAYS) -> tuple[int, int]:
    """``(start, newest)`` epoch seconds: the newest closed minute and ``days`` before it.

    The newest closed minute is ``as_of`` truncated to the minute less 60 s;
    ``days`` below 1 count as 1.
    """
    t = to_utc_datetime(as_of)
    newest = int(t.replace(second=0, microsecond=0).timestamp()) - 60
    return newest - max(int(days), 1) * 86_400, newest


def closed_bar_horizon(candles: DataFrame, as_of: str | _dt.datetime, days: int = DEFAULT_DAYS) -> DataFrame:
    """Candles with ``start <= unix <= newest`` (both inclusive)."""
    start, newest = horizon(as_of, days)
    return candles.where(F.col("unix").between(start, newest))


def reduce_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per (symbol, unix) the first healthy arrival, else the last.

    Arrivals are ordered by ``arrival``, then ``response_id``, then position
    from the oldest epoch (the largest position, since bodies run newest
    first). Both picks are partial aggregates.
    """
    order = F.struct(F.col("arrival"), F.col("response_id"), (-F.col("position")).alias("p"))
    row = F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS[1:]])
    agg = arrivals.groupBy("symbol", "unix").agg(
        F.min_by(row, F.when(healthy(), order)).alias("_first_ok"),
        F.max_by(row, order).alias("_last"),
    )
    chosen = F.coalesce(F.col("_first_ok"), F.col("_last"))
    return agg.select("symbol", chosen.alias("_a"))


def repair_merge(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The merged archive with an ``action`` per key: inserted, updated or kept."""
    chosen = reduce_arrivals(arrivals).select("symbol", F.col("_a.*"))
    st = stored.select("symbol", "unix", F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS[2:]]).alias("_s"))
    ar = chosen.select("symbol", "unix", F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS[2:]]).alias("_n"))
    j = st.join(ar, ["symbol", "unix"], "full_outer")
    has_new = F.col("_n").isNotNull()
    stored_bad = ~healthy("_s.")
    action = (
        F.when(F.col("_s").isNull(), F.lit("inserted"))
        .when(has_new & stored_bad, F.lit("updated"))
        .otherwise(F.lit("kept"))
    )
    pick = F.when(action == "kept", F.col("_s")).otherwise(F.col("_n"))
    return j.select("symbol", "unix", pick.alias("_r"), action.alias("action")).select(
        "symbol", "unix", *[F.col(f"_r.{c}").alias(c) for c in ARCHIVE_COLUMNS[2:]], "action"
    )


def merge_audit(merged: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per instrument: arrivals checked, keys inserted and updated, rows after the merge."""
    counts = merged.groupBy("symbol").agg(
        F.count_if(F.col("action") == "inserted").alias("inserted"),
        F.count_if(F.col("action") == "updated").alias("updated"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    checked = arrivals.groupBy("symbol").agg(F.count(F.lit(1)).alias("checked"))
    return counts.join(checked, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("checked"), F.lit(0)).cast("long").alias("checked"),
        F.col("inserted").cast("long"),
        F.col("updated").cast("long"),
        F.col("total_rows").cast("long"),
    )


def latest_candle(archive: DataFrame) -> DataFrame:
    """Per instrument, the newest candle's epoch, close, date and time, when its close is present."""
    row = F.struct("unix", "close", "date", "time")
    latest = archive.groupBy("symbol").agg(F.max_by(row, F.col("unix")).alias("_r"))
    return latest.select("symbol", "_r.*").where(F.col("close").isNotNull())


def backfill_ranges(
    spark: SparkSession,
    symbols: DataFrame,
    as_of: str | _dt.datetime,
    days: int = DEFAULT_DAYS,
    span_minutes: int = SPAN_MINUTES,
) -> DataFrame:
    """Per instrument, the horizon cut into ranges of at most ``span_minutes``.

    Range k starts at ``start + (k - 1) x span`` for every start before the
    newest closed minute and ends at the lesser of start + span and newest, so
    neighbours share an endpoint.
    """
    start, newest = horizon(as_of, days)
    span = span_minutes * 60
    count = -(-(newest - start) // span)
    k = F.explode(F.sequence(F.lit(1), F.lit(count))).alias("range_no")
    ranges = symbols.select("symbol").distinct().select("symbol", k)
    begin = F.lit(start) + (F.col("range_no") - 1) * span
    end = F.least(begin + span, F.lit(newest))
    return ranges.select(
        "symbol",
        F.col("range_no").cast("int"),
        F.timestamp_seconds(begin).alias("range_start"),
        F.timestamp_seconds(end).alias("range_end"),
    )
