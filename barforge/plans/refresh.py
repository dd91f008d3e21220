"""Refresh jobs over a stored, partitioned feature table.

``run_refresh`` recomputes the period features from each instrument's refresh
start and merges them back column-wise; ``run_apply_bar_updates`` merges late
and corrected bars and recomputes every feature from each instrument's
earliest changed bar. Both read only the partitions that each instrument needs
itself, and rewrite only partitions that hold changed rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions.timefmt import utc_date
from barforge.operators.features import DEFAULT_BLOCK_ROWS, context_bars, rolling_features
from barforge.operators.refresh import (
    DEFAULT_LOOKBACK_MINUTES,
    context_start_day,
    feature_high_water,
    latest_bar_updates,
    merge_bar_updates,
    recompute_from,
    refresh_lower_bound,
)
from barforge.schema import BAR_VALUES, DEFAULT_PERIODS, feature_columns
from barforge.session import held, staged
from barforge.sources.store import (
    PARTITION_COLUMNS,
    finish_publishing,
    publish_partitions,
    read_feature_table,
    read_touched,
    upsert_columns_into,
    with_date,
)

log = logging.getLogger(__name__)

#: Newest days of each instrument that are searched first for computed features.
NEWEST_DAYS = 4


def _rows_to_read(spark: SparkSession, table: str, starts: DataFrame, need: int, start_col: str) -> DataFrame:
    """Stored rows from each instrument's start on, and the days before it that hold ``need`` bars.

    Only the partitions that an instrument needs itself are read; they are
    found from the partition columns. A NULL start takes its whole history.
    """
    stored = spark.read.parquet(table)
    day = F.unix_date("date")
    bounds = context_start_day(stored, starts, need, start_col, day=day)
    days = stored.select(*PARTITION_COLUMNS).distinct().join(bounds, "symbol")
    wanted = days.where(F.col("_read_from").isNull() | (day >= F.col("_read_from"))).select(*PARTITION_COLUMNS)
    return read_touched(spark, table, staged(wanted, "partitions")).drop("date")


def stored_high_water(spark: SparkSession, table: str) -> DataFrame:
    """:func:`~barforge.operators.refresh.feature_high_water` of a stored table, from its newest partitions.

    Reads each instrument's newest days first and goes back, four times as far
    each time, only for those without a computed feature so far.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    days = spark.read.parquet(table).select(*PARTITION_COLUMNS).distinct()
    days = staged(days.withColumn("age", F.row_number().over(newest_first)), "partitions")
    found, read, until = [], 0, NEWEST_DAYS
    while not days.where(F.col("age") > read).isEmpty():
        wanted = days.where((F.col("age") > read) & (F.col("age") <= until)).select(*PARTITION_COLUMNS)
        found.append(staged(feature_high_water(read_touched(spark, table, wanted)), "high-water"))
        days = days.join(found[-1], "symbol", "left_anti")
        read, until = until, 4 * until
    return reduce(DataFrame.union, found)


def run_refresh(
    spark: SparkSession,
    table: str,
    since: str | _dt.datetime | None = None,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    periods: Sequence[int] = DEFAULT_PERIODS,
    context: bool = True,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> int:
    """Recompute and merge back the period features; returns rows refreshed.

    Rows before each instrument's start are never written; nothing is written
    when no row is in range.
    """
    finish_publishing(spark, table)
    store = read_feature_table(spark, table)
    if store.isEmpty():
        return 0
    high_water = stored_high_water(spark, table) if since is None else None
    bounds = staged(refresh_lower_bound(store, since, lookback_minutes, high_water), "bounds")
    if context:
        last = spark.read.parquet(table).groupBy("symbol").agg(F.max("date").alias("_last"))
        # An instrument whose bars all lie before its start has nothing to refresh.
        due = F.col("since_ts").isNull() | (F.col("_last") >= utc_date(F.col("since_ts")))
        bounds = bounds.join(last, "symbol").where(due).drop("_last")
        store = _rows_to_read(spark, table, bounds, context_bars(periods), "since_ts")
    bars = store.select("symbol", "ts", "close", "vwap", "quote_volume")
    feats = recompute_from(bars, bounds, periods, "vwap", context=context, block_rows=block_rows)
    n = upsert_columns_into(spark, table, feats, periods)
    log.info("refreshed %d rows", n)
    return n


def run_apply_bar_updates(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    periods: Sequence[int] = DEFAULT_PERIODS,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> int:
    """Apply bar updates to the stored table; returns the number of rows rewritten.

    Only partitions at or after an updated instrument's earliest changed day
    are rewritten; a rerun with the same updates writes the same rows.
    """
    finish_publishing(spark, table)
    columns = feature_columns(periods)
    with ExitStack() as tables:
        latest = tables.enter_context(held(spark, latest_bar_updates(updates), "latest"))
        starts = latest.groupBy("symbol").agg(F.min("ts").alias("_t0"))
        starts = tables.enter_context(held(spark, starts, "starts"))
        store = _rows_to_read(spark, table, starts, context_bars(periods), "_t0")
        merged = merge_bar_updates(store.select("symbol", "ts", *BAR_VALUES), latest).drop("_updated")
        # The windows read the bars twice: to place the blocks and to fill them.
        bars = tables.enter_context(held(spark, merged.join(starts, "symbol"), "bars"))
        fresh = rolling_features(bars, periods, "vwap", block_rows=block_rows).where(F.col("ts") >= F.col("_t0"))
        # Whole partitions are replaced, so rows of a touched day before t0 are written back unchanged.
        same_day = utc_date(F.col("ts")) == utc_date(F.col("_t0"))
        kept = store.join(starts, "symbol").where(same_day & (F.col("ts") < F.col("_t0")))
        obs = Observation("rewritten")
        fresh = fresh.observe(obs, F.count(F.lit(1)).alias("changed"))
        publish_partitions(spark, table, with_date(fresh.select(*columns).unionByName(kept.select(*columns))))
        return int(obs.get["changed"])


__all__ = ["PARTITION_COLUMNS", "run_apply_bar_updates", "run_refresh"]
