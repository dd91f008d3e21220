"""Incremental recomputation of stored features.

A feature row depends on at most ``max(periods) + 1`` earlier bars, so
recomputing the rows from a start instant needs only that many earlier bars
as context, not the whole history. The context start is found from per-day
bar counts (one small row per instrument and day): walking back from the
start day, the first day by which enough bars have been seen bounds the read.
The windows then run over context plus range, and only the range is
returned.

:func:`refresh_features` with ``context=False`` restarts the windows at the
first row read, for comparison with refreshes that read no context.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.timefmt import MICROS_PER_DAY, utc_day, utc_literal
from barforge.operators.features import DEFAULT_BLOCK_ROWS, context_bars, rolling_features
from barforge.schema import BAR_VALUES, DEFAULT_PERIODS, feature_columns, period_columns

#: Default look-back of the refresh, in minutes (not bars).
DEFAULT_LOOKBACK_MINUTES = 400


def feature_high_water(store: DataFrame) -> DataFrame:
    """Per instrument, the latest ``ts`` whose ``ma_200`` is computed (no row if none)."""
    return store.where(F.col("ma_200").isNotNull()).groupBy("symbol").agg(F.max("ts").alias("high_water"))


def refresh_lower_bound(
    store: DataFrame,
    since: str | _dt.datetime | None = None,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    high_water: DataFrame | None = None,
) -> DataFrame:
    """Per instrument of the store, the refresh start ``since_ts``.

    An explicit ``since`` applies to every instrument. Otherwise it is the high
    water less ``lookback_minutes`` minutes, or NULL (refresh from the first
    row) when the instrument has no high water. ``high_water`` gives it where
    it is known already.
    """
    symbols = store.select("symbol").distinct()
    if since is not None:
        return symbols.select("symbol", utc_literal(since).alias("since_ts"))
    hw = feature_high_water(store) if high_water is None else high_water
    since_ts = F.col("high_water") - F.make_dt_interval(mins=F.lit(lookback_minutes))
    return symbols.join(hw, "symbol", "left").select("symbol", since_ts.alias("since_ts"))


def store_range_scan(store: DataFrame, bounds: DataFrame, columns: Sequence[str] = ("close", "vwap", "quote_volume")) -> DataFrame:
    """Stored rows at or after each instrument's ``since_ts`` (all rows when it is NULL)."""
    joined = store.join(bounds, "symbol")
    keep = F.col("since_ts").isNull() | (F.col("ts") >= F.col("since_ts"))
    return joined.where(keep).select("symbol", "ts", *columns)


def context_start_day(
    bars: DataFrame,
    starts: DataFrame,
    need: int,
    start_col: str = "since_ts",
    day: Column | None = None,
) -> DataFrame:
    """Per instrument with a start, the first UTC day to read so that at least
    ``need`` bars precede the start day (NULL: read from the beginning).

    ``starts`` has ``symbol`` and ``start_col``; a NULL start means the whole
    history is recomputed. Only per-day counts are shuffled. ``day`` is the
    bar's UTC day number; on a table partitioned by date, pass the partition
    column (``F.unix_date("date")``) so counting reads no data columns.
    """
    start_day = utc_day(F.col(start_col))
    day = utc_day(F.col("ts")) if day is None else day
    per_day = (
        bars.select("symbol", day.alias("_day"))
        .join(starts.where(F.col(start_col).isNotNull()), "symbol")
        .where(F.col("_day") < start_day)
        .groupBy("symbol", "_day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("symbol").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    enough = per_day.withColumn("_cum", F.sum("_n").over(w)).where(F.col("_cum") >= need)
    first_day = enough.groupBy("symbol").agg(F.max("_day").alias("_read_from"))
    return starts.join(first_day, "symbol", "left").select(
        "symbol",
        start_col,
        F.when(F.col(start_col).isNotNull(), F.col("_read_from")).alias("_read_from"),
    )


def _read_filter(read_from: Column) -> Column:
    return read_from.isNull() | (F.col("ts") >= F.timestamp_micros(read_from.cast("long") * MICROS_PER_DAY))


def recompute_from(
    bars: DataFrame,
    starts: DataFrame,
    periods: Sequence[int] = DEFAULT_PERIODS,
    fallback: str = "vwap",
    base_features: bool = False,
    context: bool = True,
    start_col: str = "since_ts",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Features of the rows at or after each instrument's start, using earlier bars as context.

    ``bars`` has ``symbol, ts`` and the bar values the features need;
    ``starts`` has ``symbol`` and ``start_col`` (NULL: the whole history).
    Instruments absent from ``starts`` are not recomputed. With
    ``context=False`` windows restart at the first row in range.
    """
    if context:
        bounds = context_start_day(bars, starts, context_bars(periods), start_col)
        rows = bars.join(bounds, "symbol").where(_read_filter(F.col("_read_from"))).drop("_read_from")
    else:
        rows = bars.join(starts, "symbol").where(F.col(start_col).isNull() | (F.col("ts") >= F.col(start_col)))
    feats = rolling_features(rows, periods, fallback, block_rows=block_rows, base_features=base_features)
    in_range = F.col(start_col).isNull() | (F.col("ts") >= F.col(start_col))
    return feats.where(in_range).drop(start_col)


def refresh_features(
    store: DataFrame,
    since: str | _dt.datetime | None = None,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    periods: Sequence[int] = DEFAULT_PERIODS,
    context: bool = True,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Key and recomputed period features of every stored row at or after its refresh start.

    Means skip NULL closes and ``vwap_N`` falls back to the stored bar VWAP.
    ``context=True`` (the default) reads earlier bars as context so refreshed
    rows equal a full rebuild; ``context=False`` restarts windows at the first
    row read, without context.
    """
    bounds = refresh_lower_bound(store, since, lookback_minutes)
    bars = store.select("symbol", "ts", "close", "vwap", "quote_volume")
    feats = recompute_from(bars, bounds, periods, "vwap", False, context, "since_ts", block_rows)
    return feats.select("symbol", "ts", *period_columns(periods))


def latest_bar_updates(updates: DataFrame) -> DataFrame:
    """The current version of each updated bar: latest ``arrived_at``, then larger ``update_id``.

    A version delivered twice has one ``update_id``, so it counts once. The
    reduction is a partial aggregate, so a key with many versions is combined
    before the shuffle.
    """
    cols = ["update_id", *BAR_VALUES, "arrived_at"]
    agg = updates.groupBy("symbol", "ts").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("arrived_at", "update_id")).alias("_v")
    )
    return agg.select("symbol", "ts", *[F.col(f"_v.{c}").alias(c) for c in cols])


def merge_bar_updates(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Store rows with the updated keys' eight bar values replaced, and new bars added.

    Adds ``_updated`` (true for keys in ``latest``). Feature columns keep their
    stored values; new bars have them NULL.
    """
    upd = latest.select("symbol", "ts", *[F.col(c).alias(f"_u_{c}") for c in BAR_VALUES]).withColumn(
        "_updated", F.lit(True)
    )
    joined = store.join(upd, ["symbol", "ts"], "full_outer")
    hit = F.col("_updated").isNotNull()
    out = []
    for c in store.columns:
        if c in BAR_VALUES:
            out.append(F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, hit.alias("_updated"))


def apply_bar_updates(
    store: DataFrame,
    updates: DataFrame,
    periods: Sequence[int] = DEFAULT_PERIODS,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The whole feature table after applying the latest bar updates.

    Per instrument, ``t0`` is its earliest updated bar; rows at or after ``t0``
    get all features recomputed over the merged history (with the bar-VWAP
    fallback), earlier rows and instruments without updates keep stored
    values. Only the rows of updated instruments from their context start
    day onward are joined with the updates and recomputed; all other rows
    pass through without a shuffle (the per-instrument bounds are a small
    table that adaptive execution broadcasts when its size allows).
    """
    latest = latest_bar_updates(updates)
    starts = latest.groupBy("symbol").agg(F.min("ts").alias("_t0"))
    bounds = context_start_day(store, starts, context_bars(periods), "_t0")
    tagged = store.join(bounds, "symbol", "left")
    updated = F.col("_t0").isNotNull()
    untouched = tagged.where(~updated | (F.col("ts") < F.col("_t0"))).select(*feature_columns(periods))
    window_rows = tagged.where(updated & _read_filter(F.col("_read_from"))).select(*store.columns)
    merged = merge_bar_updates(window_rows, latest).drop("_updated")
    bars = merged.select("symbol", "ts", *BAR_VALUES).join(starts, "symbol")
    feats = rolling_features(bars, periods, "vwap", block_rows=block_rows, base_features=True)
    fresh = feats.where(F.col("ts") >= F.col("_t0")).select(*feature_columns(periods))
    return untouched.unionByName(fresh)
