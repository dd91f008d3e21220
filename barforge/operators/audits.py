"""Checks of landed files, stored features and the sources against each other.

``audit_features`` recomputes every stored feature and counts what is missing
or stale; ``quarantine_lines`` and ``feed_quality`` say what became of every
landed line; ``reconcile_sources`` compares the closes that the landed files,
the candle archive and the feature table hold for the same minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numeric import finite_or_null, parse_number
from barforge.functions.timefmt import epoch_seconds, instant_in_range, utc_date
from barforge.operators.candles import dedupe_keep_last, typed_lines
from barforge.operators.features import DEFAULT_BLOCK_ROWS, rolling_features
from barforge.schema import BASE_FEATURES, DEFAULT_PERIODS, PRICES, period_columns
from barforge.sources.landed import csv_multi_scan, field_at, header_check, split_csv_line, spread

#: Largest relative error of a stored feature, and the absolute one as a share of the bar's close.
RELATIVE_ERROR = 1e-6
ABSOLUTE_ERROR = 1e-9


def audit_features(
    store: DataFrame,
    periods: Sequence[int] = DEFAULT_PERIODS,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per instrument and feature, how many stored values are missing or stale.

    Features are recomputed from the stored bars over the whole history, with
    the bar's own VWAP as fallback. NaN and infinity count as NULL. A value is
    missing when only the recomputed one exists, and stale when it should be
    NULL or lies outside the allowed error. Each row's comparisons are combined
    before the shuffle, so a long history reaches no single task.
    """
    names = [*BASE_FEATURES, *period_columns(periods)]
    stored = F.struct(*[finite_or_null(F.col(c)).alias(c) for c in names]).alias("_stored")
    bars = store.select("symbol", "ts", "close", "vwap", "quote_volume", stored)
    fresh = rolling_features(bars, periods, "vwap", block_rows=block_rows)
    size = F.coalesce(F.abs(finite_or_null(F.col("close"))), F.lit(0.0))

    def compared(name: str) -> Column:
        scale = F.lit(1.0) if "_norm_" in name else size
        return F.struct(
            F.lit(name).alias("feature"),
            F.col(f"_stored.{name}").alias("stored"),
            finite_or_null(F.col(name)).alias("expected"),
            scale.alias("scale"),
        )

    rows = fresh.select("symbol", "ts", F.inline(F.array(*[compared(c) for c in names])))
    error = F.abs(F.col("stored") - F.col("expected"))
    allowed = RELATIVE_ERROR * F.abs("expected") + ABSOLUTE_ERROR * F.col("scale")
    missing = F.col("stored").isNull() & F.col("expected").isNotNull()
    stale = F.col("stored").isNotNull() & (F.col("expected").isNull() | (error > allowed))
    bad_ts = F.when(missing | stale, F.col("ts"))
    return rows.groupBy("symbol", "feature").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(missing).alias("missing"),
        F.count_if(stale).alias("stale"),
        F.min(bad_ts).alias("first_bad"),
        F.max(bad_ts).alias("last_bad"),
        F.max(error).alias("largest_error"),
    )


def quarantine_lines(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Lines that cannot become candles: ``file_id, line_no, outcome`` and the unchanged ``line``.

    The outcome is the first that applies: ``unknown_file`` (no such file),
    ``rejected`` (the file lacks a required column), ``bad_epoch`` (no instant
    in the valid range) or ``bad_price`` (one of the four prices is no number).
    """
    files = header_check(feed_files).drop("path", "missing")
    lines = spread(feed_lines.select("file_id", "line_no", "line")).join(files, "file_id", "left")

    def outcome(fields: Column) -> Column:
        number = lambda name: parse_number(field_at(fields, F.col(f"{name}_pos")))
        no_price = F.lit(False)
        for p in PRICES:
            no_price = no_price | number(p).isNull()
        return (
            F.when(F.col("accepted").isNull(), "unknown_file")
            .when(~F.col("accepted"), "rejected")
            .when(instant_in_range(epoch_seconds(number("epoch"))).isNull(), "bad_epoch")
            .when(no_price, "bad_price")
        )

    # A filter would be pushed below the parsing and parse every line twice; exploding the
    # outcomes that exist keeps it to once.
    found = F.array_compact(F.transform(F.array(split_csv_line(F.col("line"))), outcome))
    return lines.select("file_id", "line_no", F.explode(found).alias("outcome"), "line")


def feed_quality(feed_files: DataFrame, feed_lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per landed file, how many lines became candles and why the others did not.

    ``quarantined`` holds the rows of :func:`quarantine_lines`. Every line of a
    known file counts once: in ``rejected``, ``bad_epoch``, ``bad_price``,
    ``superseded`` (another line holds the candle of its instant) or ``kept``.
    """
    bad = ["rejected", "bad_epoch", "bad_price"]
    totals = feed_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    faults = quarantined.groupBy("file_id").agg(*[F.count_if(F.col("outcome") == b).alias(b) for b in bad])
    winners = dedupe_keep_last(typed_lines(csv_multi_scan(feed_files, feed_lines)))
    kept = winners.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("kept"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    rows = feed_files.select("file_id", "path")
    for counts in (totals, faults, kept):
        rows = rows.join(counts, "file_id", "left")
    rows = rows.na.fill(0, ["lines", *bad, "kept"])
    superseded = F.col("lines") - sum((F.col(b) for b in bad), F.col("kept"))
    return rows.select("file_id", "path", "lines", *bad, superseded.alias("superseded"), "kept", "first_ts", "last_ts")


def reconcile_sources(feed_bars: DataFrame, archive: DataFrame, store: DataFrame) -> DataFrame:
    """Per instrument and UTC day, the minutes that each source holds and how far their closes differ.

    ``feed_bars`` are minute bars of the landed files, ``archive`` typed archive
    rows and ``store`` feature-table rows. Only finite closes above 0 count; of
    several in one minute of a source the latest does. ``largest_gap`` is the
    largest (highest - lowest) / lowest close of a minute that two sources hold.
    """
    sources = {
        "feed": feed_bars.select("symbol", "ts", "close"),
        "archive": archive.select("symbol", instant_in_range(F.col("unix").cast("double")).alias("ts"), "close"),
        "store": store.select("symbol", "ts", "close"),
    }
    every = None
    for name, rows in sources.items():
        sound = rows.where(F.col("ts").isNotNull() & (finite_or_null(F.col("close")) > 0))
        sound = sound.withColumn("source", F.lit(name))
        every = sound if every is None else every.unionByName(sound)
    minute = F.floor(F.unix_micros("ts") / 60_000_000).alias("minute")
    latest = [F.max_by("close", F.when(F.col("source") == s, F.col("ts"))).alias(s) for s in sources]
    minutes = every.groupBy("symbol", minute).agg(*latest)
    held = sum((F.col(s).isNotNull().cast("int") for s in sources), F.lit(0))
    low, high = F.least(*sources), F.greatest(*sources)
    day = utc_date(F.timestamp_micros(F.col("minute") * 60_000_000)).alias("day")
    return minutes.groupBy("symbol", day).agg(
        F.count(F.lit(1)).alias("minutes"),
        *[F.count(s).alias(f"{s}_minutes") for s in sources],
        F.count_if(held == len(sources)).alias("shared_minutes"),
        F.max(F.when(held >= 2, (high - low) / low)).alias("largest_gap"),
    )
