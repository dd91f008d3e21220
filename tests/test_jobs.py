"""Jobs over a stored feature table: builds, refresh, upserts and bar updates."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from barforge.operators.features import rolling_features
from barforge.operators.refresh import feature_high_water

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ramp(spark, n=1000, symbol="R"):
    """n consecutive minute bars with close = 100 + i and quote volume 1."""
    rows = [
        (symbol, T0 + dt.timedelta(minutes=i), float(T0.timestamp() + 60 * i), 100.0 + i, 100.0 + i, 100.0 + i,
         100.0 + i, 100.0 + i, 1.0, 1.0)
        for i in range(n)
    ]
    return spark.createDataFrame(
        rows,
        "symbol string, ts timestamp, unix double, open double, high double, low double, close double, vwap double, base_volume double, quote_volume double",
    )


def by_minute(df, col):
    return {int((r["ts"].replace(tzinfo=UTC) - T0).total_seconds() // 60): r[col] for r in df.select("ts", col).collect()}


def test_one_huge_value_leaves_other_windows_alone(spark):
    closes = [100 + i % 7 / 8 for i in range(600)]
    volumes = [0.01 * (i % 5) for i in range(600)]
    closes[100], volumes[300] = 1e19, 1e19
    rows = [("S", T0 + dt.timedelta(minutes=i), c, q, c) for i, (c, q) in enumerate(zip(closes, volumes))]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, close double, quote_volume double, vwap double")
    got = {r["ts"].replace(tzinfo=dt.timezone.utc): r for r in rolling_features(bars, (13,)).collect()}
    for i in [*range(13, 100), *range(113, 300), *range(313, 600)]:
        c, q = closes[i - 12 : i + 1], volumes[i - 12 : i + 1]
        row = got[rows[i][1]]
        assert math.isclose(row["ma_13"], math.fsum(c) / 13, rel_tol=1e-12)
        assert math.isclose(row["vwap_13"], math.fsum(x * y for x, y in zip(c, q)) / math.fsum(q), rel_tol=1e-12)


def snapshot(spark, df, path):
    """A copy of ``df`` in its own folder, unaffected by later rewrites of its source."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_blocked_windows_with_buckets_larger_than_blocks(spark):
    # Second bars: one hour bucket holds 3,600 bars, far more than a block.
    n = 9000
    rows = [("S", T0 + dt.timedelta(seconds=i * (1 if i < 5000 else 7)), 50.0 + (i % 97) * 0.5, float(i % 5))
            for i in range(n)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, close double, quote_volume double").withColumn(
        "vwap", F.col("close")
    )
    plain = rolling_features(bars, block_rows=None)
    blocked = rolling_features(bars, block_rows=202)
    assert blocked.count() == n
    assert plain.exceptAll(blocked).count() == 0


def test_update_job_writes_archive_and_reruns_unchanged(spark, scratch, sf_small):
    from barforge.plans.update import run_update
    from barforge.schema import ARCHIVE_HEADER

    lines = spark.read.parquet(f"{sf_small}/archive_lines.parquet")
    payloads = spark.read.parquet(f"{sf_small}/payloads.parquet")
    out = os.path.join(scratch, "archive")
    as_of = "2024-03-31T00:01:30+00:00"
    report = run_update(spark, lines, payloads, out, as_of)

    def files_text(out):
        text = {}
        for sym_dir in sorted(os.listdir(out)):
            if not sym_dir.startswith("symbol="):
                continue
            parts = sorted(f for f in os.listdir(os.path.join(out, sym_dir)) if f.startswith("part-"))
            body = []
            for f in parts:
                with open(os.path.join(out, sym_dir, f)) as fh:
                    body += fh.read().splitlines()
            text[sym_dir] = body
        return text

    first = files_text(report.archive_path)
    assert set(first) == {f"symbol={r['symbol']}" for r in report.audit.collect()}
    for body in first.values():
        assert body[0] == ARCHIVE_HEADER
        epochs = [int(line.split(",")[0]) for line in body[1:]]
        assert epochs == sorted(epochs, reverse=True)
    assert all(r["close"] is not None for r in report.latest.collect())
    assert files_text(run_update(spark, lines, payloads, out, as_of).archive_path) == first


def test_timestamp_text_round_trip(spark):
    from barforge.functions.timefmt import parse_timestamp_text, timestamp_text

    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=3661.75),)], "ts timestamp")
    row = df.select(timestamp_text(F.col("ts")).alias("t")).select("t", parse_timestamp_text(F.col("t")).alias("back")).first()
    assert row["t"] == "2024-01-01 01:01:01"
    assert row["back"].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=3661)


def test_hot_symbol_spreads_over_blocks(spark, sf_small):
    from barforge.operators.bars import resample
    from barforge.operators.candles import clean_candles
    from barforge.operators.features import block_plan, context_bars

    files = spark.read.parquet(f"{sf_small}/feed_files.parquet")
    lines = spark.read.parquet(f"{sf_small}/feed_lines.parquet")
    bars = resample(clean_candles(files, lines), "1min")
    plan = block_plan(bars, ["symbol"], 500, context_bars((13, 21, 50, 100, 200)))
    blocks = plan.select("symbol", F.explode("_targets").alias("t")).groupBy("symbol").agg(
        F.countDistinct("t.b").alias("blocks")
    )
    per_symbol = {r["symbol"]: r["blocks"] for r in blocks.collect()}
    sizes = {r["symbol"]: r["count"] for r in bars.groupBy("symbol").count().collect()}
    for sym, n in sizes.items():
        assert per_symbol[sym] >= n // 500 - 1


@pytest.mark.parametrize("name", ["resample_weekly_bars", "resample_bars_odd_frequency", "decode_payloads"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_small, name):
    from barforge.plans import queries

    def snap():
        df = getattr(queries, name)(spark, sf_small)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    base = snap()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert snap() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
