"""Inputs that a feed may bring although most do not: stray quotes, broken responses, long histories."""

from __future__ import annotations

import logging
import math
import time

import pytest
from pyspark.sql import functions as F

from barforge.operators.features import block_plan, rolling_features
from barforge.sources.landed import split_csv_line
from barforge.sources.payloads import decode_payloads


def test_only_a_quote_at_a_fields_start_encloses_it(spark):
    lines = ['1,2,wick 5" high', '"a, ""b""",2', ',"",x"y"', '"open,1', "1,2,", '"x",\r']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
    assert got == [["1", "2", 'wick 5" high'], ['a, "b"', "2"], ["", "", 'x"y"'], ['"open', "1"], ["1", "2", ""], ["x", ""]]


def test_invalid_bodies_and_elements_give_no_candle(spark):
    # Responses made up for this test; only the first holds a candle as an array.
    candle = "[1709251200, 1, 2, 1, 2, 3]"
    bodies = [f"[{candle}]", f"[{candle}] x", f'["{candle}"]', f"[{candle}],[{candle}]", '{"message":"x"}', "[]", f'[{candle}, "x", 5]', "[[1, 2", None]
    rows = [(i, "A-USD", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, symbol string, body string").withColumn("arrival", F.current_timestamp())
    got = decode_payloads(df)
    assert got.count() == 2
    assert {(r.unix, r.open, r.close) for r in got.collect()} == {(1709251200, 1.0, 2.0)}


def test_block_planning_is_fast_for_a_long_history(spark):
    hours = 80_000
    bars = spark.range(hours).select(F.lit("A-USD").alias("symbol"), F.timestamp_seconds(F.col("id") * 3600).alias("ts"))
    began = time.monotonic()
    blocks = block_plan(bars, ["symbol"], 20_000, 202).select(F.explode("_targets").alias("t"))
    counts = {r["b"]: r["n"] for r in blocks.groupBy("t.b").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 20_000, 1: 20_202, 2: 20_202, 3: 20_202}
    assert time.monotonic() - began < 60


@pytest.mark.parametrize(("price", "volume"), [(1e-9, 1e-7), (1e-7, 1e3), (1.2e-5, 1e-7), (6e4, 1e19), (1e6, 1.0)])
def test_features_keep_their_precision_at_any_magnitude(spark, price, volume):
    rows = [("A-USD", i, price * (1 + 0.01 * math.sin(i)), volume * (1 + i % 7) * (i % 40 > 15)) for i in range(300)]
    bars = spark.createDataFrame(rows, "symbol string, i int, close double, quote_volume double")
    bars = bars.withColumn("ts", F.timestamp_seconds(F.lit(1709251200) + 60 * F.col("i"))).withColumn("vwap", F.col("close"))
    got = {r["i"]: r for r in rolling_features(bars, (13,)).collect()}

    def levels(i):
        window = rows[max(0, i - 12) : i + 1]
        total = sum(r[3] for r in window)
        vwap = sum(r[2] * r[3] for r in window) / total if total else rows[i][2]
        return sum(r[2] for r in window) / len(window), vwap

    for i in range(2, 300):
        (ma, vwap), (ma_1, vwap_1) = levels(i), levels(i - 1)
        near = lambda a, b: math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9 * rows[i][2])
        assert near(got[i]["ma_13"], ma) and near(got[i]["vwap_13"], vwap)
        assert near(got[i]["ma_slope_13"], ma - ma_1) and near(got[i]["vwap_slope_13"], vwap - vwap_1)
