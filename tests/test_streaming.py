"""Streaming jobs: results equal the batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from barforge.operators.candles import clean_candles
from barforge.operators.bars import resample
from barforge.operators.refresh import apply_bar_updates
from barforge.plans.update import update_candles
from barforge.streaming.candles import candle_stream, flush_open_bars, read_bars, read_clean_candles
from barforge.streaming import candles as candle_module

from .compare import assert_same

AS_OF = "2024-03-31T00:01:30+00:00"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in
            ("feed_files", "feed_lines", "archive_lines", "payloads", "feature_store", "bar_updates")}


def land(df, order_col, landing, parts):
    """Append ``df`` to ``landing`` in ``parts`` slices of ``order_col`` (one file each)."""
    cuts = df.select(F.col(order_col).cast("double").alias("o")).approxQuantile("o", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond &= F.col(order_col).cast("double") > bounds[i]
        if bounds[i + 1] is not None:
            cond &= F.col(order_col).cast("double") <= bounds[i + 1]
        df.where(cond).repartition(1).write.mode("append").parquet(landing)
        time.sleep(0.05)


def reader(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_candles_and_bars_survive_restart(spark, tables, scratch):
    files, lines = tables["feed_files"], tables["feed_lines"]
    arriving = lines.join(files.select("file_id", "landed_at"), "file_id").select(*lines.columns, "landed_at")
    landing, ck = os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    first = arriving.where(F.col("landed_at") < F.lit("2024-03-20"))
    land(first, "landed_at", landing, 2)
    q = candle_stream(spark, reader(spark, landing, arriving.schema), files, f"{scratch}/candles", ck, f"{scratch}/bars")
    q.awaitTermination()
    land(arriving.where(F.col("landed_at") >= F.lit("2024-03-20")), "landed_at", landing, 2)
    q = candle_stream(spark, reader(spark, landing, arriving.schema), files, f"{scratch}/candles", ck, f"{scratch}/bars")
    q.awaitTermination()
    want = clean_candles(files, lines)
    open_bars = read_bars(spark, f"{scratch}/bars").count()
    assert resample(want, "1min").count() - open_bars >= 1  # each symbol's last minute is still open
    assert flush_open_bars(spark, f"{scratch}/candles", f"{scratch}/bars", f"{ck}-bar-state") >= 1
    assert_same(read_clean_candles(spark, f"{scratch}/candles").toPandas(), want.toPandas(), ["symbol", "ts"])
    assert_same(read_bars(spark, f"{scratch}/bars").toPandas(), resample(want, "1min").toPandas(), ["symbol", "ts"])


@pytest.fixture
def many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def record_partitions(monkeypatch, module, function, argument):
    """Number of partitions of one argument at each call of a module's function."""
    seen, original = [], getattr(module, function)

    def recording(*args, **kwargs):
        seen.append(args[argument].rdd.getNumPartitions())
        return original(*args, **kwargs)

    monkeypatch.setattr(module, function, recording)
    return seen


def test_small_batches_of_lines_take_few_tasks(spark, scratch, monkeypatch, many_shuffle_partitions):
    files = spark.createDataFrame([(1, "S", "p", "unix,open,high,low,close")], "file_id long, symbol string, path string, header string")
    rows = [(1, i, f"{1711843200 + 20 * i},1,2,1,2") for i in range(60)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    seen = record_partitions(monkeypatch, candle_module, "merge_partitions", 2)
    stream = reader(spark, f"{scratch}/landing", lines.schema)
    candle_stream(spark, stream, files, f"{scratch}/candles", f"{scratch}/ck", f"{scratch}/bars").awaitTermination()
    flush_open_bars(spark, f"{scratch}/candles", f"{scratch}/bars", f"{scratch}/ck-bar-state")
    assert read_bars(spark, f"{scratch}/bars").count() == 20
    assert len(seen) == 3 and max(seen) < 10
