"""Loading new files into a feature table without reading the earlier ones."""

from __future__ import annotations

import datetime as dt
from barforge.operators import sequence
from barforge.operators.candles import clean_candles
from barforge.sources.landed import spread

T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def landed(spark, files: dict[str, list[tuple[float, float]]], first_id: int = 0):
    """Files by path, each with (minute after T0, close) lines."""
    names = [(first_id + i, p, "S", "unix,open,high,low,close,volume") for i, p in enumerate(files)]
    lines = [
        (first_id + i, k, f"{int(T0.timestamp()) + 60 * minute},{close},{close},{close},{close},2")
        for i, rows in enumerate(files.values())
        for k, (minute, close) in enumerate(rows, 1)
    ]
    return (
        spark.createDataFrame(names, "file_id long, path string, symbol string, header string"),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    )


def test_few_large_splits_are_parsed_on_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, 2)).rdd.getNumPartitions() == cores
    assert spread(spark.range(0, 100, 1, cores + 1)).rdd.getNumPartitions() == cores + 1


def test_cleaning_combines_lines_without_sorting_them(spark):
    plan = clean_candles(*landed(spark, {"a.csv": [(0, 1.0)]}))._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("HashAggregate") :]
    assert "SortAggregate" not in plan and "Sort [symbol" not in below


def test_files_are_ranked_alike_in_one_task_and_in_many(spark, monkeypatch):
    files = spark.createDataFrame([(f"p{i * 7 % 50:02}",) for i in range(100)], "path string").repartition(5)
    ranks = [
        {(r.path, r.k) for r in sequence.dense_rank_global(files, "path", "k", at_most=rows).collect()} for rows in (100, None)
    ]
    assert ranks[0] == ranks[1] == {(f"p{i:02}", i + 1) for i in range(50)}
