"""Distributed numbering of rows without a single-partition window.

A window ``row_number()`` partitioned by instrument puts each instrument on one
task, and one without partitioning puts the whole table on one task. Both
break when one instrument holds a large share of the rows. The helpers here
number rows from small per-group counts instead, so the heavy work stays
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.session import staged

#: Rows that one task ranks without help.
ONE_TASK_ROWS = 1_000_000


def sequence_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    out: str = "seq",
    descending: bool = False,
) -> DataFrame:
    """Number rows 1, 2, ... per ``keys`` in ``order``, spread over ``bucket`` groups.

    ``bucket`` must be a monotone function of ``order`` (for example the UTC
    day of a timestamp): rows are counted per ``(keys, bucket)``, those counts
    are prefix-summed per key (one small row per bucket), and a window
    partitioned by ``(keys, bucket)`` numbers rows inside each bucket. No task
    ever holds more than one bucket of one key, and ``order`` must be unique
    within ``keys`` for the numbering to be deterministic.
    """
    keys = list(keys)
    b = "_bucket"
    tagged = df.withColumn(b, bucket)
    counts = tagged.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    row_order = F.col(order).desc() if descending else F.col(order).asc()
    inner = Window.partitionBy(*keys, b).orderBy(row_order)
    return (
        tagged.join(offsets, keys + [b])
        .withColumn(out, F.col("_offset") + F.row_number().over(inner))
        .drop(b, "_offset")
    )


def dense_rank_global(df: DataFrame, col: str, out: str, at_most: int | None = None) -> DataFrame:
    """Dense 1-based rank of ``col`` across the whole table, computed in parallel.

    A table known to hold ``at_most`` so many rows that one task sorts them
    easily (:data:`ONE_TASK_ROWS`) is ranked by an ordinary window. Otherwise
    distinct values are range-partitioned and sorted; each row's position is
    its partition's offset (from one count per partition, a table whose size
    is the partition count) plus its index inside the partition, which
    ``monotonically_increasing_id`` encodes in its low 33 bits. The numbered
    values are written to the shared folder, so the counts and the numbering
    read the same partitions even if a stage is recomputed.
    """
    if at_most is not None and at_most <= ONE_TASK_ROWS:
        return df.withColumn(out, F.dense_rank().over(Window.orderBy(col)))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(col).distinct().repartitionByRange(n, col).sortWithinPartitions(col)
    values = staged(values.withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    values = values.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_idx", F.col("_mid").bitwiseAND((1 << 33) - 1))
    per_part = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = values.join(offsets, "_part").select(col, (F.col("_offset") + F.col("_idx") + 1).cast("int").alias(out))
    return df.join(ranked, col)
