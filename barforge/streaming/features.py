"""Streaming upkeep of the feature table as bar corrections and new bars arrive.

``bar_updates`` arrives as a stream. Each micro-batch is reduced to the
latest version of each bar (latest ``arrived_at``, then larger
``update_id``) and compared with a small version table, so an older version
arriving later never overwrites a newer one and a replayed batch is a no-op.
The surviving versions are merged into the feature table and every feature
is recomputed from each instrument's earliest changed bar, with context bars
read before it; only partitions from that bar's day on are rewritten.
Structured Streaming checkpoints the progress; the tables are the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barforge.operators.features import DEFAULT_BLOCK_ROWS
from barforge.operators.refresh import latest_bar_updates
from barforge.plans.refresh import run_apply_bar_updates
from barforge.schema import DEFAULT_PERIODS
from barforge.session import held
from barforge.sources.store import SHARD_COLUMNS, create_table, merge_partitions, read_touched, with_shard

VERSION_COLUMNS = ["symbol", "ts", "arrived_at", "update_id"]


def version_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("update_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("shard", T.IntegerType()),
        ]
    )


def newer_than_applied(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Versions in ``latest`` that are newer than the applied version of their key (or unseen)."""
    a = applied.select("symbol", "ts", F.struct("arrived_at", "update_id").alias("_applied"))
    j = latest.join(a, ["symbol", "ts"], "left")
    newer = F.col("_applied").isNull() | (F.struct("arrived_at", "update_id") > F.col("_applied"))
    return j.where(newer).drop("_applied")


def _keep_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    both = stored.unionByName(incoming)
    best = both.groupBy("symbol", "ts", *SHARD_COLUMNS).agg(
        F.max_by(F.struct("arrived_at", "update_id"), F.struct("arrived_at", "update_id")).alias("_v")
    )
    return best.select("symbol", "ts", "_v.arrived_at", "_v.update_id", *SHARD_COLUMNS)


def feature_stream(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    versions_table: str,
    checkpoint: str,
    periods: Sequence[int] = DEFAULT_PERIODS,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream applying ``updates`` (a streaming DataFrame) to the feature table at ``table``."""
    create_table(spark, versions_table, version_schema())

    def apply(batch: DataFrame, batch_id: int) -> None:
        with held(spark, with_shard(latest_bar_updates(batch)), "latest") as latest:
            if latest.isEmpty():
                return
            touched = latest.select(*SHARD_COLUMNS).distinct()
            applied = read_touched(spark, versions_table, touched, SHARD_COLUMNS, version_schema())
            with held(spark, newer_than_applied(latest, applied), "fresh") as fresh:
                if fresh.isEmpty():
                    return
                run_apply_bar_updates(spark, table, fresh.drop(*SHARD_COLUMNS), periods, block_rows)
                merge_partitions(spark, versions_table, fresh.select(*VERSION_COLUMNS, *SHARD_COLUMNS), _keep_latest)

    writer = updates.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
