"""Streaming ingestion of landed candle lines into clean candles and minute bars.

``feed_lines`` arrives as a stream; ``feed_files`` is a static lookup of
headers. Each micro-batch is parsed and validated like the batch job, reduced
to one winner per (symbol, ts), and merged into the clean candle table: a
line replaces the stored candle only if it wins by the same rule (later file
path, then later line), so the order of arrival does not matter and a
replayed batch changes nothing. The candle table keeps the winner's path and
line number for that comparison.

With a bar table, the bars of every minute a batch touched are rebuilt from
the merged candles, so repeated or corrected lines change their bar rather
than adding to it, and bars whose lines arrive late are corrected. A bar is
emitted once its minute has closed, that is once the instrument's stream has
reached a candle at or after the minute's end; minutes still open wait in a
small pending table (one row per instrument and open minute) and are emitted
when a later line closes them, or by :func:`flush_open_bars` at the end of
the input. Both state tables are versioned by batch, so a replayed batch
reads the state its first run read.

Progress is checkpointed by Structured Streaming; the tables are the state.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barforge.operators.bars import bar_aggregate, fixed_bucket
from barforge.operators.winners import accepted_files, batch_winners, candle_state_schema, merge_candles
from barforge.schema import BAR_VALUES, CANDLE_VALUES
from barforge.session import held
from barforge.sources.store import SHARD_COLUMNS, create_table, merge_partitions, read_touched, with_shard
from barforge.operators.merges import upsert_rows

log = logging.getLogger(__name__)

MINUTE_US = 60_000_000


def bar_state_schema() -> T.StructType:
    fields = [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
    fields += [T.StructField(c, T.DoubleType()) for c in BAR_VALUES]
    fields += [T.StructField("date", T.DateType()), T.StructField("shard", T.IntegerType())]
    return T.StructType(fields)


def rebuild_bars(spark: SparkSession, candle_table: str, touched_keys: DataFrame) -> DataFrame:
    """One-minute bars of the touched (symbol, minute) buckets from the merged candles."""
    buckets = touched_keys.select("symbol", fixed_bucket(F.col("ts"), MINUTE_US).alias("_bucket")).distinct()
    parts = with_shard(buckets.withColumnRenamed("_bucket", "ts")).select(*SHARD_COLUMNS).distinct()
    candles = read_touched(spark, candle_table, parts, SHARD_COLUMNS).withColumn(
        "_bucket", fixed_bucket(F.col("ts"), MINUTE_US)
    )
    candles = candles.join(buckets, ["symbol", "_bucket"], "left_semi")
    return with_shard(bar_aggregate(candles))


def _state_version(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state written by the latest batch before ``batch_id`` (empty if none)."""
    from barforge.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    prior = versions.where(F.col("batch_id") < batch_id)
    last = prior.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return prior.where(F.col("batch_id") == last).drop("batch_id")


def _write_state(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


LATEST_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())])
PENDING_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())])


def emit_closed_bars(
    spark: SparkSession, candle_table: str, bar_table: str, state: str, winners: DataFrame, batch_id: int
) -> None:
    """Upsert the bars of touched or pending minutes that have closed; keep the rest pending."""
    latest_prev = _state_version(spark, f"{state}/latest", batch_id, LATEST_SCHEMA)
    pending_prev = _state_version(spark, f"{state}/pending", batch_id, PENDING_SCHEMA)
    seen = winners.groupBy("symbol").agg(F.max("ts").alias("ts"))
    latest = latest_prev.unionByName(seen).groupBy("symbol").agg(F.max("ts").alias("ts"))
    touched = winners.select("symbol", fixed_bucket(F.col("ts"), MINUTE_US).alias("ts"))
    candidates = touched.unionByName(pending_prev).distinct()
    end = F.col("ts") + F.expr("INTERVAL 1 MINUTE")
    with ExitStack() as tables:
        latest = tables.enter_context(held(spark, latest, "latest"))
        flagged = candidates.join(latest.withColumnRenamed("ts", "_seen"), "symbol").withColumn(
            "_closed", F.col("_seen") >= end
        )
        flagged = tables.enter_context(held(spark, flagged, "minutes"))
        closed = flagged.where(F.col("_closed")).select("symbol", "ts")
        if not closed.isEmpty():
            _emit(spark, candle_table, bar_table, closed)
        _write_state(flagged.where(~F.col("_closed")).select("symbol", "ts"), f"{state}/pending", batch_id)
        _write_state(latest, f"{state}/latest", batch_id)


def _emit(spark: SparkSession, candle_table: str, bar_table: str, minutes: DataFrame) -> None:
    """Rebuild the bars of ``minutes`` and upsert them."""
    with held(spark, rebuild_bars(spark, candle_table, minutes), "bars") as bars:
        merge_partitions(spark, bar_table, bars, lambda s, i: upsert_rows(s, i))


def flush_open_bars(spark: SparkSession, candle_table: str, bar_table: str, state: str) -> int:
    """Emit the bars of minutes still open at the end of the input; returns how many."""
    pending = _state_version(spark, f"{state}/pending", 1 << 62, PENDING_SCHEMA)
    n = pending.count()
    if n:
        _emit(spark, candle_table, bar_table, pending)
    return n


def candle_stream(
    spark: SparkSession,
    lines: DataFrame,
    feed_files: DataFrame,
    candle_table: str,
    checkpoint: str,
    bar_table: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    bar_state: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the clean candle (and optionally bar) table current.

    ``lines`` is a streaming DataFrame with ``file_id, line_no, line``. Files
    lacking a required column are logged by path and their lines ignored.
    With ``bar_table``, ``bar_state`` (default: next to the checkpoint) holds
    the pending open minutes and each instrument's latest candle time.
    """
    from barforge.plans.build import report_rejected

    report_rejected(feed_files)
    files = accepted_files(feed_files).persist()
    create_table(spark, candle_table, candle_state_schema())
    if bar_table:
        create_table(spark, bar_table, bar_state_schema())
    state = bar_state or f"{checkpoint.rstrip('/')}-bar-state"
    # State versions this run wrote; a replayed batch only reads the one before
    # it, so versions two batches old are removed.
    written: list[int] = []

    def drop_old_versions(batch_id: int) -> None:
        from barforge.session import remove_own_dir

        for v in [v for v in written if v < batch_id - 1]:
            for name in ("pending", "latest"):
                remove_own_dir(spark, f"{state}/{name}/batch_id={v}")
            written.remove(v)

    def apply(batch: DataFrame, batch_id: int) -> None:
        with held(spark, batch_winners(batch, files), "winners") as winners:
            if winners.isEmpty():
                return
            merge_partitions(spark, candle_table, winners, merge_candles)
            if bar_table:
                emit_closed_bars(spark, candle_table, bar_table, state, winners.select("symbol", "ts"), batch_id)
                written.append(batch_id)
                drop_old_versions(batch_id)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_candles(spark: SparkSession, candle_table: str) -> DataFrame:
    """The clean candle table in the batch job's columns."""
    return spark.read.parquet(candle_table).select("symbol", "ts", *CANDLE_VALUES)


def read_bars(spark: SparkSession, bar_table: str) -> DataFrame:
    return spark.read.parquet(bar_table).select("symbol", "ts", *BAR_VALUES)
