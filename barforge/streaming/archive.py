"""Streaming repair merge of exchange responses into the candle archive.

Responses arrive as a stream in arrival order, however late. A table keeps the
ids of all responses taken so far, and each batch leaves out those that earlier
batches took, so a response delivered again counts once even months later. Each batch is decoded,
validated and kept to the closed-minute horizon, and its arrivals are
repair-merged into the archive table's touched partitions. Applying the
rule batch by batch, in arrival order, gives the same archive as one merge
of all arrivals: a healthy stored candle is never replaced, and a defective
one takes the first healthy arrival, else the last.

Per batch, the checked/inserted/updated counts per instrument are written
under ``batch_id=<n>`` of a counts table before the archive is touched. A
replayed batch keeps the counts it has, so running totals are a sum over batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.operators.repair import DEFAULT_DAYS, closed_bar_horizon, merge_audit, repair_merge
from barforge.schema import ARCHIVE_COLUMNS
from barforge.sources.payloads import decode_payloads, finite_candles
from barforge.session import path_exists
from barforge.sources.store import publish_partitions, read_touched

#: The archive table is partitioned by instrument and UTC day of the epoch
#: (``date`` is already a column of the archive rows).
DAY_PARTITIONS = ("symbol", "day")


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.date_from_unix_date(F.floor(F.col("unix") / 86_400).try_cast("int")))


def seed_archive(spark: SparkSession, archive: DataFrame, table: str) -> bool:
    """Write the starting archive (typed rows) into ``table`` if it does not exist."""
    if path_exists(spark, table):
        return False
    _with_day(archive.select(*ARCHIVE_COLUMNS)).repartition("symbol", "day").write.partitionBy(
        "symbol", "day"
    ).parquet(table)
    return True


def new_responses(spark: SparkSession, batch: DataFrame, taken: str, batch_id: int) -> DataFrame:
    """The responses of a batch that no earlier batch took, each once.

    Ids grow with arrival, so of the ids in ``taken`` only the files whose range
    meets the batch's are read. A replayed batch does not count as an earlier one.
    """
    unique = batch.dropDuplicates(["response_id"])
    if not path_exists(spark, taken):
        return unique
    first, last = batch.agg(F.min("response_id"), F.max("response_id")).first()
    ids = spark.read.schema("response_id long, batch_id long").parquet(taken)
    ids = ids.where((F.col("batch_id") < batch_id) & F.col("response_id").between(first, last))
    return unique.join(ids.select("response_id"), "response_id", "left_anti").select(*batch.columns)


def archive_stream(
    spark: SparkSession,
    payloads: DataFrame,
    archive_table: str,
    counts_table: str,
    checkpoint: str,
    as_of: str | _dt.datetime,
    days: int = DEFAULT_DAYS,
    available_now: bool = True,
    responses_table: str | None = None,
) -> StreamingQuery:
    """Start the stream folding ``payloads`` (a streaming DataFrame) into the archive table.

    ``responses_table`` (default: next to the checkpoint) holds the ids of the
    responses taken, by batch. The archive table must already hold the starting
    archive (see :func:`seed_archive`).
    """
    taken = responses_table or f"{checkpoint.rstrip('/')}-responses"

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = new_responses(spark, batch, taken, batch_id).persist()
        arrivals = closed_bar_horizon(finite_candles(decode_payloads(new)), as_of, days).persist()
        try:
            new.select("response_id").write.mode("overwrite").parquet(f"{taken}/batch_id={batch_id}")
            if arrivals.isEmpty():
                return
            touched = _with_day(arrivals.select("symbol", "unix")).select("symbol", "day").distinct()
            schema = _with_day(arrivals.select(*ARCHIVE_COLUMNS)).schema
            stored = read_touched(spark, archive_table, touched, DAY_PARTITIONS, schema).drop("day")
            merged = repair_merge(stored, arrivals).persist()
            # A replayed batch meets an archive that may hold its candles already: its first counts stand.
            if not path_exists(spark, f"{counts_table}/batch_id={batch_id}"):
                counts = merge_audit(merged, arrivals).where("checked > 0").drop("total_rows")
                counts = counts.withColumn("batch_id", F.lit(batch_id)).coalesce(1)
                counts.write.mode("append").partitionBy("batch_id").parquet(counts_table)
            publish_partitions(spark, archive_table, _with_day(merged.drop("action")), DAY_PARTITIONS)
            merged.unpersist()
        finally:
            arrivals.unpersist()
            new.unpersist()

    writer = payloads.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*ARCHIVE_COLUMNS)


def running_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """Checked, inserted and updated per instrument, summed over all batches so far."""
    c = spark.read.parquet(counts_table)
    return c.groupBy("symbol").agg(
        F.sum("checked").alias("checked"), F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated")
    )
