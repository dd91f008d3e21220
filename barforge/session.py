"""Session settings and shared-folder helpers.

Jobs write intermediate tables (staging for partition rewrites, streaming
state) under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. The Hadoop file system API is used for existence
checks and for removing staging folders that a job created itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the library relies on: UTC session time (timestamps are UTC
#: instants throughout) and adaptive execution, which picks broadcast or
#: shuffle joins from run-time sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session without a cluster gets a temporary folder when none is set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barforge-shared-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for staging")
    return d.rstrip("/")


def new_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: later jobs reread the files, also after executors
    are lost. The reader gets the written schema, so no file is opened for it.
    """
    path = new_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`staged` for the length of a ``with`` block, read back in the session ``spark``.

    A micro-batch belongs to a session of its stream, in which adaptive execution is
    off. There, every small table would take as many tasks as the session has shuffle
    partitions, each time it is read. It is switched on to write the files.
    """
    path = new_scratch(spark, name)
    try:
        configure(df.sparkSession)
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_dir(spark, path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its form."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (staging); never call it on input paths."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
