"""Update job: exchange responses into the candle archive.

Decode the landed responses, keep valid candles inside the closed-minute
horizon, repair-merge them into the archive, write the archive back newest
first with fixed decimals, and report per instrument the merge counts and
the latest close.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barforge.operators.repair import (
    DEFAULT_DAYS,
    closed_bar_horizon,
    latest_candle,
    merge_audit,
    repair_merge,
)
from barforge.plans.build import BuildReport, run_build_from_archive
from barforge.schema import ARCHIVE_COLUMNS
from barforge.session import new_scratch
from barforge.sources.archive import (
    archive_export,
    archive_scan,
    current_archive,
    new_archive,
    read_archive_lines,
    write_archive,
)
from barforge.sources.payloads import decode_payloads, finite_candles


def arrivals(payloads: DataFrame, as_of: str | _dt.datetime, days: int = DEFAULT_DAYS) -> DataFrame:
    """Valid decoded candles inside the horizon, one per (response_id, position)."""
    return closed_bar_horizon(finite_candles(decode_payloads(payloads)), as_of, days)


def merged_archive(
    archive_lines: DataFrame, payloads: DataFrame, as_of: str | _dt.datetime, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The repair-merged archive with its ``action`` column."""
    return repair_merge(archive_scan(archive_lines), arrivals(payloads, as_of, days))


def update_candles(
    archive_lines: DataFrame, payloads: DataFrame, as_of: str | _dt.datetime, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The updated archive, one row per (symbol, unix)."""
    return merged_archive(archive_lines, payloads, as_of, days).select(*ARCHIVE_COLUMNS)


@dataclass
class UpdateReport:
    """Per-instrument merge counts and latest closes, read from ``merged_path``.

    ``merged_path`` is the merged archive (with its action column) staged in
    the shared folder; it backs both reports and may be removed once they
    have been used. ``archive_path`` is the folder of the written archive.
    """

    audit: DataFrame
    latest: DataFrame
    merged_path: str
    archive_path: str


def run_update(
    spark: SparkSession,
    archive_lines: DataFrame | None,
    payloads: DataFrame,
    out: str,
    as_of: str | _dt.datetime,
    days: int = DEFAULT_DAYS,
) -> UpdateReport:
    """Merge, write the archive under ``out`` and return the audit and latest-close tables.

    Without ``archive_lines`` the run starts from the current archive under
    ``out``. Each run writes a folder of its own, which becomes the current
    archive once it is complete, so a run that stops midway leaves the one
    before it as it was (see :func:`barforge.sources.archive.current_archive`).

    The merged archive is materialised once (written, then read back) so the
    export, audit and latest-close reports do not recompute the merge. A rerun
    with the same inputs writes the same archive.
    """
    if archive_lines is None:
        archive_lines = read_archive_lines(spark, current_archive(spark, out))
    arr = arrivals(payloads, as_of, days)
    merged = repair_merge(archive_scan(archive_lines), arr)
    stage = new_scratch(spark, "merged-archive")
    merged.write.parquet(stage)
    merged = spark.read.parquet(stage)
    path = new_archive(spark, out)
    write_archive(archive_export(merged.select(*ARCHIVE_COLUMNS)), path)
    return UpdateReport(merge_audit(merged, arr), latest_candle(merged), stage, path)


def run_updates(
    spark: SparkSession,
    archive_lines: DataFrame | None,
    runs: Sequence[tuple[DataFrame, str]],
    out: str,
    days: int = DEFAULT_DAYS,
) -> list[UpdateReport]:
    """Update the archive once for each (payloads, as_of) of ``runs``, each from the files of the one before."""
    reports = []
    for payloads, as_of in runs:
        reports.append(run_update(spark, archive_lines, payloads, out, as_of, days))
        archive_lines = None
    return reports


def run_update_then_build(
    spark: SparkSession,
    archive_lines: DataFrame | None,
    payloads: DataFrame,
    out: str,
    table: str,
    as_of: str | _dt.datetime,
    days: int = DEFAULT_DAYS,
) -> tuple[UpdateReport, BuildReport]:
    """Update the archive under ``out``, then upsert the features of all its candles into ``table``.

    A rerun gives the same archive and table.
    """
    updated = run_update(spark, archive_lines, payloads, out, as_of, days)
    archive = spark.read.parquet(updated.merged_path).select(*ARCHIVE_COLUMNS)
    return updated, run_build_from_archive(spark, archive, table)
