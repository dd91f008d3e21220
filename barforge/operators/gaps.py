"""Requests that fill the holes of a candle archive.

Every minute from an instrument's oldest candle on is bad when no candle starts
at it or the one that does is defective. Bad minutes are kept as runs, so a hole
of years is one row, and the runs are covered from the oldest on by as few
requests of limited length as possible.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.timefmt import to_utc_datetime
from barforge.operators.repair import SPAN_MINUTES, horizon
from barforge.sources.archive import healthy

#: Candles before this instant are junk epochs.
ARCHIVE_START = "2015-01-01T00:00:00+00:00"


def bad_minutes(archive: DataFrame, oldest: int, newest: int) -> DataFrame:
    """Runs of missing minutes and single defective ones: ``symbol, first, last, defective``.

    Minutes count from the epoch. Candles outside ``oldest`` to ``newest`` (epoch
    seconds, inclusive) are ignored, and a run may reach up to ``newest``.
    """
    whole = F.col("unix") % 60 == 0
    minutes = (
        archive.where(F.col("unix").between(oldest, newest))
        .groupBy("symbol", F.floor(F.col("unix") / 60).alias("minute"))
        .agg(F.max(F.when(whole, healthy())).alias("ok"))
    )
    following = F.lead("minute", 1, newest // 60 + 1).over(Window.partitionBy("symbol").orderBy("minute"))
    own = F.struct(F.col("minute").alias("first"), F.col("minute").alias("last"), F.col("ok").isNotNull().alias("defective"))
    hole = F.struct((F.col("minute") + 1).alias("first"), (following - 1).alias("last"), F.lit(False).alias("defective"))
    runs = minutes.select("symbol", F.coalesce("ok", F.lit(False)).alias("ok"), own.alias("own"), hole.alias("hole"))
    kept = F.array(F.when(~F.col("ok"), F.col("own")), F.when(F.col("hole.first") <= F.col("hole.last"), F.col("hole")))
    return runs.select("symbol", F.explode(F.filter(kept, lambda r: r.isNotNull())).alias("r")).select("symbol", "r.*")


def cover_runs(runs: DataFrame, span: int) -> DataFrame:
    """The fewest ranges of at most ``span`` minutes that cover all runs, numbered from the oldest.

    A range starts at the first minute that no earlier one covers, so each
    depends on the one before it. A task reads its instruments' runs in order and
    holds one batch of them and one open range, however long the archive.
    """

    def covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, number, start, end, counts = None, 0, None, None, [0, 0]
        for batch in batches:
            done = []
            for name, first, last, defective in batch.itertuples(index=False):
                if name != symbol:
                    if start is not None:
                        done.append((symbol, number, start, end, *counts))
                    symbol, number, start = name, 0, None
                while first <= last:
                    if start is None or first > start + span:
                        if start is not None:
                            done.append((symbol, number, start, end, *counts))
                        number, start, counts = number + 1, first, [0, 0]
                    end = min(last, start + span)
                    counts[defective] += end - first + 1
                    first = end + 1
            yield pd.DataFrame(done, columns=columns)
        if start is not None:
            yield pd.DataFrame([(symbol, number, start, end, *counts)], columns=columns)

    columns = ["symbol", "range_no", "start", "end", "missing", "defective"]
    ordered = runs.select("symbol", "first", "last", "defective").repartition("symbol").sortWithinPartitions("symbol", "first")
    return ordered.mapInPandas(covered, "symbol string, range_no int, start long, end long, missing long, defective long")


def plan_archive_repairs(archive: DataFrame, as_of: str | _dt.datetime, span_minutes: int = SPAN_MINUTES) -> DataFrame:
    """Per instrument, the time ranges to request so that its whole archive has no bad minute.

    ``missing`` and ``defective`` count the bad minutes of each kind in a range.
    The newest minute is the last one closed at ``as_of``. Instruments without
    candles or bad minutes give no row.
    """
    oldest, newest = int(to_utc_datetime(ARCHIVE_START).timestamp()), horizon(as_of)[1]
    ranges = cover_runs(bad_minutes(archive.where("symbol is not null"), oldest, newest), span_minutes)
    return ranges.select(
        "symbol",
        "range_no",
        F.timestamp_seconds(F.col("start") * 60).alias("range_start"),
        F.timestamp_seconds(F.col("end") * 60).alias("range_end"),
        "missing",
        "defective",
    )
