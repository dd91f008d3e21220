"""How well stored features rank what prices do next.

``feature_signal_report`` gives each normalised feature's daily rank correlation
with the coming change in price, over all instruments together. Ranks need a
day's values in order. Values are therefore cut into bands of like size, whose
counts say how many values lie below a band, and only the values of one band are
sorted together. No task holds a whole day, however many instruments there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.numeric import finite_or_null
from barforge.functions.timefmt import utc_date
from barforge.schema import DEFAULT_PERIODS, period_columns

#: How far ahead a bar's outcome lies.
OUTCOME_MINUTES = 60

#: Bands for each doubling of a value.
BANDS_PER_OCTAVE = 16


def _band(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows: its sign with its size on a logarithmic scale."""
    size = F.floor(F.log2(F.abs(value)) * BANDS_PER_OCTAVE) + 1100 * BANDS_PER_OCTAVE
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value).cast("long") * size)


def mean_rank(df: DataFrame, keys: Sequence[str], value: str, band: Column, out: str) -> DataFrame:
    """Add ``out``: the rank of ``value`` within ``keys``, where equal values share their mean rank.

    ``band`` must never fall as ``value`` grows. Each (keys, band) is sorted on its own.
    """
    tagged = df.withColumn("_band", band)
    counts = tagged.groupBy(*keys, "_band").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_band", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_below"))
    own = Window.partitionBy(*keys, "_band")
    # Ranges of equal values: the rows up to and with this value, and those below it.
    upto = F.count(F.lit(1)).over(own.orderBy(value))
    rank = F.col("_below") + (F.rank().over(own.orderBy(value)) + upto) / 2
    return tagged.join(counts, [*keys, "_band"]).withColumn(out, rank).drop("_band", "_below")


def feature_signal_report(store: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """Per UTC day and normalised feature: ``pairs`` and ``rank_correlation`` with the outcome.

    A bar's outcome is its symbol's close exactly :data:`OUTCOME_MINUTES` later,
    divided by its own; both must be above zero. NaN and infinity count as NULL.
    The correlation is NULL with fewer than two pairs, or where all features or
    all outcomes of the day are equal.
    """
    names = [c for c in period_columns(periods) if "_norm_" in c]
    close = finite_or_null(F.col("close"))
    later = store.select("symbol", (F.col("ts") - F.expr(f"interval {OUTCOME_MINUTES} minutes")).alias("ts"), close.alias("_later"))
    bars = store.select("symbol", "ts", close.alias("close"), *[finite_or_null(F.col(c)).alias(c) for c in names])
    bars = bars.where("close > 0").join(later.where("_later > 0"), ["symbol", "ts"])
    bars = bars.select(utc_date(F.col("ts")).alias("day"), (F.col("_later") / F.col("close")).alias("outcome"), *names)
    pairs = bars.unpivot(["day", "outcome"], names, "feature", "value").where("value is not null")

    keys = ["day", "feature"]
    ranked = mean_rank(pairs, keys, "value", _band(F.col("value")), "_x")
    ranked = mean_rank(ranked, keys, "outcome", _band(F.col("outcome") - 1), "_y")
    varied = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    # The corr function fails where one side has a single value.
    correlation = F.try_divide(F.covar_pop("_x", "_y"), F.stddev_pop("_x") * F.stddev_pop("_y"))
    found = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("pairs"), F.when(varied, correlation).alias("rank_correlation"))
    days = store.select(utc_date(F.col("ts")).alias("day")).where("day is not null").distinct()
    every = days.select("day", F.explode(F.array(*[F.lit(c) for c in names])).alias("feature"))
    return every.join(found, keys, "left").select(*keys, F.coalesce("pairs", F.lit(0)).alias("pairs"), "rank_correlation")
