"""Rolling moving-average and VWAP features over bars.

Windows count bars, not time, and give a value from an instrument's first
bar. For each period N:

* ``ma_N``: mean of the non-NULL closes of the last N bars;
* ``vwap_N``: sum(close x quote volume) / sum(quote volume) over the last N
  bars when that volume is positive, else a fallback (the bar's close when
  building, the bar's own VWAP when refreshing stored bars);
* ``*_slope_N``: one-bar difference; ``*_slope_of_slope_N``: difference of that;
* ``*_norm_N``: those differences divided by the bar's close (NULL for a zero
  or missing close).

Plus ``moving_average`` (20 bars), ``slope`` (one-bar change in close) and
``vwap_slope`` (one-bar change in the bar VWAP).

**Exact running sums.** A sliding frame makes Spark re-aggregate N rows for
every row. Instead, running sums of close, quote volume and close x quote
volume are kept as decimals, where addition and subtraction are exact, and a
window sum is the running sum at the row less the running sum N rows earlier
(one ``lag``). Whole numbers and fractions are summed apart. So a window's
volume is exactly zero when every volume in it is, and no precision is lost
however long the series or however large a value before the window. Levels
at the two previous rows come from lags of the levels, so the whole feature
set is three window operators over one sort.

**Long series.** A window partitioned by instrument would put each instrument
on one task. Instead bars are grouped into blocks of about ``block_rows``
bars from per-hour bar counts (a small table), and each block also receives
the hours that hold the ``max(periods) + 2`` bars before it, as context.
Windows run per (instrument, block) and context rows are dropped; a feature
depends on at most that many earlier bars, so the result equals
per-instrument windows while one instrument spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.numeric import finite_or_null, safe_divide
from barforge.schema import DEFAULT_PERIODS, MA_WINDOW, period_columns

#: Default number of bars per window block.
DEFAULT_BLOCK_ROWS = 20_000

#: Width of the buckets whose bar counts place block boundaries (one hour).
COUNT_BUCKET_US = 3_600_000_000

#: Exact types of the running sums: whole numbers apart from fractions, so that one huge value takes
#: no digits from the others.
WHOLE_TYPE = "decimal(38,0)"
FRACTION_TYPE = "decimal(38,30)"


def context_bars(periods: Sequence[int]) -> int:
    """Earlier bars a feature row depends on: a window of max(N) differenced twice."""
    return max(max(periods), MA_WINDOW) + 2


def block_plan(bars: DataFrame, keys: list[str], block_rows: int, overlap: int) -> DataFrame:
    """Per (keys, count bucket): the block it belongs to and the later blocks it is context for.

    Buckets are numbered by their running bar count; a bucket whose count
    before it falls in ``[k x block_rows, (k+1) x block_rows)`` belongs to
    block ``k``. A bucket is context for the next non-empty block (and the
    one after, for very small blocks) when its rows reach within ``overlap``
    rows of that block's start. Everything runs on the small count table,
    in one shuffle: the next block starts are found by running frames over
    the buckets from last to first, so the cost grows with their number.
    """
    bucket = F.floor(F.unix_micros("ts") / COUNT_BUCKET_US)
    counts = bars.groupBy(*keys, bucket.alias("_bk")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_bk")
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumn("_before", before).withColumn("_block", F.floor(F.col("_before") / block_rows))
    first = F.coalesce(F.lag("_block", 1).over(w), F.lit(-1)) != F.col("_block")
    counts = counts.withColumn("_first", first)
    later = Window.partitionBy(*keys).orderBy(F.desc("_bk")).rowsBetween(Window.unboundedPreceding, -1)

    def next_start(col: str) -> Column:
        return F.last(F.when(F.col("_first"), F.col(col)), ignorenulls=True).over(later)

    counts = counts.select("*", next_start("_block").alias("_b1"), next_start("_before").alias("_s1"))
    counts = counts.select("*", next_start("_b1").alias("_b2"), next_start("_s1").alias("_s2"))
    end = F.col("_before") + F.col("_n")
    targets = F.array(
        F.struct(F.col("_block").alias("b"), F.lit(False).alias("c")),
        F.when(end > F.col("_s1") - overlap, F.struct(F.col("_b1").alias("b"), F.lit(True).alias("c"))),
        F.when(end > F.col("_s2") - overlap, F.struct(F.col("_b2").alias("b"), F.lit(True).alias("c"))),
    )
    return counts.select(*keys, "_bk", F.filter(targets, lambda x: x.isNotNull()).alias("_targets"))


def _blocked(df: DataFrame, keys: list[str], block_rows: int, overlap: int) -> tuple[DataFrame, list[str]]:
    if block_rows < overlap:
        raise ValueError(f"block_rows ({block_rows}) must be at least the context size ({overlap})")
    plan = block_plan(df, keys, block_rows, overlap)
    tagged = df.withColumn("_bk", F.floor(F.unix_micros("ts") / COUNT_BUCKET_US))
    exploded = (
        tagged.join(plan, keys + ["_bk"])
        .withColumn("_copy", F.explode("_targets"))
        .withColumn("_block", F.col("_copy.b"))
        .withColumn("_context", F.col("_copy.c"))
        .drop("_copy", "_targets", "_bk")
    )
    return exploded, keys + ["_block"]


def rolling_features(
    bars: DataFrame,
    periods: Sequence[int] = DEFAULT_PERIODS,
    fallback: str = "close",
    keys: Sequence[str] = ("symbol",),
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    base_features: bool = True,
) -> DataFrame:
    """Add ``moving_average, slope, vwap_slope`` and the period families to bars.

    ``bars`` needs ``keys``, ``ts`` (unique per key), ``close``,
    ``quote_volume`` and, for ``vwap_slope`` or the ``"vwap"`` fallback,
    ``vwap``; other columns are carried through. ``fallback`` picks the
    value of ``vwap_N`` for a window without positive volume: ``"close"`` or
    ``"vwap"``. With ``block_rows=None`` plain per-instrument windows are used.
    """
    if fallback not in ("close", "vwap"):
        raise ValueError("fallback must be 'close' or 'vwap'")
    keys = list(keys)
    periods = list(periods)
    carried = list(bars.columns)
    if "vwap" not in carried:
        bars = bars.withColumn("vwap", F.lit(None).cast("double"))
    if block_rows:
        df, part = _blocked(bars, keys, block_rows, context_bars(periods))
    else:
        df, part = bars, keys
    # The window stage is CPU-bound; an explicit partition count keeps adaptive
    # execution from merging it into a few tasks when its input is small.
    df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *part)
    w = Window.partitionBy(*part).orderBy("ts")
    running = w.rowsBetween(Window.unboundedPreceding, 0)

    close = F.col("close")
    totals = {"_sc": close, "_sq": F.col("quote_volume"), "_scq": close * F.col("quote_volume")}
    df = df.select("*", *[v.try_cast(WHOLE_TYPE).alias(f"{s}w") for s, v in totals.items()])
    parts = {f"{s}w": F.col(f"{s}w") for s in totals}
    parts |= {f"{s}f": (v - F.col(f"{s}w").cast("double")).try_cast(FRACTION_TYPE) for s, v in totals.items()}
    df = df.select(
        *[c for c in df.columns if c not in parts],
        F.count(close).over(running).alias("_nc"),
        *[F.sum(v).over(running).alias(s) for s, v in parts.items()],
    )

    lengths = sorted(set(periods) | ({MA_WINDOW} if base_features else set()))
    sums = ["_nc", *parts]
    lags = [F.lag(s, n).over(w).alias(f"{s}_{n}") for s in sums for n in lengths]
    lags += [F.lag("close", 1).over(w).alias("_close_1"), F.lag("vwap", 1).over(w).alias("_vwap_1")]
    df = df.select("*", *lags)

    def part_sum(s: str, n: int) -> Column:
        # Exact: both running sums are decimals (or counts); NULL means nothing summed yet.
        none = F.lit(0).cast({"w": WHOLE_TYPE, "f": FRACTION_TYPE}.get(s[-1], "long"))
        return (F.coalesce(F.col(s), none) - F.coalesce(F.col(f"{s}_{n}"), none)).cast("double")

    def window_sum(s: str, n: int) -> Column:
        return part_sum(f"{s}w", n) + part_sum(f"{s}f", n)

    # Each window sum is taken once, as a double, before the levels use it, so no
    # decimal arithmetic is repeated per row.
    sums_n = []
    for n in lengths:
        sums_n += [window_sum(s, n).alias(f"_w{s[1:]}_{n}") for s in totals] + [part_sum("_nc", n).alias(f"_wnc_{n}")]
    base = ["moving_average", "slope", "vwap_slope"] if base_features else []
    computed = base + period_columns(periods)
    out = [c for c in carried if c not in computed]
    keep = [*out, *[c for c in ("_context",) if block_rows]]
    df = df.select(*keep, *part[len(keys):], "_close_1", "_vwap_1", *([] if fallback in out else [fallback]), *sums_n)

    def mean_close(n: int) -> Column:
        return F.try_divide(F.col(f"_wsc_{n}"), F.col(f"_wnc_{n}"))

    def rolling_vwap(n: int) -> Column:
        return F.when(F.col(f"_wsq_{n}") > 0, F.col(f"_wscq_{n}") / F.col(f"_wsq_{n}")).otherwise(F.col(fallback))

    levels = []
    for n in periods:
        levels += [mean_close(n).alias(f"ma_{n}"), rolling_vwap(n).alias(f"vwap_{n}")]
    if base_features:
        levels.append(mean_close(MA_WINDOW).alias("moving_average"))
        levels.append((close - F.col("_close_1")).alias("slope"))
        levels.append((F.col("vwap") - F.col("_vwap_1")).alias("vwap_slope"))
    df = df.select(*keep, *part[len(keys):], *levels)

    prev = []
    for n in periods:
        for fam in ("ma", "vwap"):
            prev += [F.lag(f"{fam}_{n}", k).over(w).alias(f"_{fam}_{n}_{k}") for k in (1, 2)]
    df = df.select("*", *prev)
    if block_rows:
        df = df.where(~F.col("_context"))

    feats: dict[str, Column] = {}
    for n in periods:
        for fam in ("ma", "vwap"):
            l0, l1, l2 = F.col(f"{fam}_{n}"), F.col(f"_{fam}_{n}_1"), F.col(f"_{fam}_{n}_2")
            d1 = l0 - l1
            d2 = d1 - (l1 - l2)
            feats[f"{fam}_{n}"] = l0
            feats[f"{fam}_slope_{n}"] = d1
            feats[f"{fam}_slope_of_slope_{n}"] = d2
            feats[f"{fam}_slope_norm_{n}"] = safe_divide(d1, close)
            feats[f"{fam}_slope_of_slope_norm_{n}"] = safe_divide(d2, close)
    return df.select(*out, *base, *[feats[c].alias(c) for c in period_columns(periods)])
