"""Resampling candles into OHLCV bars.

A bar holds the first open, highest high, lowest low, last close and last
epoch of its bucket, summed volumes (0 when every volume is missing) and the
bar VWAP: sum(close x quote volume) / sum(quote volume) when that volume is
positive, else the mean close. Empty buckets produce no bar.

Buckets follow these frequency rules:

* fixed durations (``"1min"``, ``"15s"``, ``"2h"``, ``"7min"``, ``"3D"``) are
  closed and labelled on the left; widths that divide a day are anchored at
  midnight, others at midnight of each instrument's first day;
* ``"W"``/``"W-<DAY>"``, ``"ME"``/``"M"``, ``"QE"``/``"Q"`` and ``"YE"``/``"A"``/``"Y"``
  are closed and labelled on the right, with the right edge at the end of
  the labelled day;
* ``"MS"``, ``"QS"`` and ``"YS"``/``"AS"`` are closed and labelled on the left.

:func:`week_ending_bucket` gives weeks that close at Sunday 00:00 exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numeric import finite_or_null
from barforge.functions.timefmt import MICROS_PER_DAY, MICROS_PER_SECOND

_DAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
_MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

#: Duration units accepted in fixed rules, in microseconds. Bars are keyed by whole seconds.
_UNITS = {
    "s": MICROS_PER_SECOND,
    "S": MICROS_PER_SECOND,
    "sec": MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "T": 60 * MICROS_PER_SECOND,
    "h": 3600 * MICROS_PER_SECOND,
    "H": 3600 * MICROS_PER_SECOND,
    "D": MICROS_PER_DAY,
}

_RULE = re.compile(r"^(?P<n>\d*)(?P<unit>[A-Za-z]+)(?:-(?P<anchor>[A-Za-z]{3}))?$")


@dataclass(frozen=True)
class Frequency:
    """A parsed frequency rule."""

    kind: str  # "fixed", "week", "month_end", "quarter_end", "year_end", "month_start", ...
    width_us: int = 0
    anchor: int = 0  # weekday (Mon=0) or month (Jan=1) of the anchor

    @property
    def needs_origin(self) -> bool:
        return self.kind == "fixed" and MICROS_PER_DAY % self.width_us != 0


def parse_frequency(rule: str) -> Frequency:
    """Parse a frequency rule; unsupported rules raise ``ValueError``."""
    m = _RULE.match(rule.strip())
    if not m:
        raise ValueError(f"unsupported frequency rule: {rule!r}")
    n = int(m.group("n") or 1)
    unit = m.group("unit")
    anchor = (m.group("anchor") or "").upper()
    if n <= 0:
        raise ValueError(f"frequency must be positive: {rule!r}")
    if unit in _UNITS and not anchor:
        return Frequency("fixed", width_us=n * _UNITS[unit])
    if n != 1:
        raise ValueError(f"calendar rules take no multiple: {rule!r}")
    if unit == "W":
        return Frequency("week", anchor=_DAYS.index(anchor or "SUN"))
    month = _MONTHS.index(anchor) + 1 if anchor else 12
    if unit in ("M", "ME") and not anchor:
        return Frequency("month_end")
    if unit == "MS" and not anchor:
        return Frequency("month_start")
    if unit in ("Q", "QE"):
        return Frequency("quarter_end", anchor=month)
    if unit == "QS":
        return Frequency("quarter_start", anchor=_MONTHS.index(anchor) + 1 if anchor else 1)
    if unit in ("A", "Y", "YE"):
        return Frequency("year_end", anchor=month)
    if unit in ("AS", "YS"):
        return Frequency("year_start", anchor=_MONTHS.index(anchor) + 1 if anchor else 1)
    raise ValueError(f"unsupported frequency rule: {rule!r}")


def _day_index(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_DAY)


def _day_start(day: Column) -> Column:
    return F.timestamp_micros(day.cast("long") * MICROS_PER_DAY)


def _date_start(d: Column) -> Column:
    return _day_start(F.unix_date(d))


def fixed_bucket(ts: Column, width_us: int, origin_us: Column | None = None) -> Column:
    """Start of the left-closed bucket of ``width_us`` holding ``ts``."""
    t = F.unix_micros(ts)
    o = origin_us if origin_us is not None else F.lit(0)
    start = o + F.floor((t - o) / width_us) * width_us
    return F.timestamp_micros(start.cast("long"))


def week_ending_bucket(ts: Column, weekday: int = 6) -> Column:
    """Earliest ``weekday`` midnight (Mon=0 .. Sun=6) at or after ``ts``.

    Weeks are closed on the right at that midnight: an instant at Sunday
    00:00:00 closes its week and one a moment later opens the next.
    """
    d = F.ceil(F.unix_micros(ts) / MICROS_PER_DAY)
    # 1970-01-01 (day 0) was a Thursday, weekday 3 with Monday = 0.
    return _day_start(d + F.pmod(F.lit(weekday) - (d + 3), F.lit(7)))


def _calendar_bucket(ts: Column, freq: Frequency) -> Column:
    day = _day_index(ts)
    d = F.date_from_unix_date(day.cast("int"))
    month = F.month(d)
    first = F.trunc(d, "month")
    if freq.kind == "week":
        return _day_start(day + F.pmod(F.lit(freq.anchor) - (day + 3), F.lit(7)))
    if freq.kind == "month_end":
        return _date_start(F.last_day(d))
    if freq.kind == "month_start":
        return _date_start(first)
    if freq.kind == "quarter_end":
        ahead = F.pmod(F.lit(freq.anchor) - month, F.lit(3))
        return _date_start(F.last_day(F.add_months(first, ahead.cast("int"))))
    if freq.kind == "year_end":
        ahead = F.pmod(F.lit(freq.anchor) - month, F.lit(12))
        return _date_start(F.last_day(F.add_months(first, ahead.cast("int"))))
    if freq.kind == "quarter_start":
        back = F.pmod(month - F.lit(freq.anchor), F.lit(3))
        return _date_start(F.add_months(first, (-back).cast("int")))
    if freq.kind == "year_start":
        back = F.pmod(month - F.lit(freq.anchor), F.lit(12))
        return _date_start(F.add_months(first, (-back).cast("int")))
    raise ValueError(freq.kind)


def first_day_origin(candles: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Midnight (as epoch microseconds) of each instrument's earliest candle day.

    One row per instrument. Spark's adaptive execution decides at run time,
    from this table's actual size, whether to broadcast it to the candles or
    to shuffle-join it with skewed keys split.
    """
    return candles.groupBy(*keys).agg(
        (F.floor(F.min(F.unix_micros("ts")) / MICROS_PER_DAY) * MICROS_PER_DAY).alias("_origin_us")
    )


def bar_aggregate(candles: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Aggregate candles with a ``_bucket`` column into bars keyed by ``keys`` + ``ts``.

    Candles must be unique per key and instant. Every aggregate is partial, so
    Spark combines candles map-side before the shuffle.
    """
    c, q = F.col("close"), F.col("quote_volume")
    cq = finite_or_null(F.when(c.isNotNull() & q.isNotNull(), c * q))
    agg = candles.groupBy(*keys, "_bucket").agg(
        F.max_by("unix", "ts").alias("unix"),
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.coalesce(F.sum("base_volume"), F.lit(0.0)).alias("base_volume"),
        F.coalesce(F.sum("quote_volume"), F.lit(0.0)).alias("quote_volume"),
        F.sum(cq).alias("_scq"),
        F.sum(q).alias("_sq"),
        F.avg(c).alias("_mean_close"),
    )
    vwap = F.when(F.col("_sq") > 0, finite_or_null(F.col("_scq") / F.col("_sq"))).otherwise(F.col("_mean_close"))
    return agg.select(
        *keys,
        F.col("_bucket").alias("ts"),
        "unix",
        "open",
        "high",
        "low",
        "close",
        vwap.alias("vwap"),
        "base_volume",
        "quote_volume",
    )


def resample(candles: DataFrame, rule: str = "1min", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Resample clean candles into bars by a frequency rule (see module docs)."""
    freq = parse_frequency(rule)
    if freq.kind == "fixed":
        if freq.needs_origin:
            origins = first_day_origin(candles, keys)
            tagged = candles.join(origins, list(keys)).withColumn(
                "_bucket", fixed_bucket(F.col("ts"), freq.width_us, F.col("_origin_us"))
            )
        else:
            tagged = candles.withColumn("_bucket", fixed_bucket(F.col("ts"), freq.width_us))
    else:
        tagged = candles.withColumn("_bucket", _calendar_bucket(F.col("ts"), freq))
    return bar_aggregate(tagged, keys)


def resample_weeks_closing_midnight(
    candles: DataFrame, weekday: int = 6, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Weekly bars closed and labelled on the right at ``weekday`` 00:00 (Sunday by default)."""
    tagged = candles.withColumn("_bucket", week_ending_bucket(F.col("ts"), weekday))
    return bar_aggregate(tagged, keys)
