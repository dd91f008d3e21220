"""Epoch handling and time formatting.

All arithmetic is done on epoch microseconds and UTC day numbers, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epochs at or above this are milliseconds; below it, seconds.
MILLIS_THRESHOLD = 10_000_000_000

#: Inclusive validity range of candle instants: 2015-01-01 00:00:00 and
#: 2035-01-01 00:00:00 UTC, as epoch seconds.
VALID_FROM_EPOCH = 1_420_070_400
VALID_TO_EPOCH = 2_051_222_400

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_seconds(epoch: Column) -> Column:
    """Seconds for an epoch below 10^10, otherwise milliseconds divided by 1000."""
    return F.when(epoch < MILLIS_THRESHOLD, epoch).otherwise(epoch / 1000.0)


def instant_in_range(unix: Column) -> Column:
    """The UTC instant at ``unix`` seconds, rounded to the microsecond.

    NULL outside the inclusive 2015-01-01 .. 2035-01-01 range, so negative,
    pre-2015, far-future and microsecond epochs all give NULL. The range is
    checked on the number before it is converted, so huge values never reach
    the timestamp conversion.
    """
    near = (unix >= VALID_FROM_EPOCH - 1) & (unix <= VALID_TO_EPOCH + 1)
    micros = F.when(near, F.round(unix * MICROS_PER_SECOND).cast("long"))
    ok = (micros >= VALID_FROM_EPOCH * MICROS_PER_SECOND) & (micros <= VALID_TO_EPOCH * MICROS_PER_SECOND)
    return F.when(ok, F.timestamp_micros(micros))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """UTC day number (days since 1970-01-01) of a timestamp."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(utc_day(ts))


def epoch_date_text(unix_seconds: Column) -> Column:
    """``yyyy-MM-dd`` of whole epoch seconds in UTC."""
    day = F.floor(unix_seconds / 86_400).try_cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")


def epoch_time_text(unix_seconds: Column) -> Column:
    """``HH:mm:ss`` of whole epoch seconds in UTC."""
    sod = F.pmod(F.floor(unix_seconds), F.lit(86_400))
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(sod / 3600).cast("int"),
        F.pmod(F.floor(sod / 60), F.lit(60)).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
    return F.when(unix_seconds.isNotNull(), text)


def timestamp_text(ts: Column) -> Column:
    """Second-precision ``yyyy-MM-dd HH:mm:ss`` text of a timestamp in UTC."""
    secs = F.floor(F.unix_micros(ts) / MICROS_PER_SECOND)
    return F.concat_ws(" ", epoch_date_text(secs), epoch_time_text(secs))


def parse_timestamp_text(text: Column) -> Column:
    """Inverse of :func:`timestamp_text`; NULL for text in another format."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def to_utc_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """Normalise a parameter to an aware UTC ``datetime``."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def utc_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    dt = to_utc_datetime(value)
    epoch_us = int(round(dt.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(epoch_us))
