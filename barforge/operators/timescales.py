"""Features of a longer time scale beside those of minute bars, without looking ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US

#: Hour-bar columns that are put beside a minute bar.
HOUR_COLUMNS = ("close", "ma_50", "ma_slope_50", "vwap_50", "vwap_slope_50")


def closed_hour_features(minutes: DataFrame, hours: DataFrame) -> DataFrame:
    """Each minute bar with the features of the latest hour bar that had closed by its end.

    An hour bar counts from the moment its hour is over, so candles later than
    the minute never change a row. Hours without candles have no bar, and an
    older one serves. The older bars are looked up once per instrument and hour
    in a table of hours; the minute bars themselves only meet it by an equal key.
    """
    # The last hour that is over when the minute ends.
    closed = F.floor((F.unix_micros("ts") + MINUTE_US) / HOUR_US) - 1
    minutes = minutes.select("symbol", "ts", "close", "ma_50", "vwap_50", closed.alias("_hour"))
    bar = F.struct(F.col("ts").alias("hour_ts"), *[F.col(c).alias(f"hour_{c}") for c in HOUR_COLUMNS])
    bars = hours.select("symbol", F.floor(F.unix_micros("ts") / HOUR_US).alias("_hour"), bar.alias("_bar"))
    wanted = minutes.select("symbol", "_hour").distinct()
    past = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, 0)
    latest = wanted.join(bars, ["symbol", "_hour"], "full_outer").select(
        "symbol", "_hour", F.last("_bar", ignorenulls=True).over(past).alias("_bar")
    )
    joined = minutes.join(latest, ["symbol", "_hour"], "left")
    return joined.select("symbol", "ts", "close", "ma_50", "vwap_50", "_bar.*")
