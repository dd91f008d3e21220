"""Named queries over a folder of Parquet tables.

Each function takes a session and a folder holding ``<table>.parquet`` files
(``feed_files``, ``feed_lines``, ``archive_lines``, ``payloads``,
``feature_store``, ``bar_updates``, ``feature_updates``) and returns the
query's result as a lazy DataFrame. They compose the library's operators
with the parameters a daily run uses, and are what the command line and
scheduled jobs call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.timefmt import utc_literal
from barforge.operators import audits as _audits
from barforge.operators import bars as _bars
from barforge.operators import candles as _candles
from barforge.operators import features as _features
from barforge.operators import gaps as _gaps
from barforge.operators import refresh as _refresh
from barforge.operators import repair as _repair
from barforge.operators import signals as _signals
from barforge.plans import update as _update
from barforge.schema import BAR_VALUES, DEFAULT_PERIODS, feature_columns, period_family
from barforge.session import new_scratch
from barforge.sources import landed as _landed
from barforge.sources import payloads as _payloads

#: Instant at which the recent-candle horizon of a daily update ends.
UPDATE_AS_OF = "2024-03-31T00:01:30+00:00"
UPDATE_DAYS = 3

#: When the two updates of a scheduled cycle run.
UPDATE_CYCLE = ("2024-03-30T23:00:00+00:00", "2024-03-31T02:00:00+00:00")

#: Files landed from this instant on are new to the feature table.
NEW_FILES_SINCE = "2024-03-28T00:00:00+00:00"

#: Explicit start of the full refresh.
REFRESH_SINCE = "2024-03-30T12:00:00+00:00"

#: The busiest instrument, built as one long series.
HOT_SYMBOL = "ORX9-USD"

#: Rule used by the any-rule resample query: calendar month ends.
ANY_RULE = "ME"

#: Period list of the custom-period build.
CUSTOM_PERIODS = (5, 30)

BAR_COLUMNS = ["symbol", "ts", *BAR_VALUES]
RETURNED_FEATURES = feature_columns(DEFAULT_PERIODS, with_norms=False)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "feed_files"), table(spark, folder, "feed_lines")


# --- landed candle files -------------------------------------------------


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    return _landed.header_check(table(spark, folder, "feed_files"))


def csv_multi_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _landed.csv_multi_scan(*_feeds(spark, folder))


def normalize_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return _candles.normalize_epoch(*_feeds(spark, folder))


def impute_quote_volume(spark: SparkSession, folder: str) -> DataFrame:
    return _candles.quote_volume_fill(*_feeds(spark, folder))


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return _candles.dedupe_report(*_feeds(spark, folder))


def clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    return _candles.clean_candles(*_feeds(spark, folder))


def _resampled(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    return _bars.resample(_candles.clean_candles(*_feeds(spark, folder)), rule).select(*BAR_COLUMNS)


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _resampled(spark, folder, "1min")


def resample_bars_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return _resampled(spark, folder, "1h")


def resample_bars_odd_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return _resampled(spark, folder, "7min")


def resample_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    candles = _candles.clean_candles(*_feeds(spark, folder))
    return _bars.resample_weeks_closing_midnight(candles).select(*BAR_COLUMNS)


def resample_any_rule(spark: SparkSession, folder: str) -> DataFrame:
    return _resampled(spark, folder, ANY_RULE)


# --- candle archive and exchange responses --------------------------------


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return _payloads.decode_payloads(table(spark, folder, "payloads")).drop("arrival")


def finite_candles(spark: SparkSession, folder: str) -> DataFrame:
    decoded = _payloads.decode_payloads(table(spark, folder, "payloads"))
    return _payloads.finite_candles(decoded).drop("arrival")


def closed_bar_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return _update.arrivals(table(spark, folder, "payloads"), UPDATE_AS_OF, UPDATE_DAYS).drop("arrival")


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return _update.merged_archive(
        table(spark, folder, "archive_lines"), table(spark, folder, "payloads"), UPDATE_AS_OF, UPDATE_DAYS
    )


def repair_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)


def latest_candle(spark: SparkSession, folder: str) -> DataFrame:
    return _repair.latest_candle(_merged(spark, folder))


def update_candles(spark: SparkSession, folder: str) -> DataFrame:
    return _update.update_candles(
        table(spark, folder, "archive_lines"), table(spark, folder, "payloads"), UPDATE_AS_OF, UPDATE_DAYS
    )


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    symbols = table(spark, folder, "archive_lines").select("symbol")
    return _repair.backfill_ranges(spark, symbols, UPDATE_AS_OF, UPDATE_DAYS)


# --- stored feature table --------------------------------------------------


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feature_store")


def feature_high_water(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh.feature_high_water(_store(spark, folder))


def refresh_lower_bound(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh.refresh_lower_bound(_store(spark, folder))


def store_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return _refresh.store_range_scan(store, _refresh.refresh_lower_bound(store))


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh.refresh_features(_store(spark, folder))


def refresh_features_since(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh.refresh_features(_store(spark, folder), since=REFRESH_SINCE)


def refresh_features_reference(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh.refresh_features(_store(spark, folder), context=False)


def latest_bar_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _refresh.latest_bar_updates(table(spark, folder, "bar_updates"))


def apply_bar_updates(spark: SparkSession, folder: str) -> DataFrame:
    result = _refresh.apply_bar_updates(_store(spark, folder), table(spark, folder, "bar_updates"))
    return result.select(*RETURNED_FEATURES)


def _stored_features(spark: SparkSession, folder: str, fallback: str = "close") -> DataFrame:
    bars = _store(spark, folder).select("symbol", "ts", "close", "vwap", "quote_volume")
    return _features.rolling_features(bars, DEFAULT_PERIODS, fallback)


def audit_features(spark: SparkSession, folder: str) -> DataFrame:
    return _audits.audit_features(_store(spark, folder))


def feature_signal_report(spark: SparkSession, folder: str) -> DataFrame:
    return _signals.feature_signal_report(_store(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_features(spark, folder).select("symbol", "ts", "moving_average")


def close_slope(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_features(spark, folder).select("symbol", "ts", "slope")


def bar_vwap_slope(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_features(spark, folder).select("symbol", "ts", "vwap_slope")


def ma_family(spark: SparkSession, folder: str) -> DataFrame:
    cols = [c for n in DEFAULT_PERIODS for c in period_family(n) if c.startswith("ma_")]
    return _stored_features(spark, folder).select("symbol", "ts", *cols)


def rolling_vwap_family(spark: SparkSession, folder: str) -> DataFrame:
    cols = [c for n in DEFAULT_PERIODS for c in period_family(n) if c.startswith("vwap_")]
    return _stored_features(spark, folder, "close").select("symbol", "ts", *cols)


def rolling_vwap_bar_fallback(spark: SparkSession, folder: str) -> DataFrame:
    cols = [c for n in DEFAULT_PERIODS for c in period_family(n) if c.startswith("vwap_")]
    return _stored_features(spark, folder, "vwap").select("symbol", "ts", *cols)


def ma_overlay(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_features(spark, folder).select("symbol", "ts", "close", "ma_50", "ma_200")
