"""Column names and table schemas shared by every operator.

The feature table is keyed by ``(symbol, ts)``; the other columns are
nullable doubles in a fixed order generated from the period list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

#: Rolling-window lengths, in bars, of the ten period feature families.
DEFAULT_PERIODS: tuple[int, ...] = (13, 21, 50, 100, 200)

#: Length, in bars, of the plain ``moving_average`` column.
MA_WINDOW = 20

KEY = ["symbol", "ts"]

#: Per-bar values, in table order.
BAR_VALUES = ["unix", "open", "high", "low", "close", "vwap", "base_volume", "quote_volume"]

#: Features that do not depend on the period list.
BASE_FEATURES = ["moving_average", "slope", "vwap_slope"]

#: Candle values produced by the cleaning steps.
CANDLE_VALUES = ["unix", "open", "high", "low", "close", "base_volume", "quote_volume"]

PRICES = ["open", "high", "low", "close"]


def period_family(n: int, with_norms: bool = True) -> list[str]:
    """The ten (or, without the normalised forms, six) columns of period ``n``."""
    cols = [
        f"ma_{n}",
        f"ma_slope_{n}",
        f"ma_slope_of_slope_{n}",
        f"ma_slope_norm_{n}",
        f"ma_slope_of_slope_norm_{n}",
        f"vwap_{n}",
        f"vwap_slope_{n}",
        f"vwap_slope_of_slope_{n}",
        f"vwap_slope_norm_{n}",
        f"vwap_slope_of_slope_norm_{n}",
    ]
    if not with_norms:
        cols = [c for c in cols if "_norm_" not in c]
    return cols


def period_columns(periods: Sequence[int] = DEFAULT_PERIODS, with_norms: bool = True) -> list[str]:
    """All period feature columns, period by period."""
    out: list[str] = []
    for n in periods:
        out.extend(period_family(n, with_norms))
    return out


def feature_columns(periods: Sequence[int] = DEFAULT_PERIODS, with_norms: bool = True) -> list[str]:
    """Key, bar values, base features and period features in table order."""
    return KEY + BAR_VALUES + BASE_FEATURES + period_columns(periods, with_norms)


def feature_table_schema(periods: Sequence[int] = DEFAULT_PERIODS) -> T.StructType:
    """Schema of the stored feature table (without its ``date`` partition column)."""
    fields = [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("ts", T.TimestampType(), False),
    ]
    fields += [T.StructField(c, T.DoubleType(), True) for c in feature_columns(periods)[2:]]
    return T.StructType(fields)


#: Columns of a typed candle archive row.
ARCHIVE_COLUMNS = [
    "symbol",
    "unix",
    "date",
    "time",
    "open",
    "high",
    "low",
    "close",
    "base_volume",
    "quote_volume",
]

#: Header line written at the top of each exported archive.
ARCHIVE_HEADER = "unix,date,time,open,high,low,close,ETH_volume,USD_volume"
