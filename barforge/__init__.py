"""barforge: candle ingestion, bar resampling and rolling-feature tables on Spark.

The library turns raw market candles (landed CSV lines, a per-instrument
candle archive, exchange responses) into clean candles, OHLCV bars and a
feature table of rolling moving averages and volume-weighted prices with
their slopes, and keeps that table current through upserts, incremental
refresh and Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; I/O lives in :mod:`barforge.sources` and the jobs that
chain operators with their writes live in :mod:`barforge.plans`.
"""

from barforge.schema import DEFAULT_PERIODS, MA_WINDOW

__all__ = ["DEFAULT_PERIODS", "MA_WINDOW"]
