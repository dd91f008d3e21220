"""Requests for archive holes, and rank correlations of features, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from barforge.operators.gaps import plan_archive_repairs
from barforge.operators.signals import feature_signal_report
from barforge.schema import DEFAULT_PERIODS, feature_columns

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
START = int(T0.timestamp())


def planned(spark, candles):
    """Ranges up to minute 1000 after T0 for (symbol, second after T0, base volume) candles."""
    rows = [(s, START + at, 1.0, 1.0, 1.0, 1.0, v, 1.0) for s, at, v in candles]
    archive = spark.createDataFrame(
        rows, "symbol string, unix long, open double, high double, low double, close double, base_volume double, quote_volume double"
    )
    plan = plan_archive_repairs(archive, T0 + dt.timedelta(minutes=1001, seconds=30))

    def minute(t):
        return int((t.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 60)

    return sorted((r[0], r[1], minute(r[2]), minute(r[3]), r[4], r[5]) for r in plan.collect())


def test_ranges_cover_bad_minutes_only(spark):
    good = {m: 1.0 for m in range(1001)}
    del good[10], good[700]
    good |= {310: 0.0, 311: 0.0}
    assert planned(spark, [("A", 60 * m, v) for m, v in good.items()]) == [
        ("A", 1, 10, 310, 1, 1),
        ("A", 2, 311, 311, 0, 1),
        ("A", 3, 700, 700, 1, 0),
    ]


def test_a_long_hole_is_cut_into_whole_ranges(spark):
    # The oldest candle lies inside minute 5, which therefore has none at its start.
    got = planned(spark, [("A", 5 * 60 + 30, 1.0), ("B", 1000 * 60, 1.0), ("C", 2000 * 60, 1.0)])
    assert got == [("A", 1, 5, 305, 301, 0), ("A", 2, 306, 606, 301, 0), ("A", 3, 607, 907, 301, 0), ("A", 4, 908, 1000, 93, 0)]


def signals(spark, bars):
    """Report on (symbol, minute, close, feature) bars; all normalised features share one value."""
    columns = feature_columns(DEFAULT_PERIODS)
    rows = []
    for symbol, minute, close, value in bars:
        own = {"symbol": symbol, "ts": T0 + dt.timedelta(minutes=minute), "close": close}
        rows.append(tuple(own.get(c, value if "_norm_" in c else None) for c in columns))
    kinds = {"symbol": "string", "ts": "timestamp"}
    store = spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns))
    report = feature_signal_report(store).collect()
    assert len({r.feature for r in report}) == 20
    return {(r.day.day, r.pairs, r.rank_correlation and round(r.rank_correlation, 12)) for r in report}


def test_features_that_order_outcomes_correlate_fully(spark):
    bars = [(f"S{i}", 0, 10.0, (i - 3) ** 3 * 1e-5) for i in range(8)]
    later = [(f"S{i}", 60, 10.0 + (i - 2) / 7, float("nan")) for i in range(8)]
    assert signals(spark, bars + later) == {(1, 8, 1.0)}


def test_days_without_a_correlation_stay_in_the_report(spark):
    equal = [(f"S{i}", m, 10.0 + i * (m > 0), 0.5) for i in range(3) for m in (0, 60)]
    alone = [("S0", 3000, 0.0, 1.0), ("S0", 3060, 1.0, 1.0)]
    assert signals(spark, equal + alone) == {(1, 3, None), (3, 0, None)}
