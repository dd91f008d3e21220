"""Small hand-worked cases for each operator, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barforge.functions.decimals import fixed_decimals, round_exact
from barforge.functions.numeric import parse_number
from barforge.functions.timefmt import epoch_seconds, instant_in_range
from barforge.operators.bars import resample
from barforge.operators.candles import clean_candles
from barforge.operators.features import rolling_features
from barforge.operators.repair import backfill_ranges, horizon, merge_audit, repair_merge
from barforge.sources.landed import csv_multi_scan, header_check
from barforge.sources.payloads import decode_payloads

UTC = dt.timezone.utc


def feed(spark, files):
    """files: list of (path, header, [lines]) -> (feed_files, feed_lines) DataFrames."""
    frows, lrows = [], []
    for i, (path, header, lines) in enumerate(files, start=1):
        frows.append((i, "TEST-USD", "hand", path, header, dt.datetime(2024, 1, 1, tzinfo=UTC)))
        for n, line in enumerate(lines, start=1):
            lrows.append((i, n, "TEST-USD", line))
    ff = spark.createDataFrame(
        frows, "file_id long, symbol string, source string, path string, header string, landed_at timestamp"
    )
    fl = spark.createDataFrame(lrows, "file_id long, line_no long, symbol string, line string")
    return ff, fl


DIRTY = [
    "1704067200,10,12,9,11,2,22",
    "1704067230000,11,14,10,13,1,",
    "1704067260,13,13,12,12,5,60",
    "1704067260,13,15,12,14,0,0",
    "1704067290,14,17,13,16,,",
    "1704067320,16,16,15,oops,1,16",
    "1704067380,16,21,16,20,3,60",
    "1420070399,1,1,1,1,1,1",
    "junk,1,1,1,1,1,1",
]


def test_vwap_fallback_close_or_bar_vwap(spark):
    bars = spark.createDataFrame(
        [("X", dt.datetime(2024, 1, 1, 0, 1, tzinfo=UTC), 16.0, 15.0, 0.0)],
        "symbol string, ts timestamp, close double, vwap double, quote_volume double",
    )
    assert rolling_features(bars, fallback="close", block_rows=None).first()["vwap_13"] == 16
    assert rolling_features(bars, fallback="vwap", block_rows=None).first()["vwap_13"] == 15


@pytest.mark.parametrize(
    "epoch,expected",
    [
        ("1420070399", None),
        ("1420070400", dt.datetime(2015, 1, 1, tzinfo=UTC)),
        ("2051222400", dt.datetime(2035, 1, 1, tzinfo=UTC)),
        ("2051222401", None),
        ("9999999999", None),
        ("10000000000", None),
        ("1704067200500", dt.datetime(2024, 1, 1, 0, 0, 0, 500000, tzinfo=UTC)),
        ("1704067200000000", None),
        ("-5", None),
        (" 1704067200 ", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("NaN", None),
        ("1.7040672e9", dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ],
)
def test_epoch_limits(spark, epoch, expected):
    df = spark.createDataFrame([(epoch,)], "e string")
    got = df.select(instant_in_range(epoch_seconds(parse_number(F.col("e")))).alias("ts")).first()["ts"]
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected


@pytest.mark.parametrize(
    "text,value",
    [("1.5", 1.5), (" 2 ", 2.0), ("-3e2", -300.0), ("+.5", 0.5), ("5.", 5.0), ("NaN", None), ("inf", None),
     ("1d", None), ("oops", None), ("", None), ("-", None), ("null", None), ("1e400", None)],
)
def test_strict_number_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t")).alias("v")).first()["v"]
    assert got == value


def test_rounding_exact_binary_half_away(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (2.675,), (-0.125,), (1234567.891,), (None,)], "x double")
    got = [r[0] for r in df.select(fixed_decimals(F.col("x"), 2)).collect()]
    assert got == ["1.00", "0.13", "2.67", "-0.13", "1234567.89", None]
    six = df.select(fixed_decimals(F.col("x"), 6)).first()[0]
    assert six == "1.005000"
    assert df.select(round_exact(F.col("x"), 2)).collect()[1][0] == 0.13


def test_mixed_headers_bind_by_name(spark):
    ff, fl = feed(
        spark,
        [
            ("a.csv", "unix,open,high,low,close", ["1704067200,1,3,0.5,2"]),
            ("b.csv", "Close,Low,High,Open,timestamp_unix", ["2,0.5,3,1,1704067260"]),
            ("c.csv", "unix,open,high,low,last", ["1704067320,1,3,0.5,2"]),
        ],
    )
    checked = {r["path"]: r for r in header_check(ff).collect()}
    assert checked["c.csv"]["missing"] == "close" and not checked["c.csv"]["accepted"]
    assert checked["b.csv"]["epoch_pos"] == 5 and checked["b.csv"]["close_pos"] == 1
    rows = clean_candles(ff, fl).orderBy("ts").collect()
    assert [(r["open"], r["high"], r["low"], r["close"]) for r in rows] == [(1, 3, 0.5, 2)] * 2
    ranks = {r["file_id"]: r["file_rank"] for r in csv_multi_scan(ff, fl).collect()}
    assert ranks == {1: 1, 2: 2}


def test_quoted_fields_and_carriage_return(spark):
    header = "unix,symbol,open,high,low,close,volume,volume_usd,trade_count,note"
    # Invented note text for the test, with a comma and doubled quotes inside quotes.
    line = '1704067200,TEST-USD,1,2,0.5,1.5,2,3,7,"said ""ok"", then left"\r'
    ff, fl = feed(spark, [("n.csv", header, [line])])
    r = csv_multi_scan(ff, fl).first()
    assert (r["epoch_text"], r["close_text"], r["quote_volume_text"]) == ("1704067200", "1.5", "3")


def test_resample_rules(spark):
    rows = [
        ("S", dt.datetime(2024, 3, 3, 0, 0, 0, tzinfo=UTC), 1.0),  # a Sunday at midnight
        ("S", dt.datetime(2024, 3, 3, 0, 0, 1, tzinfo=UTC), 2.0),
        ("S", dt.datetime(2024, 3, 31, 12, 0, tzinfo=UTC), 3.0),
        ("S", dt.datetime(2024, 4, 1, 0, 0, tzinfo=UTC), 4.0),
    ]
    c = spark.createDataFrame(rows, "symbol string, ts timestamp, close double").select(
        "symbol", "ts", F.unix_seconds("ts").cast("double").alias("unix"), F.col("close").alias("open"),
        F.col("close").alias("high"), F.col("close").alias("low"), "close",
        F.lit(None).cast("double").alias("base_volume"), F.lit(None).cast("double").alias("quote_volume"),
    )
    from barforge.operators.bars import resample_weeks_closing_midnight

    weeks = {r["ts"].date(): r["close"] for r in resample_weeks_closing_midnight(c).collect()}
    # Sunday noon belongs to the week that closes the following Sunday at 00:00.
    assert weeks == {dt.date(2024, 3, 3): 1.0, dt.date(2024, 3, 10): 2.0, dt.date(2024, 4, 7): 4.0}
    months = {r["ts"].date(): r["close"] for r in resample(c, "ME").collect()}
    assert months == {dt.date(2024, 3, 31): 3.0, dt.date(2024, 4, 30): 4.0}
    starts = {r["ts"].date(): r["close"] for r in resample(c, "MS").collect()}
    assert starts == {dt.date(2024, 3, 1): 3.0, dt.date(2024, 4, 1): 4.0}
    quarters = {r["ts"].date() for r in resample(c, "QE").collect()}
    assert quarters == {dt.date(2024, 3, 31), dt.date(2024, 6, 30)}
    pandas_weeks = {r["ts"].date(): r["close"] for r in resample(c, "W").collect()}
    assert pandas_weeks == {dt.date(2024, 3, 3): 2.0, dt.date(2024, 3, 31): 3.0, dt.date(2024, 4, 7): 4.0}
    b = resample(c, "1min").where(F.col("open") == 1).first()
    assert b["close"] == 2.0 and b["vwap"] == 1.5 and b["base_volume"] == 0 and b["quote_volume"] == 0
    with pytest.raises(ValueError):
        resample(c, "2ME")


ARCH = "symbol string, unix long, date string, time string, open double, high double, low double, close double, base_volume double, quote_volume double"
ARRIVAL = ARCH + ", response_id long, position int, arrival timestamp"


def test_repair_merge_rules(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    good = (1.0, 2.0, 0.5, 1.5, 1.0, 1.5)
    zero = (1.0, 2.0, 0.5, 1.5, 0.0, 0.0)
    bad_close = (1.0, 2.0, 0.5, None, 1.0, 1.5)
    stored = [
        ("K", 2, "d", "t", *good),
        ("K", 3, "d", "t", *zero),
        ("K", 4, "d", "t", *bad_close),
        ("K", 5, "d", "t", *zero),
        ("K", 7, "d", "t", *zero),
        ("K", 8, "d", "t", *good),
    ]

    def arr(unix, vals, rid, close=None):
        v = list(vals)
        if close is not None:
            v[3] = close
        return ("K", unix, "d", "t", *v, rid, 1, t + dt.timedelta(seconds=rid))

    arrivals = [
        arr(1, good, 1),
        arr(2, good, 2, close=9.0),
        arr(3, good, 3, close=9.0),
        arr(4, good, 4, close=9.0),
        arr(6, zero, 5, close=7.0),
        arr(6, good, 6, close=8.0),
        arr(6, good, 7, close=9.0),
        arr(7, zero, 8, close=7.0),
        arr(7, zero, 9, close=8.0),
    ]
    st = spark.createDataFrame(stored, ARCH)
    ar = spark.createDataFrame(arrivals, ARRIVAL)
    out = {r["unix"]: (r["close"], r["action"]) for r in repair_merge(st, ar).collect()}
    assert out == {
        1: (1.5, "inserted"),
        2: (1.5, "kept"),
        3: (9.0, "updated"),
        4: (9.0, "updated"),
        5: (1.5, "kept"),
        6: (8.0, "inserted"),
        7: (8.0, "updated"),
        8: (1.5, "kept"),
    }
    audit = merge_audit(repair_merge(st, ar), ar).first()
    assert (audit["checked"], audit["inserted"], audit["updated"], audit["total_rows"]) == (9, 2, 3, 8)
    once = repair_merge(st, ar).drop("action")
    twice = {r["unix"]: r["close"] for r in repair_merge(once, ar).collect()}
    assert twice == {k: v[0] for k, v in out.items()}


def test_payload_decode_and_ranges(spark):
    rows = [
        (1, "K", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, "[[1704067200,9,12,10,11,2.5]]"),
        (1, "K", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, "[[1704067200,9,12,10,11,2.5]]"),
        (2, "K", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, '{"message":"no"}'),
        (3, "K", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, "[]"),
        (4, "K", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, '[[1704067260,"1","2",null,"NaN",1],[17040'),
        (5, "K", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 200, '[[1704067320,"1","2","1.5","NaN",1], 7]'),
    ]
    p = spark.createDataFrame(
        rows, "response_id long, symbol string, range_start long, range_end long, arrival timestamp, http_status int, body string"
    )
    got = decode_payloads(p).orderBy("response_id").collect()
    assert len(got) == 2
    a = got[0]
    assert (a["open"], a["high"], a["low"], a["close"], a["base_volume"], a["quote_volume"]) == (10, 12, 9, 11, 2.5, 27.5)
    assert (a["date"], a["time"], a["position"]) == ("2024-01-01", "00:00:00", 1)
    b = got[1]
    assert b["close"] is None and b["open"] == 1.5 and b["quote_volume"] is None
    assert horizon("2024-01-04T00:01:30+00:00", 3) == (1704067200, 1704326400)
    ranges = backfill_ranges(spark, spark.createDataFrame([("K",)], "symbol string"), "2024-01-04T00:01:30+00:00", 3)
    spans = [(r["range_end"] - r["range_start"]).total_seconds() / 60 for r in ranges.orderBy("range_no").collect()]
    assert spans == [300.0] * 14 + [120.0]


def test_calendar_rules_and_multi_day_widths(spark):
    rows = [
        ("S", dt.datetime(2024, 2, 10, 12, tzinfo=UTC), 1.0),
        ("S", dt.datetime(2024, 5, 3, 0, 0, tzinfo=UTC), 2.0),  # a Friday at midnight
        ("S", dt.datetime(2024, 12, 31, 23, 59, tzinfo=UTC), 3.0),
    ]
    c = spark.createDataFrame(rows, "symbol string, ts timestamp, close double").select(
        "symbol", "ts", F.unix_seconds("ts").cast("double").alias("unix"), F.col("close").alias("open"),
        F.col("close").alias("high"), F.col("close").alias("low"), "close",
        F.lit(1.0).alias("base_volume"), F.lit(1.0).alias("quote_volume"),
    )

    def labels(rule):
        return {r["ts"].date(): r["close"] for r in resample(c, rule).collect()}

    assert labels("QS") == {dt.date(2024, 1, 1): 1.0, dt.date(2024, 4, 1): 2.0, dt.date(2024, 10, 1): 3.0}
    assert labels("YS") == {dt.date(2024, 1, 1): 3.0}
    assert labels("YE") == {dt.date(2024, 12, 31): 3.0}
    assert labels("Q-NOV") == {dt.date(2024, 2, 29): 1.0, dt.date(2024, 5, 31): 2.0, dt.date(2025, 2, 28): 3.0}
    # Weeks ending Friday: the Friday midnight candle stays in the week labelled that Friday.
    assert labels("W-FRI")[dt.date(2024, 5, 3)] == 2.0
    # Two-day bars are anchored at midnight of the first candle's day (2024-02-10):
    # 2024-05-03 is 83 days later, so its bar starts on 2024-05-02.
    assert labels("2D") == {dt.date(2024, 2, 10): 1.0, dt.date(2024, 5, 2): 2.0, dt.date(2024, 12, 30): 3.0}
