"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads the input tables as views under their own names. The
tests run them next to the Spark queries on real data and compare results
within floating-point tolerance. The statements are built from shared
fragments so that every query states the same cleaning rules once.
"""

from __future__ import annotations

from barforge.schema import DEFAULT_PERIODS, period_columns

#: A plain decimal literal (same rule as the library's strict parser).
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, {_NUM}) THEN "
        f"(CASE WHEN isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END) END)"
    )


_ALIASES = {
    "epoch": ["unix", "timestamp_unix", "time"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "base_volume": ["eth_volume", "volume_eth", "volume (eth)", "volume"],
    "quote_volume": ["usd_volume", "volume_usd", "volume_usdt", "volume (usd)", "quote_volume"],
}


def _pos(col: str) -> str:
    parts = [f"NULLIF(list_position(names, '{a}'), 0)" for a in _ALIASES[col]]
    return f"CAST(coalesce({', '.join(parts)}) AS INTEGER) AS {col}_pos"


HEADER_CHECK_CTE = f"""
hc_names AS (
  SELECT file_id, path, symbol,
         list_transform(string_split(header, ','), lambda x: lower({_trim('x')})) AS names
  FROM feed_files
),
hc AS (
  SELECT file_id, path, symbol, {', '.join(_pos(c) for c in _ALIASES)}
  FROM hc_names
),
hc_checked AS (
  SELECT *,
    concat_ws(',',
      CASE WHEN epoch_pos IS NULL THEN 'epoch' END,
      CASE WHEN open_pos IS NULL THEN 'open' END,
      CASE WHEN high_pos IS NULL THEN 'high' END,
      CASE WHEN low_pos IS NULL THEN 'low' END,
      CASE WHEN close_pos IS NULL THEN 'close' END) AS missing
  FROM hc
)"""

HEADER_CHECK_SQL = f"""
WITH {HEADER_CHECK_CTE}
SELECT file_id, path, epoch_pos, open_pos, high_pos, low_pos, close_pos, base_volume_pos,
       quote_volume_pos, missing, missing = '' AS accepted
FROM hc_checked
"""

_FIELD_RE = "',(\"(?:[^\"]|\"\")*\"|[^,]*)'"


def _field(col: str) -> str:
    raw = f"CASE WHEN {col}_pos IS NOT NULL THEN fields[{col}_pos] END"
    return (
        f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END AS {col}_text"
    )


SCAN_CTE = f"""{HEADER_CHECK_CTE},
acc AS (SELECT * FROM hc_checked WHERE missing = ''),
ranked AS (SELECT acc.*, CAST(dense_rank() OVER (ORDER BY path) AS INTEGER) AS file_rank FROM acc),
split AS (
  SELECT r.symbol, l.file_id, l.line_no, r.file_rank, r.path, r.epoch_pos, r.open_pos, r.high_pos,
         r.low_pos, r.close_pos, r.base_volume_pos, r.quote_volume_pos,
         regexp_extract_all(',' || regexp_replace(l.line, '\\r$', ''), {_FIELD_RE}, 1) AS fields
  FROM feed_lines l JOIN ranked r USING (file_id)
),
scan AS (
  SELECT symbol, file_id, line_no, file_rank, path, {', '.join(_field(c) for c in _ALIASES)}
  FROM split
)"""

CSV_MULTI_SCAN_SQL = f"""
WITH {SCAN_CTE}
SELECT symbol, file_id, line_no, file_rank, epoch_text, open_text, high_text, low_text, close_text,
       base_volume_text, quote_volume_text
FROM scan
"""

TYPED_CTE = f"""{SCAN_CTE},
typed0 AS (
  SELECT symbol, file_id, line_no, path,
    CASE WHEN {_num('epoch_text')} < 10000000000 THEN {_num('epoch_text')}
         ELSE {_num('epoch_text')} / 1000.0 END AS unix,
    {_num('open_text')} AS open, {_num('high_text')} AS high, {_num('low_text')} AS low,
    {_num('close_text')} AS close, {_num('base_volume_text')} AS base_volume,
    {_num('quote_volume_text')} AS quote_volume
  FROM scan
),
typed AS (
  SELECT *,
    CASE WHEN unix BETWEEN 1420070399 AND 2051222401
          AND CAST(round(unix * 1000000) AS BIGINT) BETWEEN 1420070400000000 AND 2051222400000000
         THEN make_timestamp(CAST(round(unix * 1000000) AS BIGINT)) END AS ts,
    coalesce(quote_volume, close * base_volume) AS quote_volume_filled
  FROM typed0
)"""

NORMALIZE_EPOCH_SQL = f"""
WITH {TYPED_CTE}
SELECT file_id, line_no, unix, ts, ts IS NOT NULL AS in_range FROM typed
"""

IMPUTE_QUOTE_VOLUME_SQL = f"""
WITH {TYPED_CTE}
SELECT file_id, line_no, close, base_volume, quote_volume_filled FROM typed
"""

CANDLES_CTE = f"""{TYPED_CTE},
cand AS (
  SELECT * FROM typed
  WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
win AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, ts) AS candidates,
         row_number() OVER (PARTITION BY symbol, ts ORDER BY path DESC, line_no DESC, file_id DESC) AS rn
  FROM cand
),
candles AS (
  SELECT symbol, ts, unix, open, high, low, close, base_volume, quote_volume_filled AS quote_volume,
         file_id, line_no, candidates
  FROM win WHERE rn = 1
)"""

DEDUPE_KEEP_LAST_SQL = f"""
WITH {CANDLES_CTE}
SELECT symbol, ts, file_id, line_no, candidates FROM candles
"""

CLEAN_CANDLES_SQL = f"""
WITH {CANDLES_CTE}
SELECT symbol, ts, unix, open, high, low, close, base_volume, quote_volume FROM candles
"""


def _bars_cte(bucket: str, source: str = "candles", extra: str = "") -> str:
    return f"""
bucketed AS (
  SELECT c.*, {bucket} AS bucket FROM {source} c {extra}
),
bars AS (
  SELECT symbol, bucket AS ts,
    arg_max(unix, ts) AS unix, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) AS close,
    CASE WHEN sum(quote_volume) > 0
         THEN sum(CASE WHEN quote_volume IS NOT NULL THEN close * quote_volume END) / sum(quote_volume)
         ELSE avg(close) END AS vwap,
    coalesce(sum(base_volume), 0) AS base_volume, coalesce(sum(quote_volume), 0) AS quote_volume
  FROM bucketed GROUP BY symbol, bucket
)"""


_MINUTE = "time_bucket(INTERVAL 1 minute, c.ts, TIMESTAMP '1970-01-01')"
_HOUR = "time_bucket(INTERVAL 1 hour, c.ts, TIMESTAMP '1970-01-01')"
_SEVEN = "o.origin + INTERVAL 7 minute * CAST(floor(epoch_us(c.ts - o.origin) / 420000000.0) AS BIGINT)"
_SEVEN_JOIN = (
    "JOIN (SELECT symbol, date_trunc('day', min(ts)) AS origin FROM candles GROUP BY symbol) o USING (symbol)"
)
_WEEK = (
    "CAST(CAST(CASE WHEN c.ts = date_trunc('day', c.ts) THEN c.ts ELSE date_trunc('day', c.ts) + INTERVAL 1 day END"
    " AS DATE) + CAST((7 - isodow(CASE WHEN c.ts = date_trunc('day', c.ts) THEN c.ts ELSE date_trunc('day', c.ts)"
    " + INTERVAL 1 day END)) % 7 AS INTEGER) AS TIMESTAMP)"
)

_MONTH_END = "CAST(last_day(CAST(c.ts AS DATE)) AS TIMESTAMP)"

_BAR_SELECT = "SELECT symbol, ts, unix, open, high, low, close, vwap, base_volume, quote_volume FROM bars"

RESAMPLE_BARS_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_MINUTE)}\n{_BAR_SELECT}\n"
RESAMPLE_BARS_HOURLY_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_HOUR)}\n{_BAR_SELECT}\n"
RESAMPLE_BARS_ODD_FREQUENCY_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_SEVEN, extra=_SEVEN_JOIN)}\n{_BAR_SELECT}\n"
RESAMPLE_WEEKLY_BARS_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_WEEK)}\n{_BAR_SELECT}\n"
RESAMPLE_ANY_RULE_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_MONTH_END)}\n{_BAR_SELECT}\n"


def _features_sql(source: str, periods=DEFAULT_PERIODS, fallback: str = "close", base: bool = True, norms: bool = True) -> str:
    """Rolling features over ``source`` (symbol, ts, close, vwap, quote_volume and carried columns)."""

    def w(n: int) -> str:
        return f"OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    lv = []
    if base:
        lv.append(f"avg(close) {w(20)} AS moving_average")
    for n in periods:
        lv.append(f"avg(close) {w(n)} AS ma_{n}")
        lv.append(
            f"CASE WHEN sum(quote_volume) {w(n)} > 0 THEN sum(CASE WHEN close IS NOT NULL AND quote_volume IS NOT NULL "
            f"THEN close * quote_volume END) {w(n)} / sum(quote_volume) {w(n)} ELSE {fallback} END AS vwap_{n}"
        )
    o = "OVER (PARTITION BY symbol ORDER BY ts)"
    sl = []
    if base:
        sl += [f"close - lag(close) {o} AS slope", f"vwap - lag(vwap) {o} AS vwap_slope"]
    for n in periods:
        sl += [f"ma_{n} - lag(ma_{n}) {o} AS ma_slope_{n}", f"vwap_{n} - lag(vwap_{n}) {o} AS vwap_slope_{n}"]
    ss = []
    for n in periods:
        ss += [
            f"ma_slope_{n} - lag(ma_slope_{n}) {o} AS ma_slope_of_slope_{n}",
            f"vwap_slope_{n} - lag(vwap_slope_{n}) {o} AS vwap_slope_of_slope_{n}",
        ]
    nm = []
    for n in periods:
        for f in ("ma", "vwap"):
            nm.append(f"CASE WHEN close <> 0 THEN {f}_slope_{n} / close END AS {f}_slope_norm_{n}")
            nm.append(f"CASE WHEN close <> 0 THEN {f}_slope_of_slope_{n} / close END AS {f}_slope_of_slope_norm_{n}")
    return f"""
f1 AS (SELECT *, {', '.join(lv)} FROM {source}),
f2 AS (SELECT *, {', '.join(sl)} FROM f1),
f3 AS (SELECT *, {', '.join(ss)} FROM f2),
feats AS (SELECT *{', ' + ', '.join(nm) if norms else ''} FROM f3)"""


def _feature_select(periods=DEFAULT_PERIODS, norms: bool = False, base_cols: bool = True) -> str:
    cols = ["symbol", "ts"]
    if base_cols:
        cols += ["unix", "open", "high", "low", "close", "vwap", "base_volume", "quote_volume",
                 "moving_average", "slope", "vwap_slope"]
    for n in periods:
        for c in ("ma", "ma_slope", "ma_slope_of_slope", "ma_slope_norm", "ma_slope_of_slope_norm",
                  "vwap", "vwap_slope", "vwap_slope_of_slope", "vwap_slope_norm", "vwap_slope_of_slope_norm"):
            if norms or "_norm" not in c:
                cols.append(f"{c}_{n}")
    return "SELECT " + ", ".join(cols) + " FROM feats"


BUILD_FEATURES_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_MINUTE)},{_features_sql('bars')}\n{_feature_select()}\n"
BUILD_FEATURES_HOURLY_SQL = f"WITH {CANDLES_CTE},{_bars_cte(_HOUR)},{_features_sql('bars')}\n{_feature_select()}\n"
BUILD_FEATURES_CUSTOM_PERIODS_SQL = (
    f"WITH {CANDLES_CTE},{_bars_cte(_MINUTE)},{_features_sql('bars', (5, 30))}\n"
    f"{_feature_select((5, 30), norms=True)}\n"
)
HOT_SYMBOL_FEATURES_SQL = (
    f"WITH {CANDLES_CTE},{_bars_cte(_MINUTE)},{_features_sql('bars')}\n"
    f"{_feature_select()} WHERE symbol = 'ORX9-USD'\n"
)

_STORE_BARS = "store_bars AS (SELECT symbol, ts, close, vwap, quote_volume FROM feature_store)"


def _fam(prefix: str) -> list[str]:
    return [
        f"{c}_{n}"
        for n in DEFAULT_PERIODS
        for c in (
            f"{prefix}",
            f"{prefix}_slope",
            f"{prefix}_slope_of_slope",
            f"{prefix}_slope_norm",
            f"{prefix}_slope_of_slope_norm",
        )
    ]


MOVING_AVERAGE_SQL = f"WITH {_STORE_BARS},{_features_sql('store_bars')}\nSELECT symbol, ts, moving_average FROM feats\n"
CLOSE_SLOPE_SQL = f"WITH {_STORE_BARS},{_features_sql('store_bars')}\nSELECT symbol, ts, slope FROM feats\n"
BAR_VWAP_SLOPE_SQL = f"WITH {_STORE_BARS},{_features_sql('store_bars')}\nSELECT symbol, ts, vwap_slope FROM feats\n"
MA_FAMILY_SQL = f"WITH {_STORE_BARS},{_features_sql('store_bars')}\nSELECT symbol, ts, {', '.join(_fam('ma'))} FROM feats\n"
ROLLING_VWAP_FAMILY_SQL = (
    f"WITH {_STORE_BARS},{_features_sql('store_bars')}\nSELECT symbol, ts, {', '.join(_fam('vwap'))} FROM feats\n"
)
ROLLING_VWAP_BAR_FALLBACK_SQL = (
    f"WITH {_STORE_BARS},{_features_sql('store_bars', fallback='vwap')}\n"
    f"SELECT symbol, ts, {', '.join(_fam('vwap'))} FROM feats\n"
)
MA_OVERLAY_SQL = f"WITH {_STORE_BARS},{_features_sql('store_bars')}\nSELECT symbol, ts, close, ma_50, ma_200 FROM feats\n"

FEATURE_HIGH_WATER_SQL = """
SELECT symbol, max(ts) AS high_water FROM feature_store WHERE ma_200 IS NOT NULL GROUP BY symbol
"""

_BOUNDS = """
bounds AS (
  SELECT s.symbol, h.high_water - INTERVAL 400 minute AS since_ts
  FROM (SELECT DISTINCT symbol FROM feature_store) s
  LEFT JOIN (SELECT symbol, max(ts) AS high_water FROM feature_store WHERE ma_200 IS NOT NULL GROUP BY symbol) h
  USING (symbol)
)"""

REFRESH_LOWER_BOUND_SQL = f"WITH {_BOUNDS}\nSELECT symbol, since_ts FROM bounds\n"

STORE_RANGE_SCAN_SQL = f"""WITH {_BOUNDS}
SELECT f.symbol, f.ts, f.close, f.vwap, f.quote_volume
FROM feature_store f JOIN bounds b USING (symbol)
WHERE b.since_ts IS NULL OR f.ts >= b.since_ts
"""

_PERIOD_COLS = ", ".join(
    f"{c}_{n}"
    for n in DEFAULT_PERIODS
    for c in ("ma", "ma_slope", "ma_slope_of_slope", "ma_slope_norm", "ma_slope_of_slope_norm",
              "vwap", "vwap_slope", "vwap_slope_of_slope", "vwap_slope_norm", "vwap_slope_of_slope_norm")
)

REFRESH_FEATURES_SQL = f"""WITH {_BOUNDS}, {_STORE_BARS},{_features_sql('store_bars', fallback='vwap', base=False)}
SELECT f.symbol, f.ts, {_PERIOD_COLS}
FROM feats f JOIN bounds b USING (symbol)
WHERE b.since_ts IS NULL OR f.ts >= b.since_ts
"""

REFRESH_FEATURES_SINCE_SQL = f"""WITH {_STORE_BARS},{_features_sql('store_bars', fallback='vwap', base=False)}
SELECT symbol, ts, {_PERIOD_COLS} FROM feats WHERE ts >= TIMESTAMPTZ '2024-03-30 12:00:00+00'
"""

REFRESH_FEATURES_REFERENCE_SQL = f"""WITH {_BOUNDS},
ranged AS (
  SELECT f.symbol, f.ts, f.close, f.vwap, f.quote_volume FROM feature_store f JOIN bounds b USING (symbol)
  WHERE b.since_ts IS NULL OR f.ts >= b.since_ts
),{_features_sql('ranged', fallback='vwap', base=False)}
SELECT symbol, ts, {_PERIOD_COLS} FROM feats
"""

LATEST_BAR_UPDATES_SQL = """
SELECT symbol, ts, update_id, unix, open, high, low, close, vwap, base_volume, quote_volume, arrived_at
FROM (SELECT DISTINCT * FROM bar_updates)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrived_at DESC, update_id DESC) = 1
"""

_RETURNED = (
    "symbol, ts, unix, open, high, low, close, vwap, base_volume, quote_volume, moving_average, slope, vwap_slope, "
    + ", ".join(
        f"{c}_{n}"
        for n in DEFAULT_PERIODS
        for c in ("ma", "ma_slope", "ma_slope_of_slope", "vwap", "vwap_slope", "vwap_slope_of_slope")
    )
)

UPSERT_ROWS_SQL = f"""
SELECT {_RETURNED} FROM feature_store s
WHERE NOT EXISTS (SELECT 1 FROM feature_updates u WHERE u.symbol = s.symbol AND u.ts = s.ts)
UNION ALL
SELECT {_RETURNED} FROM feature_updates
"""

_J3_COLS = ", ".join(
    f"CASE WHEN u.symbol IS NOT NULL THEN u.{c} ELSE s.{c} END AS {c}" if c.split("_")[0] in ("ma", "vwap") and c[-1].isdigit()
    else (f"coalesce(s.{c}, u.{c}) AS {c}" if c in ("symbol", "ts") else f"s.{c} AS {c}")
    for c in _RETURNED.split(", ")
)

UPSERT_COLUMNS_SQL = f"""
SELECT {_J3_COLS}
FROM feature_store s FULL OUTER JOIN feature_updates u ON s.symbol = u.symbol AND s.ts = u.ts
"""

APPLY_BAR_UPDATES_SQL = f"""WITH latest AS ({LATEST_BAR_UPDATES_SQL}),
merged AS (
  SELECT coalesce(s.symbol, u.symbol) AS symbol, coalesce(s.ts, u.ts) AS ts, u.symbol IS NOT NULL AS updated,
    {', '.join(f'CASE WHEN u.symbol IS NOT NULL THEN u.{c} ELSE s.{c} END AS {c}' for c in ('unix', 'open', 'high', 'low', 'close', 'vwap', 'base_volume', 'quote_volume'))},
    {', '.join(f's.{c} AS stored_{c}' for c in _RETURNED.split(', ')[10:])}
  FROM feature_store s FULL OUTER JOIN latest u ON s.symbol = u.symbol AND s.ts = u.ts
),
t0 AS (SELECT symbol, min(ts) AS t0 FROM merged WHERE updated GROUP BY symbol),
{_features_sql('merged', fallback='vwap')[1:]}
SELECT symbol, ts, unix, open, high, low, close, vwap, base_volume, quote_volume,
  {', '.join(f'CASE WHEN t0.t0 IS NOT NULL AND ts >= t0.t0 THEN {c} ELSE stored_{c} END AS {c}' for c in _RETURNED.split(', ')[10:])}
FROM feats LEFT JOIN t0 USING (symbol)
"""


# --- candle archive and exchange responses ---------------------------------


def _vol(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {_trim(x)} = '' THEN 0.0 ELSE {_num(x)} END)"


ARCHIVE_CTE = f"""
a_parts AS (SELECT symbol, line_no, string_split(line, ',') AS f FROM archive_lines),
a_typed AS (
  SELECT symbol, line_no,
    CASE WHEN regexp_full_match({_trim('f[1]')}, '[0-9]+') THEN TRY_CAST({_trim('f[1]')} AS BIGINT) END AS unix,
    f[2] AS date, f[3] AS time,
    {_num('f[4]')} AS open, {_num('f[5]')} AS high, {_num('f[6]')} AS low, {_num('f[7]')} AS close,
    {_vol('f[8]')} AS base_volume, {_vol('f[9]')} AS quote_volume
  FROM a_parts
),
archive AS (
  SELECT symbol, unix, date, time, open, high, low, close, base_volume, quote_volume FROM a_typed
  WHERE unix IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, unix ORDER BY line_no DESC) = 1
)"""

ARCHIVE_SCAN_SQL = f"WITH {ARCHIVE_CTE}\nSELECT * FROM archive\n"

_HEALTHY = (
    "(open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL "
    "AND coalesce(base_volume, 0) <> 0 AND coalesce(quote_volume, 0) <> 0)"
)

DEFECTIVE_CANDLES_SQL = f"WITH {ARCHIVE_CTE}\nSELECT symbol, unix FROM archive WHERE NOT {_HEALTHY}\n"


def _entry(i: int) -> str:
    return _num(f"json_extract_string(elem, '$[{i}]')")


DECODE_CTE = f"""
p_unique AS (SELECT * FROM payloads QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY arrival) = 1),
p_ok AS (SELECT * FROM p_unique WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
p_elems AS (
  SELECT response_id, symbol, arrival,
         unnest(json_extract(body, '$[*]')) AS elem,
         unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS position
  FROM p_ok
),
p_nums AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, symbol, arrival,
    {_entry(0)} AS e, {_entry(1)} AS low, {_entry(2)} AS high, {_entry(3)} AS open,
    {_entry(4)} AS close, {_entry(5)} AS base_volume
  FROM p_elems WHERE json_type(elem) = 'ARRAY'
),
decoded AS (
  SELECT response_id, position, symbol,
    CASE WHEN e = floor(e) THEN CAST(e AS BIGINT) END AS unix,
    open, high, low, close, base_volume,
    round(close * base_volume, 2) AS quote_volume,
    arrival
  FROM p_nums
),
decoded_text AS (
  SELECT *, strftime(make_timestamp(unix * 1000000), '%Y-%m-%d') AS date,
            strftime(make_timestamp(unix * 1000000), '%H:%M:%S') AS time
  FROM decoded
),
finite AS (
  SELECT * FROM decoded_text
  WHERE unix IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),
arrivals AS (SELECT * FROM finite WHERE unix BETWEEN 1711584000 AND 1711843200)"""

_DECODED_COLS = "response_id, position, symbol, unix, open, high, low, close, base_volume, quote_volume, date, time"

DECODE_PAYLOADS_SQL = f"WITH {DECODE_CTE}\nSELECT {_DECODED_COLS} FROM decoded_text\n"
FINITE_CANDLES_SQL = f"WITH {DECODE_CTE}\nSELECT {_DECODED_COLS} FROM finite\n"
CLOSED_BAR_HORIZON_SQL = f"WITH {DECODE_CTE}\nSELECT {_DECODED_COLS} FROM arrivals\n"

_ARCH_VALUES = ["date", "time", "open", "high", "low", "close", "base_volume", "quote_volume"]

MERGE_CTE = f"""{ARCHIVE_CTE},{DECODE_CTE},
a_flag AS (
  SELECT *, {_HEALTHY} AS healthy,
    bool_or({_HEALTHY}) OVER (PARTITION BY symbol, unix) AS any_healthy,
    row_number() OVER (PARTITION BY symbol, unix ORDER BY {_HEALTHY} DESC, arrival, response_id, position DESC) AS rn_first,
    row_number() OVER (PARTITION BY symbol, unix ORDER BY arrival DESC, response_id DESC, position ASC) AS rn_last
  FROM arrivals
),
chosen AS (
  SELECT symbol, unix, {', '.join(_ARCH_VALUES)} FROM a_flag
  WHERE (any_healthy AND rn_first = 1) OR (NOT any_healthy AND rn_last = 1)
),
merged AS (
  SELECT coalesce(s.symbol, n.symbol) AS symbol, coalesce(s.unix, n.unix) AS unix,
    CASE WHEN s.symbol IS NULL THEN 'inserted'
         WHEN n.symbol IS NOT NULL AND NOT (s.open IS NOT NULL AND s.high IS NOT NULL AND s.low IS NOT NULL
              AND s.close IS NOT NULL AND coalesce(s.base_volume, 0) <> 0 AND coalesce(s.quote_volume, 0) <> 0)
         THEN 'updated' ELSE 'kept' END AS action,
    {', '.join(f'n.{c} AS n_{c}, s.{c} AS s_{c}' for c in _ARCH_VALUES)}
  FROM archive s FULL OUTER JOIN chosen n ON s.symbol = n.symbol AND s.unix = n.unix
),
merged_rows AS (
  SELECT symbol, unix,
    {', '.join(f"CASE WHEN action = 'kept' THEN s_{c} ELSE n_{c} END AS {c}" for c in _ARCH_VALUES)},
    action
  FROM merged
)"""

REPAIR_MERGE_SQL = f"WITH {MERGE_CTE}\nSELECT symbol, unix, {', '.join(_ARCH_VALUES)}, action FROM merged_rows\n"
UPDATE_CANDLES_SQL = f"WITH {MERGE_CTE}\nSELECT symbol, unix, {', '.join(_ARCH_VALUES)} FROM merged_rows\n"

MERGE_AUDIT_SQL = f"""WITH {MERGE_CTE},
c AS (SELECT symbol, count(*) AS checked FROM arrivals GROUP BY symbol),
m AS (SELECT symbol, count(*) FILTER (WHERE action = 'inserted') AS inserted,
             count(*) FILTER (WHERE action = 'updated') AS updated, count(*) AS total_rows
      FROM merged_rows GROUP BY symbol)
SELECT m.symbol, CAST(coalesce(c.checked, 0) AS BIGINT) AS checked, CAST(inserted AS BIGINT) AS inserted,
       CAST(updated AS BIGINT) AS updated, CAST(total_rows AS BIGINT) AS total_rows
FROM m LEFT JOIN c USING (symbol)
"""

LATEST_CANDLE_SQL = f"""WITH {MERGE_CTE},
latest AS (SELECT * FROM merged_rows QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY unix DESC) = 1)
SELECT symbol, unix, close, date, time FROM latest WHERE close IS NOT NULL
"""


def _fixed(x: str, d: int) -> str:
    tie = f"({x} * {2 ** (d + 1)} = floor({x} * {2 ** (d + 1)}) AND CAST(floor({x} * {2 ** (d + 1)}) AS BIGINT) % 2 <> 0)"
    away = f"nextafter({x}, CASE WHEN {x} > 0 THEN 1e308 ELSE -1e308 END)"
    return f"printf('%.{d}f', CASE WHEN {tie} THEN {away} ELSE {x} END)"


ARCHIVE_EXPORT_SQL = f"""WITH {MERGE_CTE},
body AS (
  SELECT symbol, CAST(1 + row_number() OVER (PARTITION BY symbol ORDER BY unix DESC) AS BIGINT) AS line_no,
    concat_ws(',', CAST(unix AS VARCHAR), coalesce(date, ''), coalesce(time, ''),
      coalesce({_fixed('open', 2)}, ''), coalesce({_fixed('high', 2)}, ''), coalesce({_fixed('low', 2)}, ''),
      coalesce({_fixed('close', 2)}, ''), {_fixed('coalesce(base_volume, 0.0)', 6)},
      {_fixed('coalesce(quote_volume, 0.0)', 2)}) AS line
  FROM merged_rows
)
SELECT symbol, CAST(1 AS BIGINT) AS line_no, 'unix,date,time,open,high,low,close,ETH_volume,USD_volume' AS line
FROM (SELECT DISTINCT symbol FROM merged_rows)
UNION ALL SELECT symbol, line_no, line FROM body
"""

BACKFILL_RANGES_SQL = """
SELECT symbol, CAST(k AS INTEGER) AS range_no,
  make_timestamptz(CAST((1711584000 + (k - 1) * 18000) AS BIGINT) * 1000000) AS range_start,
  make_timestamptz(CAST(least(1711584000 + k * 18000, 1711843200) AS BIGINT) * 1000000) AS range_end
FROM (SELECT DISTINCT symbol FROM archive_lines), range(1, 16) t(k)
"""

_ARCHIVE_BARS = f"""
a_candles AS (
  SELECT symbol, make_timestamp(unix * 1000000) AS ts, CAST(unix AS DOUBLE) AS unix, open, high, low, close,
         base_volume, coalesce(quote_volume, close * base_volume) AS quote_volume
  FROM SOURCE
  WHERE unix BETWEEN 1420070400 AND 2051222400
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
),{_bars_cte(_MINUTE, source='a_candles')}"""

ARCHIVE_TO_FEATURES_SQL = (
    f"WITH {ARCHIVE_CTE},{_ARCHIVE_BARS.replace('SOURCE', 'archive')},{_features_sql('bars')}\n{_feature_select()}\n"
)
UPDATE_THEN_BUILD_SQL = (
    f"WITH {MERGE_CTE},{_ARCHIVE_BARS.replace('SOURCE', 'merged_rows')},{_features_sql('bars')}\n{_feature_select()}\n"
)


APPEND_NEW_FILES_SQL = f"""WITH {CANDLES_CTE},{_bars_cte(_MINUTE)},{_features_sql("bars")},
earlier AS (
  SELECT c.* FROM cand c JOIN feed_files f USING (file_id)
  WHERE f.landed_at < TIMESTAMPTZ '2024-03-28 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY c.symbol, c.ts ORDER BY c.path DESC, c.line_no DESC, c.file_id DESC) = 1
),
touched AS (
  SELECT DISTINCT c.symbol, date_trunc('minute', c.ts) AS ts
  FROM candles c LEFT JOIN earlier e ON c.symbol = e.symbol AND c.ts = e.ts
  WHERE e.symbol IS NULL OR (c.unix, c.open, c.high, c.low, c.close, c.base_volume, c.quote_volume)
    IS DISTINCT FROM (e.unix, e.open, e.high, e.low, e.close, e.base_volume, e.quote_volume_filled)
),
reached AS (
  SELECT b.symbol, b.ts, count(t.ts) OVER (PARTITION BY b.symbol ORDER BY b.ts ROWS BETWEEN 201 PRECEDING AND CURRENT ROW) AS n
  FROM bars b LEFT JOIN touched t ON b.symbol = t.symbol AND b.ts = t.ts
)
{_feature_select()} SEMI JOIN (SELECT symbol, ts FROM reached WHERE n > 0) r USING (symbol, ts)
"""


def _audited(c: str) -> str:
    scale = "1" if "_norm_" in c else "CASE WHEN isfinite(close) THEN abs(close) ELSE 0 END"
    stored, expected = (f"CASE WHEN isfinite({x}) THEN {x} END" for x in (f"s_{c}", c))
    return f"{{'feature': '{c}', 'stored': {stored}, 'expected': {expected}, 'scale': {scale}}}"


_AUDITED = ["moving_average", "slope", "vwap_slope", *period_columns(DEFAULT_PERIODS)]

AUDIT_FEATURES_SQL = f"""WITH audit_bars AS (
  SELECT symbol, ts, close, vwap, quote_volume, {", ".join(f"{c} AS s_{c}" for c in _AUDITED)} FROM feature_store
),{_features_sql("audit_bars", fallback="vwap")},
pairs AS (SELECT symbol, ts, unnest([{", ".join(map(_audited, _AUDITED))}], recursive := true) FROM feats),
judged AS (
  SELECT *, stored IS NULL AND expected IS NOT NULL AS is_missing,
    stored IS NOT NULL AND (expected IS NULL OR abs(stored - expected) > 1e-6 * abs(expected) + 1e-9 * scale) AS is_stale
  FROM pairs
)
SELECT symbol, feature, count(*) AS bars, count_if(is_missing) AS missing, count_if(is_stale) AS stale,
  min(ts) FILTER (is_missing OR is_stale) AS first_bad, max(ts) FILTER (is_missing OR is_stale) AS last_bad,
  max(abs(stored - expected)) AS largest_error
FROM judged GROUP BY symbol, feature
"""

FEED_QUALITY_REPORT_SQL = f"""WITH {CANDLES_CTE},
outcomes AS (
  SELECT l.file_id, c.ts AS kept_ts,
    CASE WHEN h.missing <> '' THEN 'rejected' WHEN t.ts IS NULL THEN 'bad_epoch'
         WHEN t.open IS NULL OR t.high IS NULL OR t.low IS NULL OR t.close IS NULL THEN 'bad_price'
         WHEN c.file_id IS NULL THEN 'superseded' ELSE 'kept' END AS outcome
  FROM feed_lines l JOIN hc_checked h USING (file_id)
  LEFT JOIN typed t ON t.file_id = l.file_id AND t.line_no = l.line_no
  LEFT JOIN candles c ON c.file_id = l.file_id AND c.line_no = l.line_no
)
SELECT f.file_id, f.path, count(o.file_id) AS lines,
  {", ".join(f"count_if(o.outcome = '{x}') AS {x}" for x in ("rejected", "bad_epoch", "bad_price", "superseded", "kept"))},
  min(kept_ts) AS first_ts, max(kept_ts) AS last_ts
FROM feed_files f LEFT JOIN outcomes o USING (file_id) GROUP BY f.file_id, f.path
"""

RECONCILE_SOURCES_SQL = f"""WITH {CANDLES_CTE},{_bars_cte(_MINUTE)},{ARCHIVE_CTE},
closes AS (
  SELECT symbol, ts, close, 'feed' AS source FROM bars
  UNION ALL SELECT symbol, make_timestamp(unix * 1000000), close, 'archive' FROM archive
    WHERE unix BETWEEN 1420070400 AND 2051222400
  UNION ALL SELECT symbol, ts::TIMESTAMP, close, 'store' FROM feature_store
),
by_minute AS (
  SELECT symbol, date_trunc('minute', ts) AS minute, arg_max(close, ts) FILTER (source = 'feed') AS feed,
    arg_max(close, ts) FILTER (source = 'archive') AS archived, arg_max(close, ts) FILTER (source = 'store') AS stored
  FROM closes WHERE isfinite(close) AND close > 0 GROUP BY ALL
)
SELECT symbol, CAST(minute AS DATE) AS day, count(*) AS minutes, count(feed) AS feed_minutes,
  count(archived) AS archive_minutes, count(stored) AS store_minutes, count(feed + archived + stored) AS shared_minutes,
  max(greatest(feed, archived, stored) / least(feed, archived, stored) - 1)
    FILTER ((feed IS NULL)::INT + (archived IS NULL)::INT + (stored IS NULL)::INT < 2) AS largest_gap
FROM by_minute GROUP BY ALL
"""

CLOSED_HOUR_FEATURES_SQL = f"""WITH minute_rows AS ({BUILD_FEATURES_SQL}), hour_rows AS ({BUILD_FEATURES_HOURLY_SQL})
SELECT m.symbol, m.ts, m.close, m.ma_50, m.vwap_50, h.ts AS hour_ts, h.close AS hour_close, h.ma_50 AS hour_ma_50,
  h.ma_slope_50 AS hour_ma_slope_50, h.vwap_50 AS hour_vwap_50, h.vwap_slope_50 AS hour_vwap_slope_50
FROM minute_rows m ASOF LEFT JOIN hour_rows h ON m.symbol = h.symbol AND m.ts - INTERVAL 59 minute >= h.ts
"""

PLAN_ARCHIVE_REPAIRS_SQL = f"""WITH RECURSIVE {ARCHIVE_CTE},
stored AS (SELECT * FROM archive WHERE unix BETWEEN 1420070400 AND 1711843200),
minutes AS (
  SELECT symbol, unnest(range(min(unix) // 60, 1711843200 // 60 + 1)) * 60 AS unix FROM stored GROUP BY symbol
),
bad AS (
  SELECT m.symbol, m.unix, s.unix IS NULL AS missing
  FROM minutes m LEFT JOIN stored s USING (symbol, unix) WHERE s.unix IS NULL OR NOT {_HEALTHY}
),
starts AS (
  SELECT symbol, 1 AS range_no, min(unix) AS begins FROM bad GROUP BY symbol
  UNION ALL
  SELECT s.symbol, s.range_no + 1, min(b.unix) FROM starts s JOIN bad b ON b.symbol = s.symbol AND b.unix > s.begins + 18000
  GROUP BY s.symbol, s.range_no
)
SELECT s.symbol, s.range_no, make_timestamp(s.begins * 1000000) AS range_start, make_timestamp(max(b.unix) * 1000000) AS range_end,
  count_if(b.missing) AS missing, count_if(NOT b.missing) AS defective
FROM starts s JOIN bad b ON b.symbol = s.symbol AND b.unix BETWEEN s.begins AND s.begins + 18000
GROUP BY s.symbol, s.range_no, s.begins
"""

_NORMS = [c for c in period_columns(DEFAULT_PERIODS) if "_norm_" in c]

FEATURE_SIGNAL_REPORT_SQL = f"""WITH stored AS (SELECT *, ts::TIMESTAMP AS at FROM feature_store),
joined AS (
  SELECT CAST(a.at AS DATE) AS day, CASE WHEN a.close > 0 AND b.close > 0 AND isfinite(a.close) AND isfinite(b.close)
    THEN b.close / a.close END AS outcome, {", ".join(f"a.{c}" for c in _NORMS)}
  FROM stored a LEFT JOIN stored b ON a.symbol = b.symbol AND b.at = a.at + INTERVAL 1 hour
),
long AS ({" UNION ALL ".join(f"SELECT day, '{c}' AS feature, outcome, {c} AS value FROM joined" for c in _NORMS)}),
ranked AS (
  SELECT day, feature, rank() OVER (PARTITION BY day, feature ORDER BY value)
      + count(*) OVER (PARTITION BY day, feature, value) / 2.0 AS x,
    rank() OVER (PARTITION BY day, feature ORDER BY outcome) + count(*) OVER (PARTITION BY day, feature, outcome) / 2.0 AS y
  FROM long WHERE outcome IS NOT NULL AND isfinite(value)
),
found AS (
  SELECT day, feature, count(*) AS pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
  FROM ranked GROUP BY ALL
)
SELECT l.day, l.feature, coalesce(pairs, 0) AS pairs, rank_correlation
FROM (SELECT DISTINCT day, feature FROM long) l LEFT JOIN found USING (day, feature)
"""


def all_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "header_check": HEADER_CHECK_SQL,
        "csv_multi_scan": CSV_MULTI_SCAN_SQL,
        "normalize_epoch": NORMALIZE_EPOCH_SQL,
        "impute_quote_volume": IMPUTE_QUOTE_VOLUME_SQL,
        "dedupe_keep_last": DEDUPE_KEEP_LAST_SQL,
        "clean_candles": CLEAN_CANDLES_SQL,
        "resample_bars": RESAMPLE_BARS_SQL,
        "resample_bars_hourly": RESAMPLE_BARS_HOURLY_SQL,
        "resample_bars_odd_frequency": RESAMPLE_BARS_ODD_FREQUENCY_SQL,
        "resample_weekly_bars": RESAMPLE_WEEKLY_BARS_SQL,
        "moving_average": MOVING_AVERAGE_SQL,
        "close_slope": CLOSE_SLOPE_SQL,
        "bar_vwap_slope": BAR_VWAP_SLOPE_SQL,
        "ma_family": MA_FAMILY_SQL,
        "rolling_vwap_family": ROLLING_VWAP_FAMILY_SQL,
        "rolling_vwap_bar_fallback": ROLLING_VWAP_BAR_FALLBACK_SQL,
        "ma_overlay": MA_OVERLAY_SQL,
        "feature_high_water": FEATURE_HIGH_WATER_SQL,
        "refresh_lower_bound": REFRESH_LOWER_BOUND_SQL,
        "store_range_scan": STORE_RANGE_SCAN_SQL,
        "refresh_features": REFRESH_FEATURES_SQL,
        "refresh_features_since": REFRESH_FEATURES_SINCE_SQL,
        "refresh_features_reference": REFRESH_FEATURES_REFERENCE_SQL,
        "latest_bar_updates": LATEST_BAR_UPDATES_SQL,
        "apply_bar_updates": APPLY_BAR_UPDATES_SQL,
        "decode_payloads": DECODE_PAYLOADS_SQL,
        "finite_candles": FINITE_CANDLES_SQL,
        "closed_bar_horizon": CLOSED_BAR_HORIZON_SQL,
        "repair_merge": REPAIR_MERGE_SQL,
        "update_candles": UPDATE_CANDLES_SQL,
        "latest_candle": LATEST_CANDLE_SQL,
        "backfill_ranges": BACKFILL_RANGES_SQL,
        "resample_any_rule": RESAMPLE_ANY_RULE_SQL,
        "audit_features": AUDIT_FEATURES_SQL,
        "feature_signal_report": FEATURE_SIGNAL_REPORT_SQL,
        # A drained stream holds exactly the batch result.
        "stream_clean_candles": CLEAN_CANDLES_SQL,
        "stream_bars": RESAMPLE_BARS_SQL,
    }
