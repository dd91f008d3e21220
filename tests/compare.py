"""Comparison of a Spark result with a reference result, within float tolerance."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "feed_files",
    "feed_lines",
    "archive_lines",
    "payloads",
    "feature_store",
    "bar_updates",
    "feature_updates",
    "instruments",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def spark_result(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()


def assert_same(
    got: pd.DataFrame,
    want: pd.DataFrame,
    key: list[str],
    rel: float = 1e-6,
    abs_tol: float = 1e-7,
) -> None:
    """Same columns, same rows by key, floats equal within tolerance, NULL equal to NULL."""
    assert list(got.columns) == list(want.columns), f"columns differ:\n{list(got.columns)}\n{list(want.columns)}"
    g = _normalise(got).sort_values(key).reset_index(drop=True)
    w = _normalise(want).sort_values(key).reset_index(drop=True)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rel, atol=abs_tol)
            bad = ~(both_nan | close)
            if bad.any():
                i = int(np.argmax(bad))
                raise AssertionError(
                    f"column {c}: {int(bad.sum())} values differ; first at key "
                    f"{g.loc[i, key].to_dict()}: {av[i]!r} != {bv[i]!r}"
                )
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c}: NULL pattern differs at {np.argmax(an != bn)}"
            av = a[~an].astype(str).to_numpy()
            bv = b[~bn].astype(str).to_numpy()
            if pd.api.types.is_bool_dtype(a) or pd.api.types.is_bool_dtype(b):
                av = a[~an].astype(bool).to_numpy()
                bv = b[~bn].astype(bool).to_numpy()
            elif pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
                av = a[~an].astype("int64").to_numpy()
                bv = b[~bn].astype("int64").to_numpy()
            diff = av != bv
            if diff.any():
                i = int(np.argmax(diff))
                raise AssertionError(f"column {c}: {int(diff.sum())} values differ; first {av[i]!r} != {bv[i]!r}")


def is_close(a: float | None, b: float | None, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def collect_sorted(spark: SparkSession, df: DataFrame, key: list[str]) -> list:
    return [r.asDict() for r in df.orderBy(*key).collect()]
