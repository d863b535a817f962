"""Row-set comparison of a Spark result with a DuckDB statement of the expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "weather_obs",
    "locations",
    "location_loads",
    "product_sales",
    "students",
    "courses",
    "enrollments",
    "enrollment_requests",
    "data_files",
    "user_quotas",
    "db_sessions",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False, rounded_tol: float = 0.011) -> None:
    """Spark rows equal the DuckDB rows (as multisets unless ``ordered``).

    Doubles compare within a tight relative tolerance; values already rounded to two decimals
    may differ by one unit in the last place when two engines sum in different orders.
    """
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    bad = []
    for a, b in zip(s_rows, d_rows):
        ok = all(
            _close(x, y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= rounded_tol and _is_2dp(x))
            for x, y in zip(a, b)
        )
        if not ok:
            bad.append((a, b))
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def _is_2dp(x: float) -> bool:
    return abs(round(x, 2) - x) < 1e-9
