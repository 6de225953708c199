"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("traffic_raw", "traffic_feed", "traffic_manifest", "airports")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("2num", float(v))
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return ("3ts", v.tz_convert("UTC").value if v.tzinfo else v.value)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ("3ts", ts.tz_convert("UTC").value if ts.tzinfo else ts.value)
    if isinstance(v, bool):
        return ("4bool", v)
    return ("5str", str(v))


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    out.sort(key=lambda r: tuple((x[0], round(x[1], 6) if x[0] == "2num" else x[1:]) for x in r))
    return out


def _same(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9) or (math.isinf(a[1]) and a[1] == b[1])
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """Both frames hold the same multiset of rows over ``cols``."""
    cols = cols or list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    ra, rb = _rows(actual, cols), _rows(expected, cols)
    bad = [(x, y) for x, y in zip(ra, rb) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def spark_pandas(df) -> pd.DataFrame:
    """Collect a small result, keeping NaN apart from NULL."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def compare_with_sql(df, sql: str, folder: str, cols: list[str] | None = None, rel: float = 1e-9) -> None:
    expected = run_sql(sql, folder)
    actual = spark_pandas(df)
    assert_same_rows(actual, expected, cols, rel)
