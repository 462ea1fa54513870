"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["raw_listings", "feed_listings", "price_requests", "model_registry"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return v.tolist()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """Assert the Spark DataFrame and the DuckDB query return the same rows."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        assert _close(a, b, rel), (a, b)
