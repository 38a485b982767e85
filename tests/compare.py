"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ["track_lines", "raster_files", "object_listing", "object_downloads", "status_codes", "band_catalog"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sql: str, folder: str, rel_tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duckdb_rows(sql, folder)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g = _rows(got.astype(object).where(got.notna(), None).to_dict("records"), cols)
    w = _rows(want.astype(object).where(want.notna(), None).to_dict("records"), cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (c, a, b)
            else:
                assert x == y, (c, a, b)
    return len(g)
