"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str, rel: float = 1e-6):
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=_sort_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{ra} vs {rb}"
            else:
                assert x == y, f"{ra} vs {rb}"
