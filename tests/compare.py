"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ["pings", "cities", "routes", "ping_responses", "staged_files", "city_list_pages", "route_pages",
               "osm_responses"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _raw(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def assert_same_rows(spark_rows, ref_rows, rel=1e-9):
    """Equal as multisets; floats within `rel` (or 1e-6 absolute). Rows are sorted on rounded values."""
    def order(rows):
        raw = [tuple(_raw(v) for v in r) for r in rows]
        return [r for _, r in sorted(((tuple(_norm(v) for v in r), r) for r in raw), key=lambda p: _key(p[0]))]
    a = order(spark_rows)
    b = order(ref_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
