"""Comparison of a Spark result with an independent DuckDB result over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["fare_legs", "fare_trips", "fare_forecasts", "leg_files", "result_pages", "search_links", "filter_configs"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def same_rows(spark_rows, duck_rows, cols, rel_tol=1e-9, abs_tol=1e-6):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)


def check(spark_df, data_dir, sql):
    cols = spark_df.columns
    dcols, drows = duck(data_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    same_rows([tuple(r) for r in spark_df.collect()], drows, cols)
