"""Comparison of Spark results with DuckDB reference SQL."""

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def normalise(rows, places=9, ordered=False):
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return out if ordered else sorted(out, key=repr)


def assert_same(spark_df, folder, sql, places=9, ordered=False):
    cols, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalise(spark_df.collect(), places, ordered)
    want = normalise(expected, places, ordered)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"{sum(g != w for g, w in zip(got, want))} rows differ: {diff}")
