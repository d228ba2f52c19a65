"""Comparison of Spark results with DuckDB results, ignoring row order."""

import datetime as dt
import os

import duckdb

TABLES = (
    "injury_rows", "profile_rows", "roster_entries", "prediction_log", "ledger_verdicts", "stored_pages",
    "player_submissions",
)


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def assert_same_as_sql(df, sql, tables_dir):
    res = duck(tables_dir).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = sorted((norm(tuple(r)) for r in res.fetchall()), key=repr)
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
