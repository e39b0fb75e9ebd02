"""Shared helpers: run DuckDB reference SQL over table files and normalize rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("drop_files", "crime_lines", "restated_files", "restated_lines", "text_records", "person_records")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1000)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_multiset(got, want):
    return Counter(got) == Counter(want)


def plan_text(df, mode="extended"):
    """The text ``DataFrame.explain`` prints for ``df``."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
