"""Multiset comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["corpus_files", "corpus_lines", "count_lines", "ngram_model", "keystrokes",
               "submissions", "documents"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(df, folder: str, sql: str, limit: int = 5) -> str:
    """'' when equal as multisets, else a short description of the difference."""
    cols, rows = duck_rows(folder, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return f"columns missing from the job result: {missing}"
    got = Counter(spark_rows(df, cols))
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    lack = list((want - got).items())[:limit]
    return (f"rows: job {sum(got.values())}, oracle {sum(want.values())}\n"
            f"only in job: {extra}\nonly in oracle: {lack}")
