"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LINE_TABLES = ("flight_lines", "corpus_lines", "card_lines", "score_lines")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in LINE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        gc, ec = Counter(got), Counter(exp)
        missing = list((ec - gc).items())[:5]
        extra = list((gc - ec).items())[:5]
        assert gc == ec, f"missing {missing} extra {extra} (got {len(got)} rows, expected {len(exp)})"
