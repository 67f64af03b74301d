"""Test helpers: DuckDB over the same Parquet tables, multiset comparison, small frames."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from pulsecube.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA

TABLES = ("feed_actions", "message_actions", "message_answers", "activity_cube_history", "user_profiles")


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def assert_same_rows(actual, expected):
    """Multiset equality of row tuples, doubles to 1e-9."""
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert a == b, f"{len(actual)} vs {len(expected)} rows; extra {extra}; missing {missing}"


def assert_matches_sql(df, folder: str, sql: str):
    cols, rows = sql_rows(folder, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], rows)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed_frame(spark, rows):
    """Feed rows as (user_id, post_id, action, time, gender, age, os, country, source)."""
    return spark.createDataFrame(rows, FEED_ACTIONS_SCHEMA)


def message_frame(spark, rows):
    """Message rows as (user_id, reciever_id, time, gender, age, os, country, source)."""
    return spark.createDataFrame(rows, MESSAGE_ACTIONS_SCHEMA)


def expand_counts(text: str, kinds) -> list[tuple]:
    """Rows from CSV lines whose first field repeats the row n times."""
    out = []
    for line in text.strip().splitlines():
        parts = line.split(",")
        values = tuple(None if p == "" else k(p) for k, p in zip(kinds, parts[1:]))
        out.extend([values] * int(parts[0]))
    return out
