"""Compare a Spark job with a DuckDB statement of its result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("store_item_days", "pos_lines", "store_category_days", "object_weeks", "object_forecasts")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, base_dir: str, sql: str, ordered: bool = False):
    """Return a list of differences (empty when the results agree)."""
    cols, expected = duckdb_rows(base_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        problems.append(f"columns {got_cols} != {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_close(x, y) for x, y in zip(g, e)):
            problems.append(f"{g} != {e}")
            if len(problems) > 5:
                break
    return problems
