"""Running reference SQL in DuckDB and comparing its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("postings", "posting_feed", "graduation_lines", "employment_lines", "skill_terms", "occupation_programs",
          "graduation_history", "employment_history")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    """A comparable form of a value from either engine."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) > 2**53 else v
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (3, str(v))
    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def differences(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    a = sorted((normalize(tuple(r)) for r in spark_rows), key=_sort_key)
    b = sorted((normalize(tuple(r)) for r in ref_rows), key=_sort_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} vs SQL {len(b)}")
    for x, y in zip(a, b):
        if not close(x, y):
            out.append(f"spark {x!r}\n   sql {y!r}")
            if len(out) >= limit:
                break
    return out
