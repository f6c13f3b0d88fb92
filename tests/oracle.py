"""Comparing a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("taxi_trips", "neighborhoods", "route_responses", "places", "ride_requests")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def compare(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> list[str]:
    """Order-insensitive comparison; returns a list of differences (empty if equal)."""
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in ref_rows], key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            problems.append(f"width {len(ra)} != {len(rb)}")
            break
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{ra} != {rb}")
                    break
            elif x != y:
                problems.append(f"{ra} != {rb}")
                break
        if len(problems) > 5:
            break
    return problems
