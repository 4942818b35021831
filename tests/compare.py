"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LAKE_TABLES = ["status_history", "status_snapshots", "evse_master", "station_features", "power_plants",
               "postal_lines", "vehicle_fleet", "measuring_sites", "traffic_results",
               "catalogue_responses"]


def duckdb_rows(lake_dir: str, sql: str):
    con = duckdb.connect()
    for t in LAKE_TABLES:
        # row positions are exposed as _pos for statements that number stored rows
        con.execute(f"CREATE VIEW {t} AS SELECT * EXCLUDE (file_row_number), file_row_number AS _pos "
                    f"FROM read_parquet('{lake_dir}/{t}.parquet', file_row_number = true)")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def compare(spark_rows, duck_rows) -> list[str]:
    """Differences between two bags of rows (empty when equal)."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    s = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    for a, b in zip(s, d):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) > 5:
                break
    return problems
