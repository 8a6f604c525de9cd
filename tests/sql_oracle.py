"""Run a query's reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("deliveries", "fixtures", "stadiums", "venue_aliases", "weather_responses", "stadium_workbooks")
PACKAGE = Path(__file__).resolve().parents[1] / "crease"


def reference_sql(name: str) -> str:
    """The reference SQL kept beside the job's code."""
    (found,) = PACKAGE.glob(f"*/{name}.sql")
    return found.read_text()


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def compare(spark_rows, sql_rows) -> tuple[Counter, Counter]:
    a = Counter(tuple(norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(norm(x) for x in r) for r in sql_rows)
    return a - b, b - a
