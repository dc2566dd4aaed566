"""Comparison of report results with the SQL that states them, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "click_log",
    "support_log",
    "topic_messages",
    "prior_profiles",
    "segment_defs",
    "segment_rules",
    "memberships",
)

SQL_DIR = Path(__file__).resolve().parent.parent / "shopfold" / "plans" / "sql"


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(name: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    """A hashable, order-insensitive-for-maps form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (dt.date, str)):
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v.get("key"), list):
            pairs = ((norm(k, places), norm(x, places)) for k, x in zip(v["key"], v["value"]))
            return ("map",) + tuple(sorted(pairs, key=repr))
        return ("map",) + tuple(sorted(((norm(k, places), norm(x, places)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, columns: list[str]):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(cols: list[str], rows: list[tuple], columns: list[str]):
    idx = [cols.index(c) for c in columns]
    out = []
    for r in rows:
        out.append(tuple(_duck_value(r[i]) for i in idx))
    return out


def _duck_value(v):
    # DuckDB returns structs as dicts keyed by field name; Spark rows compare by position.
    if isinstance(v, dict) and not (set(v) == {"key", "value"} and isinstance(v.get("key"), list)):
        if all(isinstance(k, str) for k in v) and _looks_struct(v):
            return tuple(_duck_value(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_duck_value(x) for x in v)
    return norm(v)


_STRUCT_KEYS = {
    ("product_id", "quantity", "price"),
    ("order_id", "order_timestamp", "total_amount", "items"),
}


def _looks_struct(v: dict) -> bool:
    return tuple(v) in _STRUCT_KEYS


def diff(spark_side: list[tuple], duck_side: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_side), Counter(duck_side)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
