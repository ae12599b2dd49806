"""Compare a Spark DataFrame with the result of a DuckDB statement.

Both results are turned into sorted lists of canonical rows: structs become
tuples of their fields, floating values are rounded, NaN and NULL are kept
apart.  Rows are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = [
    "feed_records", "lake_incidents", "incident_current", "incident_history", "arrest_history",
    "envelopes", "events", "orders",
]


def canon(v, digits: int = 6):
    if v is None:
        return ("<null>",)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("<nan>",)
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> list:
    return sorted((tuple(canon(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_connect(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list, list]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted((tuple(canon(x, digits) for x in r) for r in cur.fetchall()), key=repr)
    return names, rows


def diff(a: list, b: list, limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nsql-only {sum((cb - ca).values())}: {only_b}"
