"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

TABLES = ("outlets", "order_pages", "order_docs", "catalog_pages", "catalog_docs", "stored_orders",
          "stored_order_details")


def duckdb_rows(sql: str, root: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, root: str, limit: int = 5) -> dict:
    """Columns and rows that differ between a Spark DataFrame and the DuckDB statement."""
    cols, expected = duckdb_rows(sql, root)
    got_rows = [tuple(r) for r in spark_df.collect()]
    a, b = multiset(got_rows), multiset(expected)
    return {
        "columns": (list(spark_df.columns), list(cols)),
        "spark_rows": len(got_rows), "sql_rows": len(expected),
        "only_spark": list((a - b).elements())[:limit], "only_sql": list((b - a).elements())[:limit],
    }
