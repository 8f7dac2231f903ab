"""Erasing guests' personal data from old orders, in landed responses and in the warehouse.

Landed bodies are kept as they came, so only the values to erase change; the
standard JSON reader says where each value starts and ends.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import run_folder
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources.landed import read_table

PERSONAL = ("customer_id", "customer_name", "customer_email")
#: Landed tables that hold orders, with their ids.
LANDED = {"order_pages": "page_id", "order_docs": "doc_id", "api_replies": "reply_id"}
_BLANK = re.compile(r"[ \t\n\r]*")


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_READER = json.JSONDecoder(parse_int=float, parse_constant=_no_number)


def parts(text: str, at: int) -> Iterator[tuple[str | None, object, int, int]]:
    """Key (null in arrays), value, start and end of each part of the valid object or array that starts at ``at``."""
    skip = lambda place: _BLANK.match(text, place).end()
    keyed, key = text[at] == "{", None
    at = skip(at + 1)
    while text[at] not in "]}":
        if keyed:
            key, at = _READER.raw_decode(text, at)
            at = skip(skip(at) + 1)
        value, end = _READER.raw_decode(text, at)
        yield key, value, at, end
        at = skip(end)
        if text[at] == ",":
            at = skip(at + 1)


def _is_old(order_date: object, before: dt.date) -> bool:
    try:
        return dt.datetime.fromisoformat(order_date.strip()).date() < before
    except (AttributeError, ValueError):
        return True


def erased(body: str | None, before: dt.date) -> str | None:
    """The body with null for the personal data of orders from days before ``before`` or without a readable day.

    Everything else stays as it is written. A body that isn't JSON becomes empty, a null one stays null.
    """
    if body is None:
        return None
    try:
        whole = _READER.decode(body)
    except (ValueError, RecursionError):
        return ""
    if not isinstance(whole, dict):
        return body
    kept, done = [], 0
    for name, data, at, _ in parts(body, _BLANK.match(body).end()):
        if name != "data" or not isinstance(data, dict | list):
            continue
        for start in [at] if isinstance(data, dict) else [place for _, record, place, _ in parts(body, at) if isinstance(record, dict)]:
            fields = [*parts(body, start)]
            if _is_old({key: value for key, value, _, _ in fields}.get("order_date"), before):
                for key, value, first, end in fields:
                    if key in PERSONAL and value is not None:
                        kept += body[done:first], "null"
                        done = end
    return "".join(kept) + body[done:]


def guest_data_erasure(spark: SparkSession, root: str, before: dt.date = dt.date(2024, 9, 16), warehouse: Warehouse | None = None) -> DataFrame:
    """Erase guests' ids, names and addresses from orders older than ``before``, and return the landed bodies that changed.

    All landed and stored order tables are written anew with all their rows.
    Orders without a readable day count as old. Running it again on its own
    result changes nothing.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "guest_data_erasure"))
    erase = F.udf(lambda body: erased(body, before), "string", useArrow=True)
    changes = []
    for name, key in LANDED.items():
        rows = read_table(spark, root, name)
        holds_orders = F.col("path").startswith("/en/order/") if "path" in rows.columns else F.lit(True)
        wh.overwrite(name, rows.withColumn("body", F.when(holds_orders, erase("body")).otherwise(F.col("body"))))
        changes.append(rows.where(holds_orders).select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), "body", erase("body").alias("_new"))
                       .where("body != _new").select("table_name", "row_id", F.col("_new").alias("body")).dropDuplicates(["row_id"]))
    for name in ("stored_orders", "stored_order_details"):
        rows = read_table(spark, root, name)
        recent = F.to_date("order_date") >= F.lit(before)
        wh.overwrite(name, rows.withColumns({column: F.when(recent, F.col(column)) for column in PERSONAL if column in rows.columns}))
    return changes[0].union(changes[1]).union(changes[2])
