"""Unnesting embedded JSON collections into typed child rows.

Order documents embed their lines (``orderitems``) and bundle documents their
components (``items``, two levels deep, each level an array or an object).
Each unnest is a ``Generate`` over text parsed once per row; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import try_cast
from pyspark.sql import types as T

from tillflow.functions import cleaning
from tillflow.functions.json import entries, json_kind, string_struct
from tillflow.operators.conform import conform_columns, convert, to_timestamp
from tillflow.schemas import table


def unnest_json(df: DataFrame, text: str, keep: tuple = ()) -> DataFrame:
    """One row per array element or object member of JSON text: ``elem_key``, ``value``."""
    return (df.select(*keep, F.explode(entries(F.col(text))).alias("_e"))
            .select(*keep, F.col("_e.key").alias("elem_key"), F.col("_e.value").alias("value")))


def unnest_json_nested(df: DataFrame, text: str, keep: tuple = ()) -> DataFrame:
    """One row per leaf of a two-level collection: ``outer_key``, ``inner_key``, ``value``."""
    outer = unnest_json(df, text, keep).withColumnRenamed("elem_key", "outer_key")
    return (outer.select(*keep, "outer_key", F.explode(entries(F.col("value"))).alias("_e"))
            .select(*keep, "outer_key", F.col("_e.key").alias("inner_key"), F.col("_e.value").alias("value")))


ITEM_COLUMNS = table("close_order_detail_orderitem")


def _item_rules(fprice_grouped: bool, famount_strip_all: bool) -> dict:
    rules = {
        "modified_time": lambda v: to_timestamp(cleaning.fix_zero_datetime(v)),
        "created_time": to_timestamp,
        "qty": lambda v: convert(v, T.IntegerType()),
    }
    if fprice_grouped:
        rules["fprice"] = cleaning.display_amount
    if famount_strip_all:
        rules["famount"] = lambda v: try_cast(F.replace(v, F.lit("."), F.lit("")), "decimal(18,2)")
    else:
        rules["famount"] = cleaning.display_amount
    return rules


def item_columns(fields: Column, mode: str = "safe") -> list[Column]:
    """The 51 declared order-line columns from an item's field map.

    safe: '' and JSON null give null on every column; both formatted amounts
    drop their thousands dots. compat: ``famount`` drops every dot and
    ``fprice`` converts as written, like the legacy procedure.
    """
    if mode == "compat":
        return conform_columns(fields, ITEM_COLUMNS, _item_rules(False, True), empty_is_null=True)
    return conform_columns(fields, ITEM_COLUMNS, _item_rules(True, False), empty_is_null=True)


def explode_items(df: DataFrame, items_text: str, keep: tuple) -> DataFrame:
    """One row per element of an item array held as JSON text, with ``ordinal`` and ``fields``.

    ``fields`` is a struct of the declared order-line names, all strings
    (nested values as their JSON text). The array is parsed once, straight
    into that struct, so no element is re-serialised and parsed again.
    """
    arr = F.from_json(F.col(items_text), f"array<{string_struct(ITEM_COLUMNS.names)}>")
    return df.select(*keep, F.posexplode(arr).alias("ordinal", "fields"))


def order_lines(details: DataFrame, items_text: str = "orderitems", keep: tuple = (), mode: str = "safe") -> DataFrame:
    """Typed order lines of order details whose ``items_text`` holds the item array."""
    exploded = explode_items(details, items_text, keep)
    return exploded.select(*keep, "ordinal", *item_columns(F.col("fields"), mode))


def nested_null(value: Column) -> Column:
    """JSON_VALUE semantics: a value holding an object or array (as JSON text) gives null."""
    return F.when(json_kind(value) == "scalar", value)


COMBO_COLUMNS = table("products_combo_detail_items")


def combo_columns(fields: Column, mode: str = "safe") -> list[Column]:
    """The 15 declared bundle-component columns from a component's field map.

    '' and null give null; in compat mode '' gives 0 for integer columns.
    """
    out = []
    for f in COMBO_COLUMNS.struct.fields:
        raw = fields.getItem(f.name)
        if mode == "compat" and isinstance(f.dataType, T.IntegerType):
            value = F.when(raw == "", F.lit(0)).otherwise(convert(raw, f.dataType))
        else:
            value = convert(F.when(raw != "", raw), f.dataType)
        out.append(value.cast(f.dataType).alias(f.name))
    return out


def combo_components(bundle_docs: DataFrame, items_text: str = "items", keep: tuple = (), mode: str = "safe") -> DataFrame:
    """Typed bundle components: one row per leaf of each bundle's two-level ``items``."""
    leaves = unnest_json_nested(bundle_docs, items_text, keep)
    leaves = leaves.where(json_kind(F.col("value")) == "object").withColumn(
        "fields", F.from_json("value", string_struct(COMBO_COLUMNS.names)))
    return leaves.select(*keep, *combo_columns(F.col("fields"), mode))
