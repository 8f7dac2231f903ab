"""Typing of string records into declared schemas.

Source records arrive as ``map<string,string>`` (JSON strings as themselves,
numbers and booleans as their JSON text, nested values as JSON text). One
``select`` turns them into typed columns; every conversion is a ``try_``
expression so a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import try_cast
from pyspark.sql import types as T

from tillflow.functions import cleaning
from tillflow.functions.json import string_struct
from tillflow.schemas import TableSchema, table

_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_INTEGRAL = r"^-?\d+(\.0+)?$"


def to_timestamp(value: Column) -> Column:
    """Local 'yyyy-MM-dd HH:mm:ss' text to a zoneless timestamp; the zero datetime gives null."""
    return try_cast(F.when(value.rlike(_TS), value), "timestamp_ntz")


def to_timestamp_dmy(value: Column) -> Column:
    """Display datetime 'dd-MM-yyyy HH:mm' to a zoneless timestamp."""
    iso = F.regexp_replace(value, r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:00")
    return to_timestamp(iso)


def to_date(value: Column) -> Column:
    return try_cast(F.when(value.rlike(_DATE), value), "date")


def to_integer(value: Column, dtype: str = "int") -> Column:
    """Integer text, also written with an all-zero fraction ('2.00')."""
    whole = F.regexp_extract(value, r"^(-?\d+)", 1)
    return try_cast(F.when(F.trim(value).rlike(_INTEGRAL), F.when(whole != "", whole)), dtype)


def to_flag(value: Column) -> Column:
    return (F.when(value.isin(*cleaning.TRUE_FLAGS), F.lit(True))
            .when(value.isin(*cleaning.FALSE_FLAGS), F.lit(False)))


def convert(value: Column, dtype: T.DataType) -> Column:
    """Plain conversion of text to ``dtype``: exact decimals, ISO dates and datetimes."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.IntegerType):
        return to_integer(value, "int")
    if isinstance(dtype, T.LongType):
        return to_integer(value, "bigint")
    if isinstance(dtype, T.DecimalType):
        return try_cast(F.trim(value), dtype.simpleString())
    if isinstance(dtype, T.TimestampNTZType):
        return to_timestamp(value)
    if isinstance(dtype, T.DateType):
        return to_date(value)
    if isinstance(dtype, T.BooleanType):
        return to_flag(value)
    raise TypeError(f"no conversion to {dtype}")


Rules = dict[str, Callable[[Column], Column]]


def conform_columns(fields: Column, schema: TableSchema, rules: Rules | None = None,
                    empty_is_null: bool = False) -> list[Column]:
    """Typed columns of ``schema`` from a string map, by name; absent keys give null."""
    rules = rules or {}
    out = []
    for f in schema.struct.fields:
        raw = fields.getItem(f.name)
        if empty_is_null:
            raw = F.when(raw != "", raw)
        rule = rules.get(f.name)
        value = rule(raw) if rule else convert(raw, f.dataType)
        out.append(value.cast(f.dataType).alias(f.name))
    return out


def conform(df: DataFrame, schema: TableSchema | str, fields: str = "fields", keep: tuple = (),
            rules: Rules | None = None, empty_is_null: bool = False, text: str | None = None) -> DataFrame:
    """Select ``keep`` columns plus the declared columns typed from the ``fields`` map.

    With ``text`` (a column of record JSON text), the record is parsed once into
    a struct of the declared names instead, which is cheaper than map lookups.
    """
    schema = table(schema) if isinstance(schema, str) else schema
    if text is not None:
        source = F.from_json(F.col(text), string_struct(schema.names))
        parsed = df.withColumn("_typed_src", source)
        return parsed.select(*keep, *conform_columns(F.col("_typed_src"), schema, rules, empty_is_null))
    return df.select(*keep, *conform_columns(F.col(fields), schema, rules, empty_is_null))


def money_rules(schema: TableSchema) -> Rules:
    """Display twins (decimal columns whose name starts with f) are parsed as formatted amounts."""
    rules = {}
    for f in schema.struct.fields:
        if isinstance(f.dataType, T.DecimalType) and f.name.startswith("f"):
            p, s = f.dataType.precision, f.dataType.scale
            rules[f.name] = lambda v, p=p, s=s: cleaning.display_amount(v, p, s)
    return rules


def header_rules() -> Rules:
    """Rules for close-order list records."""
    rules = money_rules(table("close_order"))
    rules["forder_date"] = to_timestamp_dmy
    rules["fpayment_due_date"] = to_timestamp_dmy
    rules["is_paid"] = cleaning.normalize_flag
    return rules


def detail_rules() -> Rules:
    """Rules for order detail documents."""
    rules = money_rules(table("close_order_detail"))
    rules["is_paid"] = cleaning.normalize_flag
    return rules
