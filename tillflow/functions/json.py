"""JSON helpers built from Spark's native JSON and variant expressions.

Landed bodies are parsed with ``from_json`` into string-typed fields, which
keeps object key order and the exact text of numbers and strings. Nested
values come back as their compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD = "map<string,string>"
TEXT_ARRAY = "array<string>"


def string_struct(names) -> str:
    """DDL of a struct with one string field per name, for schema-driven parsing of records.

    Parsing into named string fields keeps numbers' and strings' text as in
    ``map<string,string>``, but Jackson skips undeclared keys and fields are
    read by position instead of by a linear search over map keys.
    """
    return "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">"


_END = "end of the one value"


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value, with nothing after it.

    ``try_parse_json`` is strict about quoting but ignores trailing text. With
    the text as the first element of an array and a marker as the second, the
    marker is found in second place only if the text is one value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    return F.coalesce(F.try_parse_json(text).isNotNull() & (F.get_json_object(wrapped, "$[1]") == _END), F.lit(False))


def json_kind(text: Column) -> Column:
    """'object', 'array' or 'scalar' for compact JSON text; null for null."""
    first = F.substring(F.ltrim(text), 1, 1)
    return (F.when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(text.isNotNull(), F.lit("scalar")))


def entries(text: Column) -> Column:
    """Members of a JSON object or elements of an array as array<struct<key,value>>.

    Keys are member names, or element positions as text from '0'. Values are
    compact JSON text, so a string keeps its quotes and is no collection even
    if it reads like one. Null, scalars and bad text give null.
    """
    kind, parsed = json_kind(text), F.try_parse_json(text)
    members = F.try_variant_get(parsed, "$", "map<string,variant>")
    elements = F.try_variant_get(parsed, "$", "array<variant>")

    def as_json(value: Column, node: Column) -> Column:
        return F.when(F.schema_of_variant(node) == "STRING", F.to_json(node)).otherwise(value)

    as_object = F.transform(
        F.map_entries(F.from_json(text, RECORD)),
        lambda e: F.struct(e["key"].alias("key"), as_json(e["value"], F.try_element_at(members, e["key"])).alias("value")))
    as_array = F.transform(
        F.from_json(text, TEXT_ARRAY),
        lambda x, i: F.struct(i.cast("string").alias("key"), as_json(x, F.get(elements, i)).alias("value")))
    return F.when(kind == "object", as_object).when(kind == "array", as_array)


# From where the last match ended: anything but numbers, strings as a whole; then a number.
_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def numbers_as_text(text: Column) -> Column:
    """JSON text with its numbers in quotes, so that parsing keeps them as written ('12500000.50', not 1.25000005E7)."""
    return F.regexp_replace(text, _NUMBER, r'$1"$2"')


def scalar_text(doc: Column, path: str) -> Column:
    """Text of a scalar at ``path`` of a variant; null for missing, null, object, array."""
    node = F.try_variant_get(doc, path, "variant")
    shape = F.schema_of_variant(node)
    nested = shape.startswith("OBJECT") | shape.startswith("ARRAY")
    return F.when(node.isNotNull() & ~nested, F.try_variant_get(doc, path, "string"))
