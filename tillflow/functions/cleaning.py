"""Value cleaning rules for text fields of source records.

Each rule is a Column -> Column function. ``mode='compat'`` reproduces the
legacy loader's substring rules; ``mode='safe'`` (the default) only rewrites
values that are entirely of the shape a rule is about, so text that merely
contains a currency code or a dot is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions import try_cast

ZERO_DATETIME = "0000-00-00 00:00:00"
ZERO_DATE = "0000-00-00"
# Stand-in the legacy loader writes for a never-set datetime.
PLACEHOLDER_DATETIME = "1999-01-01 12:00:00"
# Whole values the legacy loader treats as missing: Python's None and two apostrophes.
NULL_TOKENS = ("None", "''")
TRUE_FLAGS = ("true", "True", "1")
FALSE_FLAGS = ("false", "False", "0")
FLAG_FIELDS = ("is_paid", "is_out_stock")

_CURRENCY = r"^IDR \d{1,3}(\.\d{3})*$"
_ZERO_FRACTION = r"^-?\d+\.0+$"
_GROUPED = r"^-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?$"


def strip_currency(value: Column, mode: str = "safe") -> Column:
    """'IDR 1.250.000' -> '1250000'."""
    if mode == "compat":
        stripped = F.replace(F.replace(value, F.lit("."), F.lit("")), F.lit("IDR "), F.lit(""))
        return F.when(value.contains("IDR"), stripped).otherwise(value)
    digits = F.regexp_replace(F.substr(value, F.lit(5)), r"\.", "")
    return F.when(value.rlike(_CURRENCY), digits).otherwise(value)


def literal_quotes(value: Column) -> Column:
    """Legacy rule for nested values: drop double quotes, apostrophes become quotes."""
    swapped = F.replace(F.replace(value, F.lit('"'), F.lit("")), F.lit("'"), F.lit('"'))
    return F.when(value.contains("{"), swapped).otherwise(value)


def trim_zero_fraction(value: Column, field_name: Column | None = None, mode: str = "safe") -> Column:
    """'15000.00' -> '15000'; display twins (keys starting with f) are left alone in safe mode."""
    if mode == "compat":
        return F.when(~value.contains("{"), F.replace(value, F.lit(".00"), F.lit(""))).otherwise(value)
    rule = value.rlike(_ZERO_FRACTION)
    if field_name is not None:
        rule = rule & ~field_name.startswith("f")
    return F.when(rule, F.regexp_extract(value, r"^(-?\d+)\.", 1)).otherwise(value)


def fix_zero_datetime(value: Column, mode: str = "safe") -> Column:
    """The source's zero datetime becomes null (safe) or the legacy placeholder (compat)."""
    if mode == "compat":
        return F.replace(value, F.lit(ZERO_DATETIME), F.lit(PLACEHOLDER_DATETIME))
    return F.when(~value.isin(ZERO_DATETIME, ZERO_DATE), value)


def null_tokens(value: Column) -> Column:
    """Whole values None and '' (two apostrophes) become null; empty text stays."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def normalize_flag(value: Column) -> Column:
    """Boolean-like flags to '1' / '0'; other values unchanged."""
    return (F.when(value.isin(*TRUE_FLAGS), F.lit("1"))
            .when(value.isin(*FALSE_FLAGS), F.lit("0"))
            .otherwise(value))


def clean_value(value: Column, field_name: Column, mode: str = "safe") -> Column:
    """All cleaning rules for one field, in the loader's order."""
    if mode == "compat":
        v = strip_currency(value, "compat")
        v = F.when(v.contains("{"), literal_quotes(v)).otherwise(trim_zero_fraction(v, mode="compat"))
        v = fix_zero_datetime(v, "compat")
        return null_tokens(v)
    v = strip_currency(value)
    v = trim_zero_fraction(v, field_name)
    v = fix_zero_datetime(v)
    v = null_tokens(v)
    return F.when(field_name.isin(*FLAG_FIELDS), normalize_flag(v)).otherwise(v)


def blank_to_null(value: Column) -> Column:
    """Empty or all-blank text becomes null before numeric conversion."""
    return F.when(F.trim(value) != "", value)


def parse_grouped_amount(value: Column, scale: int = 2, precision: int = 18) -> Column:
    """'1.250.000' -> 1250000.00 and '12,5' -> 12.50: dots group thousands, comma marks decimals."""
    text = F.trim(value)
    plain = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(_GROUPED), try_cast(plain, f"decimal({precision},{scale})"))


def display_amount(value: Column, precision: int = 18, scale: int = 2) -> Column:
    """A money value that may be display text ('IDR 1.250.000', '15.000') or plain ('30000.00')."""
    text = F.regexp_replace(F.trim(value), r"^IDR ", "")
    return F.coalesce(
        F.when(~text.contains(","), try_cast(F.when(text.rlike(r"^-?\d+\.\d{1,2}$"), text), f"decimal({precision},{scale})")),
        parse_grouped_amount(text, scale, precision),
    )


def business_date(utc_ts: Column) -> Column:
    """Jakarta calendar date of a UTC instant held as a zoneless timestamp (UTC plus seven hours)."""
    return F.to_date(utc_ts + F.expr("INTERVAL 7 HOURS"))


# Literal rewrites applied, in order, to legacy order-item text before parsing.
ORDER_ITEM_REPAIRS = [
    ("NULL", "null"),
    ('pedas""', 'pedas"'),
    (": p", ': "p'),
    ('pedas" ', "pedas "),
    ('panas""', 'panas"'),
    ("None", "null"),
    (": j", ': "j'),
    ('"note": n', '"note": "n'),
]
# The same for bundle items.
COMBO_ITEM_REPAIRS = [("NULL", "null"), ("None", "null")]


def repair_json(text: Column, rules=ORDER_ITEM_REPAIRS) -> Column:
    """Apply literal rewrites, each to the whole text, in order."""
    for old, new in rules:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
