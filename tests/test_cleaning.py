"""Value rules on small made-up values, in both modes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions import cleaning
from tillflow.functions.json import is_json


def one(spark, expr, value, field="x"):
    df = spark.createDataFrame([(value, field)], "v string, f string")
    return df.select(expr(F.col("v"), F.col("f")).alias("o")).first().o


CLEAN_CASES = [
    # (input, compat, safe)
    ("IDR 1.250.000", "1250000", "1250000"),
    ("IDR", "IDR", "IDR"),
    ("paid in IDR at 9.30", "paid in at 930", "paid in IDR at 9.30"),
    ("15000.00", "15000", "15000"),
    ("15000.50", "15000.50", "15000.50"),
    ("1.0000", "100", "1"),
    ("10.005", "105", "10.005"),
    ("0000-00-00 00:00:00", "1999-01-01 12:00:00", None),
    ("0000-00-00", "0000-00-00", None),
    ("None", None, None),
    ("''", None, None),
    ("", "", ""),
    ("[{'p': '1.00'}]", '[{"p": "1.00"}]', "[{'p': '1.00'}]"),
    ("[{'c': 'IDR', 'p': '1.50'}]", '[{"c": "IDR", "p": "150"}]', "[{'c': 'IDR', 'p': '1.50'}]"),
    (None, None, None),
]


@pytest.mark.parametrize("value,compat,safe", CLEAN_CASES)
def test_clean_value(spark, value, compat, safe):
    assert one(spark, lambda v, f: cleaning.clean_value(v, f, "compat"), value) == compat
    assert one(spark, lambda v, f: cleaning.clean_value(v, f, "safe"), value) == safe


def test_flags_are_normalised_only_for_flag_fields(spark):
    assert one(spark, lambda v, f: cleaning.clean_value(v, f), "True", "is_paid") == "1"
    assert one(spark, lambda v, f: cleaning.clean_value(v, f), "false", "is_out_stock") == "0"
    assert one(spark, lambda v, f: cleaning.clean_value(v, f), "True", "note") == "True"


@pytest.mark.parametrize("value,out", [("IDR 30.000", "30000"), ("IDR 500", "500"), ("idr 5.000", "idr 5.000"),
                                       ("IDR 1.25", "IDR 1.25"), ("x IDR 5.000", "x IDR 5.000")])
def test_strip_currency(spark, value, out):
    assert one(spark, lambda v, f: cleaning.strip_currency(v), value) == out


def test_trim_zero_fraction_leaves_display_twins(spark):
    assert one(spark, lambda v, f: cleaning.trim_zero_fraction(v, f), "15000.00", "fprice") == "15000.00"
    assert one(spark, lambda v, f: cleaning.trim_zero_fraction(v, f), "-3.0", "amount") == "-3"
    assert one(spark, lambda v, f: cleaning.trim_zero_fraction(v, f), "1.250.000", "amount") == "1.250.000"


@pytest.mark.parametrize("value,out", [("15.000", Decimal("15000.00")), ("1.250.000", Decimal("1250000.00")),
                                       ("12,5", Decimal("12.50")), ("", None), ("  ", None), ("abc", None),
                                       ("1.5", None), ("500", Decimal("500.00"))])
def test_parse_grouped_amount(spark, value, out):
    assert one(spark, lambda v, f: cleaning.parse_grouped_amount(v), value) == out


def test_business_date_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 9, 9, 16, 59, 59),), (dt.datetime(2024, 9, 9, 17, 0, 0),)],
                               "ts timestamp_ntz")
    got = [r.d for r in df.select(cleaning.business_date(F.col("ts")).alias("d")).collect()]
    assert got == [dt.date(2024, 9, 9), dt.date(2024, 9, 10)]


@pytest.mark.parametrize("text,ok", [('{"a":1}', True), ('{"a":1} x', False), ('{"a":1}]', False), ("{'a':1}", False),
                                     ('{"a":1', False), ("", False), ("null", True), ('[1,2]', True),
                                     ('{"a":1},{"b":2}', False), (None, False)])
def test_is_json_is_strict(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json(F.col("t")).alias("o")).first().o is ok


def test_repair_rules_in_order(spark):
    # made-up legacy item text with a broken note and Python None
    text = '[{"id": 1, "note": pedas"", "deal_id": None}]'
    out = one(spark, lambda v, f: cleaning.repair_json(v), text)
    assert out == '[{"id": 1, "note": "pedas", "deal_id": null}]'
