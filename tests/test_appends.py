"""Appends to tables that loads have filled, with batches made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions.json import numbers_as_text
from tillflow.plans import landing, orders, stored
from tillflow.sinks.warehouse import Warehouse

DAY = dt.date(2024, 9, 16)


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, root, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    orders.daily_order_load(spark, root, DAY, warehouse=wh)
    return wh


def with_items(spark, root, folder, change):
    """The stored tables, with a change to the details' item text."""
    spark.read.parquet(f"{root}/stored_orders.parquet").write.parquet(f"{folder}/stored_orders.parquet")
    details = spark.read.parquet(f"{root}/stored_order_details.parquet")
    details.withColumn("orderitems", change(F.col("orderitems"))).write.parquet(f"{folder}/stored_order_details.parquet")
    return str(folder)


def test_headers_are_added_to_a_loaded_table(spark, root, loaded):
    before = loaded.read("close_order").count()
    fresh = stored.append_by_name(spark, root).count() - spark.read.parquet(f"{root}/stored_orders.parquet").count()
    assert stored.append_by_name(spark, root, warehouse=loaded).count() == before + fresh > before


def test_an_unknown_column_adds_nothing(spark, root, loaded):
    before = loaded.read("close_order").count()
    # From 2024-09-23 on, records carry a key that the table doesn't know.
    assert stored.append_by_name(spark, root, DAY, dt.date(2024, 9, 30), warehouse=loaded).count() == before


def test_lines_are_added_to_a_loaded_table(spark, root, loaded):
    before = loaded.read("close_order_detail_orderitem")
    count, columns = before.count(), before.columns
    landed = stored.insert_select(spark, root, warehouse=loaded)
    assert landed.count() == stored.order_items_legacy(spark, root).count() > 0
    after = loaded.read("close_order_detail_orderitem")
    assert after.count() == count + landed.count() and after.columns == columns


def test_blanks_are_null_and_one_bad_value_adds_nothing(spark, root, tmp_path):
    price = r'"price": "[^"]*"'
    blank = with_items(spark, root, tmp_path / "blank", lambda text: F.regexp_replace(text, price, '"price": "  "'))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    landed = stored.insert_select(spark, blank, warehouse=wh).count()
    assert landed > 0 and wh.read("close_order_detail_orderitem").where("price is null").count() == landed
    bad = with_items(spark, root, tmp_path / "bad", lambda text: F.regexp_replace(text, price, '"price": "much"'))
    assert stored.insert_select(spark, bad, warehouse=wh).count() == 0
    assert wh.read("close_order_detail_orderitem").count() == landed


def test_a_run_brings_its_own_window(spark, root):
    outlet = stored.default_outlet(spark, root)
    run_id, start, end = stored._run_window(spark, root, outlet, None)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(stored.replace_scope(spark, root, outlet, run_id=run_id)) == key(stored.replace_scope(spark, root, outlet, start, end, run_id))


def test_numbers_keep_their_text(spark):
    body = r'{"a": 12500000.50, "b": -1e3, "c": "x 1.50 \" 2", "d": [123456789012345678.25, true, null]}'
    text = spark.range(1).select(numbers_as_text(F.lit(body))).first()[0]
    assert text == r'{"a": "12500000.50", "b": "-1e3", "c": "x 1.50 \" 2", "d": ["123456789012345678.25", true, null]}'
    long = '{"a": "' + r'\"1' * 50_000 + '", "b": 1.50}'
    assert spark.createDataFrame([(long,)], "b string").select(numbers_as_text(F.col("b"))).first()[0].endswith('"b": "1.50"}')


def test_fields_of_documents_keep_their_text(spark, tmp_path):
    docs = spark.createDataFrame([(1, "7", 1, 200, '{"data": {"order_no": 7, "customer_name": "A", "total_amount": 12500000.50, "serve_bys": []}}')],
                                 "doc_id long, requested_id string, run_id long, http_status int, body string")
    docs.write.parquet(str(tmp_path / "order_docs.parquet"))
    assert tuple(landing.json_project(spark, str(tmp_path)).first()) == (1, "7", "A", "12500000.50", None)


def test_records_of_all_outlets_stay_whole(spark, root):
    records = landing.page_records(spark.read.parquet(f"{root}/order_pages.parquet"))
    together = landing.union_outlets(spark, root)
    assert together.count() == records.count() and "promo_code" in together.columns
    amount = lambda rows, column: rows.select(F.sum(column.cast("decimal(28,2)"))).first()[0]
    assert amount(together, F.col("total_amount")) == amount(records, F.col("fields")["total_amount"]) > Decimal(0)
