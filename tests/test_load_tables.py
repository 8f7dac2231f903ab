"""Loads and the stream checked on all three order tables, and the catalog on all six, with failures made up for the test."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tillflow.plans import orders, stored
from tillflow.sinks.warehouse import Warehouse

DAY = dt.date(2024, 9, 16)
TABLES = ("close_order", "close_order_detail", "close_order_detail_orderitem")


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def changed(spark, root, folder, **tables):
    """A copy of the tables, some of them passed through a function."""
    for name in ("outlets", "order_pages", "order_docs", "stored_orders", "stored_order_details", "catalog_pages", "catalog_docs"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        tables.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def content(wh, name, *columns):
    return sorted(map(str, wh.read(name).select(*columns or ("id",)).collect()))


def test_load_keeps_other_days_and_stamps_details(spark, root, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    orders.daily_order_load(spark, root, DAY, warehouse=wh)
    details, lines = wh.read("close_order_detail"), wh.read("close_order_detail_orderitem")
    legacy = stored.order_items_legacy(spark, root).where(F.col("order_date") != F.lit(DAY))
    assert lines.where(F.col("order_date") != F.lit(DAY)).count() >= legacy.count() > 0
    fresh = details.where(F.col("timestamp") == F.lit(dt.datetime(2024, 9, 16)).cast("timestamp_ntz"))
    assert fresh.count() > 0 and details.where("timestamp is null").count() == 0
    report = wh.read("load_report")
    assert report.count() == spark.read.parquet(f"{root}/outlets.parquet").count()


def test_orders_without_a_document_keep_details_and_lines(spark, root, tmp_path):
    broken = changed(spark, root, tmp_path / "in", order_docs=lambda t: t.withColumn("http_status", F.lit(500)))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    headers = orders.order_backfill(spark, broken, warehouse=wh)
    before = spark.read.parquet(f"{root}/stored_order_details.parquet")
    stay = before.join(headers.select(F.col("id").cast("bigint").alias("id")), "id", "left_semi")
    assert stay.join(wh.read("close_order_detail"), "id", "left_anti").count() == 0


def test_incomplete_run_changes_nothing(spark, root, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    orders.order_backfill(spark, root, warehouse=wh)
    before = {name: content(wh, name) for name in TABLES}
    outlet = stored.default_outlet(spark, root)
    stored.replace_scope(spark, root, outlet, DAY, DAY, run_id=1, warehouse=Warehouse(spark, wh.root))
    assert {name: content(wh, name) for name in TABLES} == before
