"""Order loads against a brute-force restatement, and replacement invariants."""

import datetime as dt
import tempfile

import pytest

from tests.bruteforce import expected_headers
from tillflow.plans import orders
from tillflow.sinks.warehouse import Warehouse

COLS = ["id", "order_date", "status", "total_amount", "outlet_name", "timestamp"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=lambda r: r[0])


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_backfill_matches_bruteforce(spark, root):
    s, e = dt.date(2024, 9, 9), dt.date(2024, 9, 11)
    days = {s + dt.timedelta(days=i) for i in range(3)}
    got = rows(orders.order_backfill(spark, root, s, e))
    assert got == expected_headers(root, days=days)


def test_daily_load_matches_bruteforce_and_repeats(spark, root):
    d = dt.date(2024, 9, 16)
    first = rows(orders.daily_order_load(spark, root, d))
    assert first == expected_headers(root, daily_day=d)
    assert rows(orders.daily_order_load(spark, root, d)) == first


def test_day_without_extract_keeps_stored_rows(spark, root):
    d = dt.date(2024, 7, 1)
    got = rows(orders.daily_order_load(spark, root, d))
    stored = rows(spark.read.parquet(f"{root}/stored_orders.parquet"))
    assert got == stored


def test_replace_partitions_clears_emptied_partition(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    base = spark.createDataFrame([(1, "A", "2024-09"), (2, "A", "2024-08"), (3, "B", "2024-09")],
                                 "id int, outlet_name string, order_month string")
    wh.overwrite("t", base, ("outlet_name", "order_month"))
    touched = spark.createDataFrame([("A", "2024-09"), ("A", "2024-08")], "outlet_name string, order_month string")
    new = spark.createDataFrame([(4, "A", "2024-08")], "id int, outlet_name string, order_month string")
    out = wh.replace_partitions("t", new, touched, ("outlet_name", "order_month"))
    assert sorted(r.id for r in out.collect()) == [3, 4]


def test_load_into_existing_warehouse_replaces_partitions_only(spark, root, tmp_path):
    """A second identical load goes through the partition-scoped path and changes nothing."""
    d = dt.date(2024, 9, 16)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = rows(orders.daily_order_load(spark, root, d, warehouse=wh))
    details_1 = sorted(r.id for r in wh.read("close_order_detail").select("id").collect())
    lines_1 = sorted(r.id for r in wh.read("close_order_detail_orderitem").select("id").collect())
    wh2 = Warehouse(spark, wh.root)
    again = rows(orders.daily_order_load(spark, root, d, warehouse=wh2))
    assert again == first
    assert sorted(r.id for r in wh2.read("close_order_detail").select("id").collect()) == details_1
    assert sorted(r.id for r in wh2.read("close_order_detail_orderitem").select("id").collect()) == lines_1


def test_backfill_then_daily_on_one_warehouse(spark, root, tmp_path):
    """A daily load on top of a backfill replaces only its own day."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    s, e, d = dt.date(2024, 9, 9), dt.date(2024, 9, 11), dt.date(2024, 9, 16)
    back = rows(orders.order_backfill(spark, root, s, e, warehouse=wh))
    both = rows(orders.daily_order_load(spark, root, d, warehouse=Warehouse(spark, wh.root)))
    daily_only = rows(orders.daily_order_load(spark, root, d))
    on_day = lambda rs: {r for r in rs if r[1] is not None and r[1].date() == d}
    assert on_day(both) == on_day(daily_only)
    off_day = lambda rs: {r for r in rs if r[1] is None or r[1].date() != d}
    assert off_day(both) == off_day(back)
