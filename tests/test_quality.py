"""Quality checks and appends on small made-up tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tillflow.plans import landing, stored

DAY = dt.date(2024, 9, 9)
PAGE_SCHEMA = ("page_id bigint, run_id bigint, run_kind string, outlet_name string, window_start date, window_end date, "
               "page int, per_page int, fetched_at timestamp_ntz, http_status int, body string")


def write_pages(spark, folder, records):
    # made-up list envelope holding the given records
    body = json.dumps({"data": records, "links": {"next": None}, "meta": {"last_page": 1}, "status": 200})
    row = (1, 202409091, "daily", "OUTLET A", DAY, DAY, 1, 100, dt.datetime(2024, 9, 9, 15), 200, body)
    spark.createDataFrame([row], PAGE_SCHEMA).write.parquet(f"{folder}/order_pages.parquet")


def test_reject_reasons_in_order(spark, tmp_path):
    base = {"id": 1, "order_no": "A-1", "order_date": "2024-09-09 10:00:00", "total_amount": "100.00",
            "ftotal_amount": "IDR 100", "status": "Z", "modified_time": "0000-00-00 00:00:00"}
    records = [
        dict(base),
        dict(base, order_no=None),
        dict(base, status="Z" * 51),
        dict(base, total_amount="abc", order_date="09/09/2024"),
        dict(base, promo_code="HEMAT"),
        dict(base, order_no=None, status="Z" * 51, total_amount="x", promo_code="P"),
    ]
    write_pages(spark, tmp_path, records)
    got = {r.ordinal: (list(r.reasons), r.valid) for r in
           landing.reject_invalid_rows(spark, str(tmp_path), quarantine=str(tmp_path / "q")).collect()}
    assert got == {0: ([], True), 1: (["null_key"], False), 2: (["too_long"], False), 3: (["bad_value"], False),
                   4: (["unknown_column"], False),
                   5: (["null_key", "too_long", "bad_value", "unknown_column"], False)}
    assert spark.read.parquet(str(tmp_path / "q")).count() == 5


def test_conform_schema_converts_by_name(spark, tmp_path):
    write_pages(spark, tmp_path, [{"id": 7, "order_no": "A-7", "order_date": "2024-09-09 10:00:00",
                                   "total_amount": "12500000.00", "ftotal_amount": "IDR 12.500.000", "extra": "x"}])
    r = landing.conform_schema(spark, str(tmp_path)).first()
    assert (r.id, r.order_no, r.order_date, str(r.total_amount)) == ("7", "A-7", dt.datetime(2024, 9, 9, 10), "12500000.00")
    assert r.ftotal_amount is None and r.timestamp is None and r.outlet_name == "OUTLET A"


def write_stored(spark, folder, items_text):
    details = spark.createDataFrame([(101, DAY, items_text, None, None)],
                                    "id bigint, order_date date, orderitems string, serve_bys string, translogs string")
    details.write.parquet(f"{folder}/stored_order_details.parquet")
    headers = spark.createDataFrame([("101", "A-101", dt.datetime(2024, 9, 9, 10), "OUTLET A")],
                                    "id string, order_no string, order_date timestamp_ntz, outlet_name string")
    headers.write.parquet(f"{folder}/stored_orders.parquet")


def test_insert_select_is_all_or_nothing(spark, tmp_path):
    good = '[{"id": 1, "sales_order_id": 101, "qty": 2, "amount": "30000.00", "famount": "30.000"}]'
    write_stored(spark, tmp_path / "good", good)
    rows = stored.insert_select(spark, str(tmp_path / "good")).collect()
    assert [(r.id, r.qty, str(r.amount)) for r in rows] == [("1", 2, "30000.00")]
    bad = good[:-1] + ', {"id": 2, "sales_order_id": 101, "qty": "two", "amount": "1.00"}]'
    write_stored(spark, tmp_path / "bad", bad)
    assert stored.insert_select(spark, str(tmp_path / "bad")).count() == 0


def test_cardinality_is_exact_for_small_columns(spark, data_dir):
    root = str(data_dir / "sf0.01")
    est = {r.column_name: r.approx_distinct for r in stored.field_cardinality_approx(spark, root).collect()}
    d = spark.read.parquet(f"{root}/stored_order_details.parquet")
    exact = d.agg(*[F.count_distinct(F.col(c).cast("string")).alias(c) for c in d.columns]).first().asDict()
    for c, n in exact.items():
        if n < 100:
            assert est[c] == n, c
        else:
            assert abs(est[c] - n) <= 0.15 * n, c
