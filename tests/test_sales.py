"""Sales reports on small tables made up for the test, and the forecast on days it has not seen."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.plans import sales
from tillflow.sinks.warehouse import Warehouse

NOON = dt.datetime(2024, 9, 1, 12)


def line(product, qty=1, status="A", combo=None, parts=None):
    return {"product_id": product, "qty": qty, "status": status, "product_combo_id": combo, "products": parts}


def order(number, lines=(), outlet="North", fetched=NOON, http_status=200, **fields):
    data = {"id": number, "order_date": "2024-09-01", "order_time": "10:00:00", "status": "Z", "payment_mode_name": "CASH",
            "order_amount": "100.10", "total_amount": 12500000.50, "orderitems": list(lines), **fields}
    return (outlet, str(number), fetched, http_status, json.dumps({"data": data}))


@pytest.fixture
def landed(spark, tmp_path):
    def write(orders=(), **tables):
        docs = spark.createDataFrame([(i, *row) for i, row in enumerate(orders)], "doc_id long, outlet_name string, requested_id string, "
                                     "fetched_at timestamp_ntz, http_status int, body string")
        for name, table in {"order_docs": docs, **tables}.items():
            table.write.parquet(f"{tmp_path}/in/{name}.parquet")
        return f"{tmp_path}/in"
    return write


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_takings_count_each_order_once(spark, landed):
    later = NOON + dt.timedelta(hours=1)
    documents = [order(1), order(1, fetched=later, order_amount="7"), order(2, status="X"), order(3, status=None, total_amount=None),
                 order(4, payment_mode_name=None, status="X"), order(5, http_status=500)]
    detail = ("id long, order_date date, payment_mode_name string, status string, order_amount decimal(18,2), discount_amount decimal(18,2), "
              "tax_amount decimal(18,2), service_charge_amount decimal(18,2), total_amount decimal(18,2)")
    day, one = dt.date(2024, 9, 1), Decimal(1)
    stored = [(n, day, "CASH", "Z", one, one, one, one, one) for n in (1, 5, 6)]
    root = landed(documents, stored_order_details=spark.createDataFrame(stored, detail),
                  stored_orders=spark.createDataFrame([("5", "South"), ("1", "South")], "id string, outlet_name string"))
    money = lambda *values: tuple(Decimal(v).quantize(Decimal("0.01")) for v in values)
    assert rows(sales.daily_sales(spark, root)) == sorted([
        ("North", day, "CASH", 2, 1, *money("107.10", 0, 0, 0, "12500000.50")),
        ("North", day, None, 0, 1, *money(0, 0, 0, 0, 0)),
        ("South", day, "CASH", 1, 0, *money(1, 1, 1, 1, 1)), (None, day, "CASH", 1, 0, *money(1, 1, 1, 1, 1))], key=repr)


def test_products_bought_together(spark, landed):
    root = landed([order(1, [line(10), line("9"), line(9), line(8, status="V")]), order(2, [line(9), line(10), line(11)]),
                   order(3, [line(9), line(None, combo=5, parts=[{"product_id": 10, "qty": 1}])]),
                   order(4, [line(9), line(10)], status="X"), order(5, []), order(6, [line(9), line(11)], outlet="South")])
    assert rows(sales.basket_affinity(spark, root)) == sorted([
        ("North", 9, 10, 2, 3, 2, 3, 1.0), ("North", 9, 11, 1, 3, 1, 3, 1.0), ("North", 10, 11, 1, 2, 1, 3, 1.5),
        ("South", 9, 11, 1, 1, 1, 1, 1.0)], key=repr)


def test_stock_against_sales(spark, landed):
    def page(number, run, stock, at=1, last=1, fetched=None, status=200):
        body = json.dumps({"data": [{"id": i, "stock_qty": q} for i, q in stock], "meta": {"last_page": last}})
        return (number, run, "North", at, fetched or dt.datetime(2024, 9, run, 0), status, body)
    stock = [page(1, 1, [(9, "20.00"), (10, 5)]),
             page(2, 2, [(9, 1)], last=2),  # its second page failed
             page(3, 2, [(10, 1)], at=2, last=2, status=500),
             page(4, 3, [(9, 99)]), page(5, 3, [(9, 15), (10, 5), (12, 1), (9, "14.50")], fetched=dt.datetime(2024, 9, 3, 1))]
    root = landed([order(1, [line(9, "2"), line(9, 7, status="V")]),
                   order(2, [line(None, 2, combo=5, parts=[{"product_id": 9, "qty": 1}, {"product_id": 12, "qty": 3}])]),
                   order(3, [line(9, 50)], order_time="07:00:00"),  # at the very moment of the first count
                   order(4, [line(9, 1)], order_date="2024-09-03", order_time="08:00:00")],  # and of the last
                  stock_pages=spark.createDataFrame(stock, "page_id long, run_id long, outlet_name string, page int, fetched_at timestamp_ntz, "
                                                           "http_status int, body string"))
    assert [tuple(map(str, r)) for r in rows(sales.stock_movements(spark, root))] == [
        ("North", "10", "1", "3", "5.00", "5.00", "0.00", "0.00"), ("North", "9", "1", "3", "20.00", "14.50", "5.00", "-0.50")]


def test_forecast_learns_from_all_days(spark):
    first = dt.date(2024, 9, 2)
    days = [("closed", first - dt.timedelta(days=k), 10) for k in range(60, 100)] + [("steady", first - dt.timedelta(days=k), 10) for k in range(1, 141)]
    demand = spark.createDataFrame(days, "outlet_name string, day date, orders long")
    found = {(r.outlet_name, r.day): r.forecast for r in sales.expected_demand(demand, first, 7).collect()}
    assert len(found) == 14 and all(0 < value < 5 if outlet == "closed" else value == pytest.approx(10) for (outlet, _), value in found.items())


def test_forecast_beats_last_week_and_sees_no_held_out_day(spark, data_dir, tmp_path, landed):
    root = str(data_dir / "sf0.01")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    found = sales.demand_forecast(spark, root, warehouse=wh).collect()
    assert found and sum(abs(r.forecast - r.actual) for r in found) < sum(abs(r.naive - r.actual) for r in found)
    stored = spark.read.parquet(f"{root}/stored_orders.parquet")
    latest = stored.agg(F.max(F.to_date("order_date"))).first()[0]
    assert {r.day for r in wh.read("demand_forecast").collect()} == {latest + dt.timedelta(days=k) for k in range(1, 8)}
    held = F.to_date("order_date").between(F.lit(latest - dt.timedelta(days=13)), F.lit(latest - dt.timedelta(days=1)))
    thinned = landed(stored_orders=stored.where(~F.coalesce(held, F.lit(False))))
    assert rows(sales.demand_forecast(spark, thinned).select("outlet_name", "day", "forecast")) == sorted(
        ((r.outlet_name, r.day, r.forecast) for r in found), key=repr)
