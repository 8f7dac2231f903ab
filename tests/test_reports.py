"""Reports on all orders against plain Python over the same tables."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal
from math import comb, isclose

import pytest

from tillflow.plans import reports, sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def documents(spark, root):
    """The newest usable document of each order, with its outlet."""
    newest = {}
    for row in spark.read.parquet(f"{root}/order_docs.parquet").collect():
        try:
            found = row.http_status == 200 and json.loads(row.body, parse_float=Decimal)
        except ValueError:
            continue
        if found:
            newest[row.requested_id] = max(newest.get(row.requested_id, ()), ((row.fetched_at, row.doc_id), row.outlet_name, found["data"]), key=lambda v: v[:1])
    return {order: found[1:] for order, found in newest.items()}


@pytest.fixture(scope="module")
def orders(spark, root, documents):
    """Every order once: outlet and fields."""
    outlets = {row.id: row.outlet_name for row in spark.read.parquet(f"{root}/stored_orders.parquet").collect()}
    stored = {str(row.id): (outlets.get(str(row.id)), row.asDict()) for row in spark.read.parquet(f"{root}/stored_order_details.parquet").collect()}
    return [*(stored | documents).values()]


def money(value):
    return Decimal(str(value)) if value not in (None, "") else None


def test_items_earn_sales_less_cost(spark, root, documents):
    lines = [(outlet, (data["order_date"], data["order_time"]), line) for outlet, data in documents.values() if data.get("status") != "X"
             for line in data["orderitems"] or () if line["status"] == "A" and (line.get("product_combo_id") or line["product_id"])]
    latest = {}
    for _, when, line in lines:
        if not line.get("product_combo_id") and (cost := money(line.get("cost_price"))) is not None:
            latest[int(line["product_id"])] = max(latest.get(int(line["product_id"]), ()), (*when, cost))
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for outlet, _, line in lines:
        bundle, qty = line.get("product_combo_id"), int(line["qty"])
        price = lambda i: latest[int(i)][2] if int(i) in latest else None
        if bundle:
            parts = [(price(part["product_id"]), int(part["qty"])) for part in line.get("products") or ()]
            unit = sum(p * n for p, n in parts) if parts and all(p is not None for p, _ in parts) else None
        else:
            unit = own if (own := money(line.get("cost_price"))) is not None else price(line["product_id"])
        row = want[outlet, "bundle" if bundle else "product", int(bundle or line["product_id"])]
        row[0] += qty
        row[1] += money(line["amount"])
        row[2] = None if unit is None or row[2] is None else row[2] + qty * unit
    got = {tuple(row)[:3]: tuple(row)[3:] for row in reports.menu_margin(spark, root).collect()}
    assert got == {key: (qty, sales, cost, None if cost is None else sales - cost) for key, (qty, sales, cost) in want.items()}


def test_guests_by_week_of_their_first_order(spark, root, orders):
    weeks = defaultdict(lambda: defaultdict(Decimal))
    for _, data in orders:
        if data["status"] != "X" and data["customer_id"] not in (None, 1) and data["order_date"]:
            day = dt.date.fromisoformat(str(data["order_date"]))
            weeks[data["customer_id"]][day - dt.timedelta(days=day.weekday())] += money(data["total_amount"]) or 0
    want, sizes = defaultdict(lambda: [0, Decimal(0)]), defaultdict(int)
    for own in weeks.values():
        sizes[min(own)] += 1
        for week, amount in own.items():
            row = want[min(own), (week - min(own)).days // 7]
            row[0] += 1
            row[1] += amount
    got = {(row.cohort, row.weeks_since): (row.guests, row.cohort_guests, row.takings) for row in reports.guest_cohorts(spark, root).collect()}
    assert got == {key: (guests, sizes[key[0]], amount) for key, (guests, amount) in want.items()}


def test_voids_of_staff(spark, root, orders):
    staff, outlets = defaultdict(lambda: [0, 0, Decimal(0)]), defaultdict(lambda: [0, 0])
    for outlet, data in orders:
        void = data["status"] == "X"
        row = staff[outlet, data["serve_by_name"]]
        row[0], row[1], row[2] = row[0] + 1, row[1] + void, row[2] + ((money(data["total_amount"]) or 0) if void else 0)
        outlets[outlet][0] += 1
        outlets[outlet][1] += void
    got = {tuple(row)[:2]: row for row in reports.void_audit(spark, root).collect()}
    assert {key: tuple(row)[2:5] for key, row in got.items()} == {key: tuple(row) for key, row in staff.items()}
    for (outlet, _), row in got.items():
        share = outlets[outlet][1] / outlets[outlet][0]
        less = sum(comb(row.orders, k) * share**k * (1 - share) ** (row.orders - k) for k in range(row.voids)) if row.orders < 900 else None
        assert less is None or isclose(row.chance, 1 - less, abs_tol=1e-9)


def test_prices_charged_against_the_menu(spark, root, documents):
    copies = defaultdict(list)
    for row in spark.read.parquet(f"{root}/catalog_pages.parquet").where("entity = 'products' and http_status = 200").collect():
        try:
            copies[row.outlet_name, row.run_id].append((row.page, row.fetched_at, row.page_id, json.loads(row.body)))
        except ValueError:
            continue
    menus = defaultdict(list)
    for (outlet, run), found in copies.items():
        first = max((page[1:3], page[3]["meta"]["last_page"]) for page in found if page[0] == 1) if any(page[0] == 1 for page in found) else None
        if first and {*range(1, max(first[1], 1) + 1)} <= {page[0] for page in found}:
            inside, prices = [page for page in found if page[0] <= max(first[1], 1)], {}
            for *_, body in inside:
                for product in body["data"]:
                    for key, item in [(("product", product["id"]), product), *((("variant", v["id"]), v) for v in product.get("variants") or ())]:
                        if (price := money(item["sell_price"])) is not None:
                            prices[key] = max(prices.get(key, price), price)
            menus[outlet].append((max(page[1] for page in inside) + dt.timedelta(hours=7), run, prices))
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for outlet, data in documents.values():
        if data.get("status") == "X" or not data.get("order_date"):
            continue
        sold = dt.datetime.fromisoformat(f"{data['order_date']} {data['order_time']}")
        held = max((menu for menu in menus[outlet] if menu[0].replace(tzinfo=None) <= sold), key=lambda menu: menu[:2], default=None)
        for line in data["orderitems"] or () if held else ():
            variant, product = line.get("product_variant_id"), line["product_id"]
            menu = held[2].get(("variant", int(variant)) if variant else ("product", int(product or 0)))
            if line["status"] == "A" and product and menu is not None:
                row = want[outlet, int(product), int(variant) if variant else None, held[1]]
                row[0] += 1
                row[1] += money(line["price"]) != menu
                row[2] += money(line["qty"]) * (menu - money(line["price"]))
    got = {tuple(row)[:4]: [*row][4:] for row in sales.till_prices(spark, root).collect()}
    assert got == want and got


def test_chances_far_from_the_mean():
    assert reports.at_least(0, 5, 0.1) == reports.at_least(3, 3, 1.0) == 1
    assert isclose(reports.at_least(50, 50, 0.1), 1e-50, rel_tol=1e-9) and isclose(reports.at_least(1, 2, 0.5), 0.75)
    assert isclose(reports.at_least(10**6, 2 * 10**6, 0.5), 0.5, abs_tol=1e-3)
