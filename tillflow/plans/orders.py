"""Order jobs: typing landed order extracts and replacing slices of the order tables.

A scope (one extract) is a run, an outlet and a business-day window. Only
complete scopes are ever applied; a failed or partial extract leaves the
stored rows of its outlet and days as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions import shuffled, try_cast

from tillflow.functions.json import RECORD
from tillflow.operators.conform import conform, detail_rules, header_rules
from tillflow.operators.unnest import order_lines
from tillflow.plans.legacy import legacy_documents, legacy_lines
from tillflow.schemas import table
from tillflow.scope import Scope
from tillflow.session import run_folder
from tillflow.sinks.warehouse import (ORDER_PARTITIONS, Warehouse, order_month, outlet_part, with_order_partitions,
                                     without_partitions)
from tillflow.sources.landed import (docs, latest_usable_docs, page_records, parsed_docs, parsed_pages, read_table,
                                    run_day)
from tillflow.sources.paging import ORDER_SCOPE, scope_pages, scope_status

# Columns of the stored header table, in stored order.
STORED_HEADER = ["id", "order_no", "order_date", "payment_due_date", "currency_id", "order_amount",
                 "forder_amount", "total_amount", "ftotal_amount", "is_paid", "payment_type_id",
                 "payment_type_name", "status", "modified_time", "status_desc", "customer_name",
                 "customer_email", "timestamp", "outlet_name"]
HEADER_REPORT = ["id", "order_no", "order_date", "currency_id", "order_amount", "total_amount", "ftotal_amount",
                 "is_paid", "payment_type_name", "status", "modified_time", "customer_name", "timestamp",
                 "outlet_name"]
PAGE_KEEP = ("page_id", "run_id", "run_kind", "window_start", "window_end", "page", "fetched_at", "ordinal")


def typed_headers(records: DataFrame) -> DataFrame:
    """Close-order list records typed into the 35 declared columns, plus page lineage.

    ``outlet_name`` comes from the page row, whatever the record says.
    """
    keep = [c for c in PAGE_KEEP if c in records.columns]
    recs = records.withColumnRenamed("outlet_name", "_page_outlet")
    typed = conform(recs, "close_order", keep=(*keep, "_page_outlet"), rules=header_rules(), text="record")
    return typed.withColumn("outlet_name", F.col("_page_outlet")).drop("_page_outlet")


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every distinct usable order page, typed as a close-order header."""
    recs = page_records(read_table(spark, root, "order_pages"))
    return typed_headers(recs).select(
        "id", "order_no", "order_date", "forder_date", "currency_id", "order_amount", "forder_amount",
        "total_amount", "ftotal_amount", "is_paid", "payment_type_id", "payment_type_name", "status",
        "status_desc", "modified_time", "customer_name", "customer_email", "outlet_name", "run_id", "page_id")


def latest_order_docs(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Newest usable order document per requested id, with its data parsed to a field map."""
    d = latest_usable_docs(parsed if parsed is not None else read_table(spark, root, "order_docs"))
    return d.withColumn("fields", F.from_json("data", RECORD))


def typed_details(latest: DataFrame) -> DataFrame:
    """Order documents typed into the declared detail columns, plus ``doc_id``."""
    return conform(latest, "close_order_detail", keep=("doc_id", "run_id", "requested_id"), rules=detail_rules(),
                   text="data")


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """The newest usable detail document per order, typed."""
    return typed_details(latest_order_docs(spark, root)).select(
        "id", "order_no", "store_id", "order_date", "order_time", "customer_id", "customer_name", "total_amount",
        "ftotal_amount", "status", "modified_time", "total_item_qty", "orderitems", "doc_id")


def order_outlets(spark: SparkSession, root: str) -> DataFrame:
    """The outlet of each order id, from its records in usable order pages (any run)."""
    recs = page_records(read_table(spark, root, "order_pages"))
    order_id = F.from_json("record", "struct<id: string>")["id"]
    return (recs.select(order_id.alias("order_id"), "outlet_name")
            .groupBy("order_id").agg(F.min("outlet_name").alias("outlet_name")))


ITEM_REPORT = ["id", "sales_order_id", "product_id", "product_name", "product_sku", "qty", "price", "amount",
               "discount", "fprice", "famount", "note", "status", "created_time", "modified_time", "products",
               "order_date", "outlet_name"]


def order_item_lines(latest: DataFrame, outlets: DataFrame, scope: Scope) -> DataFrame:
    """Typed order lines of the newest documents whose order is in ``scope``."""
    d = latest.select("doc_id", F.col("requested_id"),
                      try_cast(F.col("fields")["order_date"], "date").alias("order_date"),
                      F.col("fields")["orderitems"].alias("orderitems"))
    d = d.join(shuffled(outlets), d.requested_id == outlets.order_id, "inner").drop("order_id")
    d = d.where(scope.predicate("order_date", "outlet_name"))
    return order_lines(d, "orderitems", keep=("doc_id", "order_date", "outlet_name"))


def unparseable_docs(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Order documents fetched with status 200 whose body is not valid JSON."""
    d = docs(parsed if parsed is not None else read_table(spark, root, "order_docs"))
    return (d.where((F.col("http_status") == 200) & ~F.col("valid"))
            .select("doc_id", "run_id", "outlet_name", "requested_id", "fetched_at", F.lit("invalid_json").alias("reason")))


def order_items(spark: SparkSession, root: str, outlet: str | None = None,
                start: dt.date | None = None, end: dt.date | None = None,
                reject_path: str | None = None) -> DataFrame:
    """Typed order lines of one outlet (None = all) and inclusive day window.

    Documents that cannot be parsed are written to a reject table with their
    doc_id, so no order silently loses its lines.
    """
    wh = Warehouse(spark, run_folder(spark, "order_items"))
    parsed = wh.stage("parsed_docs", parsed_docs(read_table(spark, root, "order_docs")))
    rejects = unparseable_docs(spark, root, parsed)
    rejects.write.mode("append").parquet(reject_path or wh.path("rejected_docs"))
    latest = latest_order_docs(spark, root, parsed)
    lines = order_item_lines(latest, order_outlets(spark, root), Scope(outlet, start, end))
    return lines.select(*ITEM_REPORT)


# ---------------------------------------------------------------------------
# Applying complete extracts to the header table


def order_pages(spark: SparkSession, root: str, landed: DataFrame | None = None) -> DataFrame:
    return landed if landed is not None else read_table(spark, root, "order_pages")


def scope_header_rows(spark: SparkSession, root: str, landed: DataFrame | None = None) -> DataFrame:
    """Typed header records of landed pages, one copy (the newest usable) per page.

    Completeness is applied by joining with a supply of complete scopes.
    """
    landed = order_pages(spark, root, landed)
    return typed_headers(page_records(scope_pages(landed, ORDER_SCOPE)))


def scope_days(spark: SparkSession, root: str, landed: DataFrame | None = None) -> DataFrame:
    """Every (outlet, day) of every complete scope's window, with the scope's time."""
    landed = order_pages(spark, root, landed)
    status = scope_status(landed, ORDER_SCOPE).where("complete")
    run_kind = landed.select(*ORDER_SCOPE, "run_kind").dropDuplicates(ORDER_SCOPE)
    return (status.join(run_kind, ORDER_SCOPE, "left")
            .withColumn("day", F.explode(F.sequence("window_start", "window_end"))))


def choose_supply(days: DataFrame) -> DataFrame:
    """For each outlet and day, the newest complete scope (by scope time, then run id)."""
    best = F.max(F.struct("scope_time", "run_id", "window_start", "window_end", "last_page"))
    return (days.groupBy("outlet_name", "day").agg(best.alias("_b"))
            .select("outlet_name", "day", F.col("_b.run_id").alias("run_id"),
                    F.col("_b.window_start").alias("window_start"), F.col("_b.window_end").alias("window_end"),
                    F.col("_b.scope_time").alias("scope_time"), F.col("_b.last_page").alias("last_page")))


def supplied_headers(rows: DataFrame, supply: DataFrame, same_day: bool, stamp) -> DataFrame:
    """Header rows each chosen scope supplies, one per id, typed as stored headers.

    With ``same_day`` a scope supplies only records whose order date is the
    chosen day. Only pages 1..last_page of a scope are read. An id listed
    twice keeps the row of the higher page.

    The supply grows with the number of outlets, so Spark broadcasts it only
    while it is small and splits busy outlets otherwise.
    """
    if not same_day:  # the scopes alone, or every record would be copied for each of its days
        supply = supply.drop("day").distinct()
    r = rows.drop("scope_time", "last_page").join(
        supply, ["run_id", "outlet_name", "window_start", "window_end"], "inner")
    r = r.where(F.col("page") <= F.greatest(F.col("last_page"), F.lit(1)))
    if same_day:
        r = r.where(F.to_date("order_date") == F.col("day"))
    best = Window.partitionBy("id").orderBy(F.col("scope_time").desc(), F.col("page").desc(), F.col("ordinal").desc())
    r = r.withColumn("_r", F.row_number().over(best)).where("_r = 1")
    return r.withColumn("timestamp", stamp).select(*STORED_HEADER)


def apply_supply(stored: DataFrame, supply: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored headers outside the supplied (outlet, day) slices, plus the batch.

    A stored row whose id the batch carries is replaced too, so the result has
    one row per id. Rows with null outlet or date are never in a slice.
    """
    slices = supply.select("outlet_name", "day").distinct()
    keep = (stored.withColumn("day", F.to_date("order_date"))
            .join(slices, ["outlet_name", "day"], "left_anti").drop("day")
            .join(shuffled(batch.select("id")), "id", "left_anti"))
    return keep.select(*STORED_HEADER).unionByName(batch.select(*STORED_HEADER))


def stored_headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_orders").select(*STORED_HEADER)


def daily_supply(spark: SparkSession, root: str, day: dt.date, landed: DataFrame | None = None) -> DataFrame:
    days = scope_days(spark, root, landed).where(
        (F.col("run_kind") == "daily") & (F.col("window_start") == F.lit(day)) & (F.col("window_end") == F.lit(day)))
    return choose_supply(days)


def range_supply(spark: SparkSession, root: str, start: dt.date, end: dt.date,
                 landed: DataFrame | None = None) -> DataFrame:
    days = scope_days(spark, root, landed).where(F.col("day").between(F.lit(start), F.lit(end)))
    return choose_supply(days)


def _replace_children(warehouse: Warehouse, name: str, new_rows: DataFrame, keys: DataFrame, key_col: str,
                      seed: Callable[[], DataFrame]) -> None:
    """Replace the children of ``keys`` in table ``name`` by ``new_rows``.

    Only the partitions that hold a key or receive a new row are rewritten. A
    table that doesn't exist yet is written once, from ``seed`` and the new rows.
    """
    k = shuffled(keys.withColumnRenamed("id", key_col))
    if not warehouse.exists(name):
        kept = seed().join(k, key_col, "left_anti")
        warehouse.overwrite(name, kept.unionByName(new_rows.select(*kept.columns)), ORDER_PARTITIONS)
        return
    current = warehouse.read(name)
    new_rows = warehouse.stage(f"{name}_rows", new_rows)
    touched = warehouse.stage(f"{name}_touched", current.join(k, key_col, "left_semi").select(*ORDER_PARTITIONS)
                              .unionByName(new_rows.select(*ORDER_PARTITIONS)).distinct())
    part = current.join(touched, list(ORDER_PARTITIONS), "left_semi")
    content = part.join(k, key_col, "left_anti").unionByName(new_rows.select(*current.columns))
    warehouse.replace_partitions(name, content, touched, ORDER_PARTITIONS)


def stored_details(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a new warehouse's detail table."""
    outlets = read_table(spark, root, "stored_orders").select(try_cast(F.col("id"), "bigint").alias("id"), "outlet_name")
    return with_order_partitions(read_table(spark, root, "stored_order_details").join(shuffled(outlets), "id", "left"))


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a new warehouse's line table, from the stored details' legacy item text."""
    lines = legacy_lines(legacy_documents(spark, root)).drop("detail_id", "ordinal")
    return with_order_partitions(lines.withColumn("doc_id", F.lit(None).cast("bigint")))


def seed_children(spark: SparkSession, root: str, warehouse: Warehouse) -> None:
    """Fill a new warehouse's detail and line tables from what is stored."""
    for name, rows in (("close_order_detail", stored_details), ("close_order_detail_orderitem", stored_lines)):
        if not warehouse.exists(name):
            warehouse.overwrite(name, rows(spark, root), ORDER_PARTITIONS)


def replace_order_children(spark: SparkSession, root: str, warehouse: Warehouse, loaded: DataFrame, left: DataFrame,
                           latest: DataFrame) -> None:
    """Bring details and lines in line with the header table.

    ``loaded`` has the id, outlet and load date of the orders to renew;
    ``left`` the ids of orders that are gone, whose details and lines go too. An
    order without a usable document in ``latest`` keeps what is stored.
    """
    columns = read_table(spark, root, "stored_order_details").columns
    dates = loaded.select(try_cast(F.col("id"), "bigint").alias("id"), "outlet_name", "timestamp")
    details = typed_details(latest).drop("timestamp", "outlet_name").join(shuffled(dates), "id").select(*columns, "outlet_name")
    lines = order_item_lines(latest, loaded.select(F.col("id").alias("order_id"), "outlet_name"), Scope())
    keys = warehouse.stage("child_keys", left.select("id").union(latest.select("requested_id")).distinct())
    _replace_children(warehouse, "close_order_detail", with_order_partitions(details), keys.select(try_cast(F.col("id"), "bigint").alias("id")), "id",
                      lambda: stored_details(spark, root))
    _replace_children(warehouse, "close_order_detail_orderitem", with_order_partitions(lines), keys, "sales_order_id",
                      lambda: stored_lines(spark, root))


def load_orders(spark: SparkSession, root: str, supply: DataFrame, same_day: bool, stamp,
                warehouse: Warehouse, landed: DataFrame | None = None) -> DataFrame:
    """Replace the supplied slices of headers, details and lines; return the new header table.

    The current state is the warehouse's own tables once they exist; the
    stored tables seed a new warehouse. Only touched partitions are rewritten:
    the replaced (outlet, month)s, those the batch lands in, and any still
    holding an id the batch carries. Orders that left a slice take their
    details and lines along. ``load_report`` says for every outlet whether
    any of its days was replaced. Readers see all four tables change at once.
    """
    with warehouse.together():
        headers = _load_orders(spark, root, supply, same_day, stamp, warehouse, landed)
    warehouse.drop_staging()
    return without_partitions(headers)


def _load_orders(spark: SparkSession, root: str, supply: DataFrame, same_day: bool, stamp,
                 warehouse: Warehouse, landed: DataFrame | None) -> DataFrame:
    supply = warehouse.stage("supply", supply)
    existing = warehouse.exists("close_order")
    stored = without_partitions(warehouse.read("close_order")) if existing else stored_headers(spark, root)
    batch = supplied_headers(scope_header_rows(spark, root, landed), supply, same_day, stamp)
    batch = warehouse.stage("header_batch", batch)
    slices = supply.select("outlet_name", "day").distinct()
    left = warehouse.stage("left_orders", stored.withColumn("day", F.to_date("order_date"))
                           .join(slices, ["outlet_name", "day"], "left_semi").select("id")
                           .join(shuffled(batch.select("id")), "id", "left_anti"))

    if existing:
        current = warehouse.read("close_order")
        moved = current.join(shuffled(batch.select("id")), "id", "left_semi").select(*ORDER_PARTITIONS)
        touched = warehouse.stage("touched", slices.select(outlet_part("outlet_name").alias("outlet_part"), order_month("day").alias("order_month"))
                                  .unionByName(with_order_partitions(batch).select(*ORDER_PARTITIONS))
                                  .unionByName(moved).distinct())
        part = without_partitions(current.join(touched, list(ORDER_PARTITIONS), "left_semi"))
        new_part = with_order_partitions(apply_supply(part, supply, batch))
        headers = warehouse.replace_partitions("close_order", new_part, touched, ORDER_PARTITIONS)
    else:
        new_headers = apply_supply(stored, supply, batch)
        headers = warehouse.overwrite("close_order", with_order_partitions(new_headers), ORDER_PARTITIONS)

    # Documents are limited to the batch before they are parsed.
    wanted = read_table(spark, root, "order_docs").join(shuffled(batch.select(F.col("id").alias("requested_id"))), "requested_id", "left_semi")
    latest = warehouse.stage("latest_docs", latest_order_docs(spark, root, wanted))
    replace_order_children(spark, root, warehouse, batch, left, latest)

    replaced = supply.groupBy("outlet_name").agg(F.countDistinct("day").alias("days_replaced"))
    report = (read_table(spark, root, "outlets").select("outlet_name").distinct().join(replaced, "outlet_name", "left")
              .fillna(0, ["days_replaced"]).withColumn("replaced", F.col("days_replaced") > 0))
    warehouse.overwrite("load_report", report)
    return headers


def daily_order_load(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 9, 16),
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Replace one business day of orders of every outlet with its newest complete daily extract."""
    wh = warehouse or Warehouse(spark, run_folder(spark, "daily_order_load"))
    landed = wh.stage("parsed_pages", parsed_pages(read_table(spark, root, "order_pages").where(
        (F.col("run_kind") == "daily") & (F.col("window_start") == F.lit(day)) & (F.col("window_end") == F.lit(day)))))
    supply = daily_supply(spark, root, day, landed)
    stamp = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    out = load_orders(spark, root, supply, False, stamp, wh, landed)
    return out.select(*HEADER_REPORT)


def order_backfill(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 9, 9),
                   end: dt.date = dt.date(2024, 9, 11), warehouse: Warehouse | None = None) -> DataFrame:
    """Replace an inclusive range of days, each from its newest complete extract, in one job."""
    wh = warehouse or Warehouse(spark, run_folder(spark, "order_backfill"))
    landed = wh.stage("parsed_pages", parsed_pages(read_table(spark, root, "order_pages").where(
        (F.col("window_end") >= F.lit(start)) & (F.col("window_start") <= F.lit(end)))))
    supply = range_supply(spark, root, start, end, landed)
    stamp = F.to_timestamp_ntz(run_day(F.col("run_id")).cast("string"))
    out = load_orders(spark, root, supply, True, stamp, wh, landed)
    return out.select(*HEADER_REPORT)


def product_sales(spark: SparkSession, root: str, outlet: str | None = None,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Sales per outlet, business day and product from active lines of the newest order documents.

    Voided lines (status V) and voided orders (status X) are left out. The aggregation combines map-side,
    so an outlet or product holding most lines is reduced within each task
    before the shuffle.
    """
    sold = latest_order_docs(spark, root).where(~F.col("fields")["status"].eqNullSafe("X"))
    lines = order_item_lines(sold, order_outlets(spark, root), Scope(outlet, start, end))
    active = lines.where(F.col("status") == "A")
    return (active.groupBy("outlet_name", "order_date", "product_id")
            .agg(F.max("product_name").alias("product_name"), F.count("*").alias("lines"),
                 F.sum("qty").cast("bigint").alias("quantity"), F.sum("amount").alias("amount")))
