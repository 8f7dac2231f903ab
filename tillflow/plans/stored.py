"""Jobs over the stored warehouse tables: scoped reads, relations, deletes and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import cleaning, try_cast
from tillflow.functions.json import is_json
from tillflow.functions.literal import literal_to_json as literal_struct
from tillflow.operators.conform import convert
from tillflow.operators.unnest import ITEM_COLUMNS, explode_items, nested_null
from tillflow.plans.legacy import legacy_documents, legacy_lines
from tillflow.plans.orders import (STORED_HEADER, choose_supply, load_orders, scope_days, scope_header_rows,
                                   stored_headers, supplied_headers, typed_headers)
from tillflow.schemas import table
from tillflow.scope import Scope
from tillflow.session import run_folder
from tillflow.sinks.warehouse import ORDER_PARTITIONS, Warehouse, with_order_partitions
from tillflow.sources.landed import docs, page_records, parsed_pages, read_table, run_day
from tillflow.sources.paging import ORDER_SCOPE, scope_status


def default_outlet(spark: SparkSession, root: str) -> str:
    """The outlet with the smallest outlet id: a one-row lookup used as a default parameter."""
    row = read_table(spark, root, "outlets").agg(F.min_by("outlet_name", "outlet_id").alias("o")).first()
    return row.o


def headers(spark, root) -> DataFrame:
    return read_table(spark, root, "stored_orders")


def details(spark, root) -> DataFrame:
    return read_table(spark, root, "stored_order_details")


def header_keys(h: DataFrame) -> DataFrame:
    """Stored header ids read as numbers, for joins with the numeric detail id."""
    return h.withColumn("_num_id", try_cast(F.col("id"), "bigint"))


def filter_date_window(spark, root, start: dt.date = dt.date(2024, 9, 9), end: dt.date = dt.date(2024, 9, 11)):
    return headers(spark, root).where(Scope(None, start, end).predicate())


def filter_outlet(spark, root, outlet: str | None = None):
    o = outlet if outlet is not None else default_outlet(spark, root)
    return headers(spark, root).where(Scope(o).outlet_predicate())


def distinct_keys(spark, root, outlet: str | None = None, start=None, end=None):
    o = outlet if outlet is not None else default_outlet(spark, root)
    return headers(spark, root).where(Scope(o, start, end).predicate()).select("id").distinct()


def detail_lookup(spark, root, outlet: str | None = None, start=None, end=None):
    """One detail document per distinct key of an outlet, from landed responses."""
    keys = distinct_keys(spark, root, outlet, start, end)
    wanted = read_table(spark, root, "order_docs").join(keys.withColumnRenamed("id", "requested_id"), "requested_id", "left_semi")
    d = docs(wanted).where("usable")
    best = (d.groupBy("requested_id").agg(F.max(F.struct("fetched_at", "doc_id")).alias("_b"))
            .select(F.col("requested_id").alias("id"), F.col("_b.doc_id").alias("doc_id")))
    return (keys.join(best, "id", "left")
            .select("id", "doc_id", F.col("doc_id").isNotNull().alias("found")))


def parent_scope_join(spark, root, outlet: str | None = None):
    o = outlet if outlet is not None else default_outlet(spark, root)
    h = header_keys(headers(spark, root)).where(Scope(o).outlet_predicate())
    d = details(spark, root)
    return (d.join(h, d.id == h._num_id, "inner")
            .select(d.id, h.outlet_name, d.order_date))


def parent_semi_anti(spark, root, outlet: str | None = None, start=dt.date(2024, 9, 9), end=dt.date(2024, 9, 11)):
    o = outlet if outlet is not None else default_outlet(spark, root)
    h = header_keys(headers(spark, root)).where(Scope(o, start, end).predicate())
    keys = h.select(F.col("_num_id").alias("id"), F.lit(True).alias("matched")).where("id is not null").distinct()
    return (details(spark, root).select("id").join(keys, "id", "left")
            .select("id", F.coalesce("matched", F.lit(False)).alias("matched")))


def parent_left_join(spark, root):
    h = header_keys(headers(spark, root))
    d = details(spark, root)
    return (d.join(h, d.id == h._num_id, "left")
            .select(d.id, h.outlet_name, h._num_id.isNotNull().alias("has_header")))


def delete_orders(spark, root, outlet: str | None = None, start=dt.date(2024, 9, 9), end=dt.date(2024, 9, 11)):
    """Stored headers that survive a delete of the outlet (None = all) and day window."""
    return headers(spark, root).where(Scope(outlet, start, end).outside()).select("id", "order_date", "outlet_name")


def delete_order_details(spark, root, outlet: str | None = None, start=dt.date(2024, 9, 9), end=dt.date(2024, 9, 11)):
    """Details surviving a delete by their own date; with an outlet, only those with its header go."""
    d = details(spark, root)
    in_window = Scope(None, start, end).predicate("order_date")
    if outlet is None:
        return d.where(~F.coalesce(in_window, F.lit(False))).select("id", "order_date")
    h = header_keys(headers(spark, root)).where(Scope(outlet).outlet_predicate())
    doomed = d.where(in_window).join(h.select(F.col("_num_id").alias("id")), "id", "left_semi").select("id")
    return d.join(doomed, "id", "left_anti").select("id", "order_date")


LEGACY_REPORT = ["id", "sales_order_id", "product_id", "qty", "price", "amount", "famount", "fprice", "note",
                 "modified_time", "products", "order_date", "outlet_name"]


def order_items_legacy(spark, root, outlet: str | None = None, start=None, end=None,
                       unparsed_path: str | None = None) -> DataFrame:
    """Order lines unnested from stored legacy item text; details that do not parse are listed.

    The repaired documents are staged once and feed both the list of
    details that do not parse and the lines.
    """
    wh = Warehouse(spark, run_folder(spark, "order_items_legacy"))
    docs_df = wh.stage("repaired", legacy_documents(spark, root, outlet, start, end, orphans=False).drop("orderitems"))
    (docs_df.where(~F.col("parses") & F.col("repaired").isNotNull())
     .select("detail_id", "order_date", "outlet_name", F.col("repaired").alias("orderitems"))
     .write.mode("append").parquet(unparsed_path or wh.path("unparsed")))
    return legacy_lines(docs_df).select(*LEGACY_REPORT)


def delete_order_items(spark, root, outlet: str | None = None, start=dt.date(2024, 9, 9), end=dt.date(2024, 9, 11)):
    """Lines surviving a delete through their header's date and outlet; orphans survive."""
    lines = legacy_lines(legacy_documents(spark, root))
    doomed = headers(spark, root).where(Scope(outlet, start, end).predicate()).select(F.col("id").alias("sales_order_id"))
    return lines.join(doomed, "sales_order_id", "left_anti").select("id", "sales_order_id")


def repair_json(spark, root):
    d = details(spark, root).where(F.col("orderitems").isNotNull())
    repaired = cleaning.repair_json(F.col("orderitems"))
    out = d.select("id", repaired.alias("repaired")).withColumn("valid", is_json(F.col("repaired")))
    arr = F.when(F.col("valid") & (F.substring(F.ltrim("repaired"), 1, 1) == "["), F.json_array_length("repaired"))
    return out.withColumn("elements", arr)


def literal_to_json(spark, root):
    d = details(spark, root)
    pairs = d.select("id", F.explode(F.array(
        F.struct(F.lit("serve_bys").alias("column_name"), F.col("serve_bys").alias("value")),
        F.struct(F.lit("translogs").alias("column_name"), F.col("translogs").alias("value")))).alias("p"))
    pairs = pairs.select("id", "p.column_name", "p.value")
    conv = literal_struct(F.col("value"))
    return pairs.withColumn("_c", conv).select("id", "column_name", "value", F.col("_c.cleaned").alias("cleaned"),
                                               F.col("_c.valid").alias("valid"))


def unique_key_violations(spark, root):
    """Key values occurring more than once: stored headers plus landed batch, and stored details."""
    batch = typed_headers(page_records(read_table(spark, root, "order_pages"))).select("id", "order_no")
    h = headers(spark, root).select("id", "order_no").unionByName(batch)
    keyed = (h.select(F.lit("close_order.id").alias("check_name"), F.col("id").alias("key_value"))
             .unionByName(h.select(F.lit("close_order.order_no").alias("check_name"), F.col("order_no").alias("key_value")))
             .unionByName(details(spark, root).select(F.lit("close_order_detail.id").alias("check_name"),
                                                      F.col("id").cast("string").alias("key_value"))))
    return (keyed.where(F.col("key_value").isNotNull()).groupBy("check_name", "key_value")
            .agg(F.count("*").alias("occurrences")).where("occurrences > 1"))


def _as_text_pairs(df: DataFrame) -> DataFrame:
    cols = df.columns
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("p")
    ).select("p.column_name", "p.value")


def field_values(spark, root, cap: int = 100) -> DataFrame:
    """Distinct values and counts of each column of stored headers with at most ``cap`` values.

    Columns are unpivoted to (column, value) pairs. A first pass estimates each
    column's distinct count with one HyperLogLog per column (5% error); a
    column estimated above ten times the cap cannot be under it, so only the
    remaining columns are counted exactly, with a map-side combined groupBy.
    """
    pairs = _as_text_pairs(headers(spark, root)).where(F.col("value").isNotNull())
    est = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", 0.05).alias("n"))
    candidates = est.where(F.col("n") <= 10 * cap).select("column_name")
    counts = (pairs.join(F.broadcast(candidates), "column_name", "left_semi")
              .groupBy("column_name", "value").agg(F.count("*").alias("row_count")))
    small = counts.groupBy("column_name").agg(F.count("*").alias("n")).where(F.col("n") <= cap).select("column_name")
    return counts.join(F.broadcast(small), "column_name", "left_semi")


def field_cardinality_approx(spark, root) -> DataFrame:
    """Estimated distinct values per column of stored details (5% error), exact below 200.

    One HyperLogLog per column over unpivoted pairs; columns estimated under
    200 are counted exactly from their (column, value) groups.
    """
    d = details(spark, root)
    pairs = _as_text_pairs(d)
    est = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", 0.05).alias("approx"),
                                           F.count("*").alias("n"))
    low = est.where(F.col("approx") < 200).select("column_name")
    exact = (pairs.where(F.col("value").isNotNull()).join(F.broadcast(low), "column_name", "left_semi")
             .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
             .groupBy("column_name").agg(F.count("*").alias("exact")))
    out = est.join(exact, "column_name", "left")
    return out.select("column_name", F.coalesce("exact", "approx", F.lit(0)).cast("bigint").alias("approx_distinct"),
                      F.col("n").alias("row_count"))


def orphan_audit(spark, root) -> DataFrame:
    h = headers(spark, root).select("id")
    d = details(spark, root).select(F.col("id").cast("string").alias("id"))
    lines = legacy_lines(legacy_documents(spark, root)).select("id", "sales_order_id")
    a = d.join(h, "id", "left_anti").agg(F.count_distinct("id").alias("orphans")).withColumn("relation", F.lit("detail_without_header"))
    b = h.join(d, "id", "left_anti").agg(F.count_distinct("id").alias("orphans")).withColumn("relation", F.lit("header_without_detail"))
    c = (lines.join(h.withColumnRenamed("id", "sales_order_id"), "sales_order_id", "left_anti")
         .agg(F.count_distinct("id").alias("orphans")).withColumn("relation", F.lit("line_without_header")))
    return a.unionByName(b).unionByName(c).select("relation", "orphans")


def order_reconciliation(spark, root) -> DataFrame:
    h = header_keys(headers(spark, root))
    d = details(spark, root).select(F.col("id").alias("_num_id"), F.col("total_amount").alias("detail_total"))
    lines = (legacy_lines(legacy_documents(spark, root)).where(F.col("status") == "A")
             .groupBy("sales_order_id").agg(F.sum("amount").alias("line_amount")))
    j = (h.join(d, "_num_id", "inner").join(lines, h.id == lines.sales_order_id, "left")
         .select("id", F.col("total_amount").alias("header_total"), "detail_total", "line_amount"))
    status = (F.when(F.col("line_amount").isNull(), F.lit("no_lines"))
              .when(F.col("header_total") == F.col("detail_total"), F.lit("ok"))
              .otherwise(F.lit("total_mismatch")))
    return j.withColumn("status", status)


def _declared(df: DataFrame, name: str) -> DataFrame:
    schema = table(name)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                       for f in schema.struct.fields])


def warehouse_scan(spark, root, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored order tables rewritten in their declared schemas, partitioned by outlet and month, with key checks."""
    wh = warehouse or Warehouse(spark, run_folder(spark, "warehouse_scan"))
    h = _declared(headers(spark, root), "close_order")
    hk = header_keys(headers(spark, root)).select("_num_id", F.col("outlet_name").alias("_outlet"))
    d_raw = details(spark, root)
    d = _declared(d_raw, "close_order_detail")
    d = d.join(hk, d.id == hk._num_id, "left").drop("_num_id")
    wh.overwrite("close_order", with_order_partitions(h), ORDER_PARTITIONS)
    wh.overwrite("close_order_detail", with_order_partitions(d.withColumnRenamed("_outlet", "outlet_name")),
                 ORDER_PARTITIONS)
    rows = []
    for name, df, extra in (("stored_orders", headers(spark, root), True), ("stored_order_details", d_raw, False)):
        dup_id = df.groupBy("id").count().where("count > 1").count()
        agg = df.agg(F.count("*").alias("rows"), F.sum(F.col("id").isNull().cast("int")).alias("null_key"),
                     F.sum((F.col("modified_time") == F.lit(cleaning.PLACEHOLDER_DATETIME).cast("timestamp_ntz")).cast("int")).alias("placeholder_time")).first()
        rows += [(name, "rows", agg.rows), (name, "null_key", agg.null_key or 0), (name, "dup_id", dup_id),
                 (name, "placeholder_time", agg.placeholder_time or 0)]
        if extra:
            rows.append((name, "dup_order_no", df.groupBy("order_no").count().where("count > 1").count()))
    return spark.createDataFrame(rows, "table_name string, check_name string, value bigint")


APPEND_REPORT = ["id", "order_no", "order_date", "total_amount", "status", "outlet_name"]


def append_by_name(spark, root, start=dt.date(2024, 9, 9), end=dt.date(2024, 9, 15),
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Append landed header records to the header table by column name.

    A record with a key that is not a declared column fails the whole append,
    which then leaves the table as it was.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "append_by_name"))
    if not wh.exists("close_order"):
        wh.overwrite("close_order", with_order_partitions(stored_headers(spark, root)), ORDER_PARTITIONS)
    landed = read_table(spark, root, "order_pages").where(
        (F.col("window_start") >= F.lit(start)) & (F.col("window_end") <= F.lit(end)))
    recs = page_records(landed)
    declared = F.array(*[F.lit(c) for c in table("close_order").names])
    unknown = recs.where(F.size(F.array_except(F.map_keys("fields"), declared)) > 0).limit(1).count()
    if unknown == 0:
        wh.append("close_order", with_order_partitions(typed_headers(recs).select(*STORED_HEADER)), ORDER_PARTITIONS)
    return wh.read("close_order").select(*APPEND_REPORT)


# Order-line keys whose empty text the legacy procedure turns into null before inserting.
LEGACY_EMPTY_TO_NULL = ("addon_price", "amount", "cost_amount", "cost_price", "discount", "fdiscount", "fprice",
                        "ftotal_weight", "fweight", "loyalty_points", "order_with_serial", "price", "qty",
                        "total_loyalty_points", "famount")


def legacy_value(raw, name: str):
    """An item value as the legacy procedure extracts it, before conversion to the column type."""
    if name in LEGACY_EMPTY_TO_NULL:
        raw = cleaning.blank_to_null(raw)
    if name == "famount":
        raw = F.replace(raw, F.lit("."), F.lit(""))
    if name == "modified_time":
        raw = F.when(raw != cleaning.ZERO_DATETIME, raw)
    return raw


def insert_select(spark, root, warehouse: Warehouse | None = None) -> DataFrame:
    """Append legacy order lines to the order-line table by position and return them.

    Lines of details without a header stay out. One value that doesn't fit its
    column, and nothing lands.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "insert_select"))
    schema = ITEM_COLUMNS
    where = ("order_date", "outlet_name")
    ex = explode_items(legacy_documents(spark, root, orphans=False).where("parses"), "repaired", where)
    raw = [legacy_value(F.col("fields")[f.name], f.name) for f in schema.struct.fields]
    raw[schema.names.index("products")] = nested_null(raw[schema.names.index("products")])
    values = ex.select(*where, F.array(*raw).alias("v"))
    typed = [convert(F.col("v")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.struct.fields)]
    errors = F.lit(False)
    for i, f in enumerate(schema.struct.fields):
        bad = F.col("v")[i].isNotNull() & F.col(f"t.{f.name}").isNull()
        if f.name in schema.lengths:
            bad = bad | F.coalesce(F.length(F.col("v")[i]) > schema.lengths[f.name], F.lit(False))
        errors = errors | bad
    checked = values.select(*where, "v", F.struct(*typed).alias("t")).withColumn("_err", errors)
    staged = wh.stage("orderitem_batch", checked)
    rows = staged.select("t.*", *where, F.lit(None).cast("bigint").alias("doc_id"))
    if staged.where("_err").isEmpty():
        wh.append("close_order_detail_orderitem", with_order_partitions(rows), ORDER_PARTITIONS)
    else:
        rows = rows.limit(0)
    return rows.select("id", "sales_order_id", "qty", "amount")


def _run_window(spark, root, outlet, run_id):
    """A run of the outlet and its window: the given run, or the newest backfill; an outlet without one has none."""
    wanted = F.col("run_kind") == "backfill" if run_id is None else F.col("run_id") == run_id
    row = (read_table(spark, root, "order_pages").where((F.col("outlet_name") == outlet) & wanted)
           .agg(F.max(F.struct("run_id", "window_start", "window_end")).alias("b")).first().b)
    return row or (run_id, None, None)


REPLACE_REPORT = ["id", "order_date", "status", "outlet_name", "timestamp"]


def replace_scope(spark, root, outlet: str | None = None, start=None, end=None, run_id: int | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Replace one outlet's day window of headers with run ``run_id``'s extract.

    The result is the stored rows outside the slice plus the batch (every
    record of the run's pages for the outlet, one per id, the higher page
    winning). It is staged before the tables are overwritten, and details and
    lines are replaced through the old and the new keys. An incomplete extract
    changes nothing.
    """
    o = outlet if outlet is not None else default_outlet(spark, root)
    if run_id is None or start is None or end is None:
        run_id, first, last = _run_window(spark, root, o, run_id)
        start, end = start or first, end or last
    wh = warehouse or Warehouse(spark, run_folder(spark, "replace_scope"))
    landed = wh.stage("parsed_pages", parsed_pages(read_table(spark, root, "order_pages").where(
        (F.col("run_id") == run_id) & (F.col("outlet_name") == o))))
    status = wh.stage("scope_status", scope_status(landed, ORDER_SCOPE).where("complete"))
    if status.limit(1).count() == 0:
        if not wh.exists("close_order"):
            wh.overwrite("close_order", with_order_partitions(stored_headers(spark, root)), ORDER_PARTITIONS)
        wh.drop_staging()
        return wh.read("close_order").select(*REPLACE_REPORT)

    supply = status.select("run_id", "outlet_name", "window_start", "window_end", "scope_time", "last_page",
                           F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    stamp = F.to_timestamp_ntz(run_day(F.col("run_id")).cast("string"))
    out = load_orders(spark, root, supply, False, stamp, wh, landed)
    return out.select(*REPLACE_REPORT)


def scope_diff(spark, root, start=dt.date(2024, 9, 9), end=dt.date(2024, 9, 20)) -> DataFrame:
    """What reloading each outlet and day from its newest complete extract would change."""
    pages = parsed_pages(read_table(spark, root, "order_pages").where(
        (F.col("window_end") >= F.lit(start)) & (F.col("window_start") <= F.lit(end))))
    supply = choose_supply(scope_days(spark, root, pages).where(F.col("day").between(F.lit(start), F.lit(end))))
    landed = supplied_headers(scope_header_rows(spark, root, pages), supply, True, F.lit(None).cast("timestamp_ntz"))
    landed = landed.select("id", "outlet_name", F.to_date("order_date").alias("business_day"),
                           F.col("status").alias("new_status"), F.col("total_amount").alias("new_total"))
    slices = supply.select("outlet_name", F.col("day").alias("business_day"))
    stored = (headers(spark, root).withColumn("business_day", F.to_date("order_date"))
              .join(slices, ["outlet_name", "business_day"], "left_semi")
              .select("id", F.col("outlet_name").alias("s_outlet"), F.col("business_day").alias("s_day"),
                      "status", "total_amount"))
    j = landed.join(stored, "id", "full")
    kind = (F.when(F.col("s_outlet").isNull() & F.col("s_day").isNull(), F.lit("added"))
            .when(F.col("business_day").isNull(), F.lit("removed"))
            .when(~F.col("new_status").eqNullSafe(F.col("status")) | ~F.col("new_total").eqNullSafe(F.col("total_amount")),
                  F.lit("changed"))
            .otherwise(F.lit("same")))
    return j.select(F.coalesce("outlet_name", "s_outlet").alias("outlet_name"),
                    F.coalesce("business_day", "s_day").alias("business_day"), "id", kind.alias("change_kind"))
