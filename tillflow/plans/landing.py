"""Jobs over landed responses: records, value cleaning, audits and paging reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import cleaning, once, try_cast
from tillflow.functions.json import RECORD, numbers_as_text, scalar_text, string_struct
from tillflow.operators.conform import conform, conform_columns, header_rules, to_timestamp
from tillflow.operators.unnest import unnest_json
from tillflow.plans.orders import latest_order_docs
from tillflow.schemas import TABLES, table
from tillflow.session import run_folder
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources.landed import docs, page_records, pages, read_table, record_pairs
from tillflow.sources.paging import ORDER_SCOPE, paged_read

PAIR_COLUMNS = ["page_id", "ordinal", "field_name", "value", "cleaned"]


def order_page_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, ordinal, field_name, value) for every top-level key of every usable list record."""
    return record_pairs(page_records(read_table(spark, root, "order_pages")))


def order_doc_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The same for the data object of each distinct usable order document (doc_id as page_id)."""
    d = docs(read_table(spark, root, "order_docs")).where("usable")
    return d.select(F.col("doc_id").alias("page_id"), F.lit(0).alias("ordinal"),
                    F.explode(F.from_json("data", RECORD)).alias("field_name", "value"))


def item_pairs(spark: SparkSession, root: str, latest_only: bool = True) -> DataFrame:
    """(doc_id, ordinal, field_name, value, present) for the keys of every order item."""
    if latest_only:
        d = latest_order_docs(spark, root).select("doc_id", "data")
    else:
        d = docs(read_table(spark, root, "order_docs")).where("usable").select("doc_id", "data")
    arr = F.from_json(F.from_json("data", RECORD)["orderitems"], "array<string>")
    items = d.select("doc_id", F.posexplode(arr).alias("ordinal", "item"))
    return items.withColumn("fields", F.from_json("item", RECORD))


def strip_currency(spark: SparkSession, root: str) -> DataFrame:
    p = order_page_pairs(spark, root)
    return p.withColumn("cleaned", cleaning.strip_currency(F.col("value"))).select(*PAIR_COLUMNS)


def trim_zero_fraction(spark: SparkSession, root: str) -> DataFrame:
    p = order_page_pairs(spark, root)
    return p.withColumn("cleaned", cleaning.trim_zero_fraction(F.col("value"), F.col("field_name"))).select(*PAIR_COLUMNS)


def fix_zero_datetime(spark: SparkSession, root: str) -> DataFrame:
    p = order_page_pairs(spark, root).unionByName(order_doc_pairs(spark, root))
    return p.withColumn("cleaned", cleaning.fix_zero_datetime(F.col("value"))).select(*PAIR_COLUMNS)


def normalize_flags(spark: SparkSession, root: str) -> DataFrame:
    p = order_page_pairs(spark, root).where(F.col("field_name").isin(*cleaning.FLAG_FIELDS))
    return p.withColumn("cleaned", cleaning.normalize_flag(F.col("value"))).select(*PAIR_COLUMNS)


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Item fields of order documents with the None / '' tokens turned into null."""
    it = item_pairs(spark, root, latest_only=False)
    p = it.select("doc_id", "ordinal", F.explode("fields").alias("key", "value"))
    return p.select("doc_id", "ordinal", F.concat(F.lit("item."), "key").alias("field_name"), "value",
                    cleaning.null_tokens(F.col("value")).alias("cleaned"))


def clean_records(spark: SparkSession, root: str, modes: tuple = ("compat", "safe")) -> DataFrame:
    """Every field of every list record cleaned in each mode."""
    p = order_page_pairs(spark, root)
    out = None
    for mode in modes:
        m = p.select("page_id", "ordinal", "field_name", "value",
                     cleaning.clean_value(F.col("value"), F.col("field_name"), mode).alias("cleaned"),
                     F.lit(mode).alias("mode"))
        out = m if out is None else out.unionByName(m)
    return out


EMPTY_TO_NULL_FIELDS = ["addon_price", "amount", "cost_amount", "cost_price", "discount", "fdiscount", "fprice",
                        "famount", "loyalty_points", "total_loyalty_points", "qty", "price"]


def empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Money and count fields of each item, blank text as null, one row per item and field."""
    it = item_pairs(spark, root)
    names = F.array(*[F.lit(n) for n in EMPTY_TO_NULL_FIELDS])
    p = it.select("doc_id", "ordinal", "fields", F.explode(names).alias("field_name"))
    return p.select("doc_id", "ordinal", "field_name",
                    cleaning.blank_to_null(F.col("fields")[F.col("field_name")]).alias("cleaned"))


def parse_grouped_amount(spark: SparkSession, root: str) -> DataFrame:
    it = item_pairs(spark, root)
    names = F.array(F.lit("fprice"), F.lit("famount"), F.lit("fdiscount"))
    p = it.select("doc_id", "ordinal", "fields", F.explode(names).alias("field_name"))
    return p.select("doc_id", "ordinal", "field_name",
                    cleaning.parse_grouped_amount(F.col("fields")[F.col("field_name")]).alias("amount"))


def business_date(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "order_pages").select("page_id", "fetched_at").dropDuplicates(["page_id"])
    return p.withColumn("business_date", cleaning.business_date(F.col("fetched_at")))


def envelope_records(spark: SparkSession, root: str, *page_columns: str) -> DataFrame:
    """Landed envelopes as records: many rows per list page, one per detail document.

    ``page_columns`` of list pages go along; documents have null there.
    """
    lists = page_records(read_table(spark, root, "order_pages")).select(
        F.lit("list").alias("kind"), F.col("page_id").alias("source_id"), "ordinal", "record", *page_columns)
    d = docs(read_table(spark, root, "order_docs")).where(F.col("usable") & F.col("data").isNotNull())
    details = d.select(F.lit("detail").alias("kind"), F.col("doc_id").alias("source_id"),
                       F.lit(0).alias("ordinal"), F.col("data").alias("record"))
    return lists.unionByName(details, allowMissingColumns=True)


def stamp_lineage(spark: SparkSession, root: str, load_day: dt.date = dt.date(2024, 9, 30)) -> DataFrame:
    """Load date on every record, the page's outlet on list records only."""
    stamp = F.lit(dt.datetime.combine(load_day, dt.time())).cast("timestamp_ntz")
    return envelope_records(spark, root, "outlet_name").select("kind", "source_id", "ordinal", stamp.alias("timestamp"), "outlet_name")


def json_project(spark: SparkSession, root: str) -> DataFrame:
    """Named scalar fields of order documents; objects, arrays, nulls and missing keys give null."""
    d = docs(read_table(spark, root, "order_docs")).where("valid")
    d = d.where(F.col("http_status") == 200).withColumn("v", F.try_parse_json(numbers_as_text(F.col("body"))))
    return d.select("doc_id", *[scalar_text(F.col("v"), f"$.data.{k}").alias(k)
                                for k in ("order_no", "customer_name", "total_amount", "serve_bys")])


def unnest_orderitems(spark: SparkSession, root: str) -> DataFrame:
    d = docs(read_table(spark, root, "order_docs")).where("usable")
    d = d.select("doc_id", F.from_json("data", RECORD)["orderitems"].alias("orderitems"))
    return unnest_json(d, "orderitems", keep=("doc_id",))


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Newest usable document per requested id whose data.id is that id."""
    raw = read_table(spark, root, "order_docs")
    copies = raw.select("requested_id", "doc_id").distinct().groupBy("requested_id").agg(F.count("*").alias("copies"))
    d = docs(raw).where("usable")
    d = d.where(try_cast(F.from_json("data", RECORD)["id"], "decimal(38,0)") == try_cast(F.col("requested_id"), "decimal(38,0)"))
    best = (d.groupBy("requested_id").agg(F.max(F.struct("fetched_at", "doc_id", "run_id")).alias("_b"))
            .select("requested_id", F.col("_b.doc_id").alias("doc_id"), F.col("_b.run_id").alias("run_id"),
                    F.col("_b.fetched_at").alias("fetched_at")))
    return best.join(copies, "requested_id", "left")


def page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status, record count, envelope keys and last page of every landed page."""
    o = read_table(spark, root, "order_pages").withColumn("entity", F.lit("close_order"))
    c = read_table(spark, root, "catalog_pages")
    cols = ["page_id", "entity", "outlet_name", "run_id", "page", "http_status", "body"]
    both = pages(o.select(*cols).unionByName(c.select(*cols)))
    env = F.from_json("body", "struct<data: string, meta: struct<last_page: int>>")
    data = F.when(F.col("valid"), env["data"])
    keys = F.when(F.col("valid"), F.sort_array(F.json_object_keys("body"))).otherwise(F.array().cast("array<string>"))
    return both.select("page_id", "entity", "outlet_name", "run_id", "page", "http_status", "valid",
                       F.when(F.substring(F.ltrim(data), 1, 1) == "[", F.json_array_length(data)).alias("records"),
                       F.coalesce(keys, F.array().cast("array<string>")).alias("keys"),
                       F.when(F.col("valid"), env["meta"]["last_page"]).alias("last_page"))


def paged_scan(spark: SparkSession, root: str) -> DataFrame:
    r = paged_read(read_table(spark, root, "order_pages"), ORDER_SCOPE)
    return r.select("run_id", "outlet_name", "page", "last_page", "records")


def windowed_scan(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 9, 9),
                  end: dt.date = dt.date(2024, 9, 15)) -> DataFrame:
    """Order list records of pages whose window lies in [start, end], by their own order date."""
    landed = read_table(spark, root, "order_pages").where(
        (F.col("window_start") >= F.lit(start)) & (F.col("window_end") <= F.lit(end)))
    recs = page_records(landed)
    day = try_cast(F.substring(F.col("fields")["order_date"], 1, 10), "date")
    return recs.where(day.between(F.lit(start), F.lit(end))).select(
        "page_id", "outlet_name", "run_id", F.col("fields")["id"].alias("id"),
        to_timestamp(F.col("fields")["order_date"]).alias("order_date"))


def union_outlets(spark: SparkSession, root: str, extra_keys: list[str] | None = None) -> DataFrame:
    """All records of all outlets in one table; absent keys are null, duplicates kept.

    The column set is the union of record keys, found with one distinct
    aggregation over the keys (a small, schema-sized result).
    """
    recs = page_records(read_table(spark, root, "order_pages"))
    if extra_keys is None:
        found = recs.select(F.explode(F.map_keys("fields")).alias("k")).distinct().collect()
        extra_keys = sorted(r.k for r in found if r.k not in ("id", "outlet_name", "run_id", "page_id"))
    return recs.select("outlet_name", "run_id", "page_id", F.col("fields")["id"].alias("id"),
                       *[F.col("fields")[k].alias(k) for k in extra_keys])


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """union_outlets rows converted by name to the 35 declared close-order columns."""
    rows = union_outlets(spark, root)
    names = [c for c in rows.columns if c not in ("run_id", "page_id")]
    as_map = F.map_from_arrays(F.array(*[F.lit(c) for c in names]), F.array(*[F.col(c).cast("string") for c in names]))
    return conform(rows.withColumn("fields", as_map), "close_order")


def _too_long(schema, fields) -> list:
    return [F.length(fields[c]) > n for c, n in schema.lengths.items()]


def header_reasons(records: DataFrame) -> DataFrame:
    """Reasons a typed header record is refused: null key, text too long, bad value, unknown column."""
    schema = table("close_order")
    parsed = once(records, _source=F.from_json("record", string_struct(schema.names)))
    typed = parsed.withColumn("typed", F.struct(*conform_columns(F.col("_source"), schema, header_rules()))).drop("_source")
    fields = F.col("fields")
    raw = {c: fields[c] for c in schema.names}
    raw["outlet_name"] = F.col("outlet_name")
    too_long = F.lit(False)
    for c, n in schema.lengths.items():
        too_long = too_long | F.coalesce(F.length(raw[c]) > n, F.lit(False))
    bad = F.lit(False)
    for c in schema.names:
        if c in ("outlet_name", "timestamp") or schema.type_of(c).simpleString() == "string":
            continue
        zero = raw[c].isin(cleaning.ZERO_DATETIME, cleaning.ZERO_DATE)
        bad = bad | (raw[c].isNotNull() & F.col(f"typed.{c}").isNull() & ~zero)
    declared = F.array(*[F.lit(c) for c in schema.names])
    unknown = F.size(F.array_except(F.map_keys(fields), declared)) > 0
    null_key = F.col("typed.id").isNull() | F.col("typed.order_no").isNull()
    reasons = F.array_compact(F.array(
        F.when(null_key, F.lit("null_key")), F.when(too_long, F.lit("too_long")),
        F.when(bad, F.lit("bad_value")), F.when(unknown, F.lit("unknown_column"))))
    return typed.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def reject_invalid_rows(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Split header records into valid and rejected; rejected rows go to a quarantine table."""
    recs = page_records(read_table(spark, root, "order_pages"))
    wh = Warehouse(spark, run_folder(spark, "reject_invalid_rows"))
    checked = wh.stage("checked", header_reasons(recs).select("page_id", "ordinal", F.col("typed.id").alias("id"), "reasons", "valid",
                                                              "record", "outlet_name", "run_id"))
    checked.where(~F.col("valid")).write.mode("append").parquet(quarantine or wh.path("quarantine"))
    return checked.select("page_id", "ordinal", "id", "reasons", "valid")


DECLARED_ENTITY_TABLE = {"close_order": "close_order", "products": "products", "products_combo": "products_combo"}


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Record keys seen per entity and run, against each entity's declared columns."""
    o = read_table(spark, root, "order_pages").withColumn("entity", F.lit("close_order"))
    c = read_table(spark, root, "catalog_pages")
    cols = ["page_id", "entity", "outlet_name", "run_id", "page", "http_status", "body", "fetched_at"]
    recs = page_records(o.select(*cols).unionByName(c.select(*cols)), keep=("page_id", "entity", "run_id"))
    keys = recs.select("entity", "run_id", F.explode(F.map_keys("fields")).alias("key_name"))
    counted = keys.groupBy("entity", "run_id", "key_name").agg(F.count("*").alias("records"))
    declared_rows = [(e, k) for e, t in DECLARED_ENTITY_TABLE.items() for k in TABLES[t].names]
    declared = spark.createDataFrame(declared_rows, "entity string, key_name string").withColumn("declared", F.lit(True))
    first = counted.groupBy("entity", "key_name").agg(F.min("run_id").alias("first_seen"))
    return (counted.join(F.broadcast(declared), ["entity", "key_name"], "left")
            .join(first, ["entity", "key_name"], "left")
            .select("entity", "run_id", "key_name", "records", F.coalesce("declared", F.lit(False)).alias("declared"),
                    "first_seen"))


def isolate_failed_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Per run, outlet and window: whether the order extract is complete, pages and documents included."""
    landed = read_table(spark, root, "order_pages")
    p = pages(landed).withColumn("ok", F.col("usable") & F.col("records").isNotNull())
    first = p.where((F.col("page") == 1) & F.col("ok")).groupBy(*ORDER_SCOPE).agg(
        F.max(F.struct("fetched_at", "page_id", "last_page")).alias("_b"))
    per_page = p.groupBy(*ORDER_SCOPE, "page").agg(F.max(F.col("ok").cast("int")).alias("page_ok"))
    pages_agg = per_page.groupBy(*ORDER_SCOPE).agg(
        F.sum("page_ok").cast("int").alias("pages_ok"),
        F.sum(1 - F.col("page_ok")).cast("int").alias("failed_pages"))
    d = docs(read_table(spark, root, "order_docs"))
    per_doc = d.groupBy("run_id", "outlet_name", "requested_id").agg(F.max(F.col("usable").cast("int")).alias("u"))
    docs_failed = per_doc.groupBy("run_id", "outlet_name").agg(F.sum(1 - F.col("u")).cast("int").alias("docs_failed"))
    expected_n = first.select(*ORDER_SCOPE, F.col("_b.last_page").alias("_n"))
    disagree = (p.where("ok").join(expected_n, ORDER_SCOPE, "inner").groupBy(*ORDER_SCOPE)
                .agg(F.max((F.col("last_page") != F.col("_n")).cast("int")).alias("_disagree")))
    scopes = landed.select(*ORDER_SCOPE).distinct()
    out = (scopes.join(first, ORDER_SCOPE, "left").join(pages_agg, ORDER_SCOPE, "left")
           .join(disagree, ORDER_SCOPE, "left").join(docs_failed, ["run_id", "outlet_name"], "left"))
    expected = F.col("_b.last_page")
    agreed = F.coalesce(F.col("_disagree"), F.lit(0)) == 0
    docs_bad = F.coalesce(F.col("docs_failed"), F.lit(0))
    ok = expected.isNotNull() & (F.col("pages_ok") == expected) & agreed & (docs_bad == 0)
    return out.select(*ORDER_SCOPE, expected.alias("pages_expected"), "pages_ok", "failed_pages",
                      docs_bad.alias("docs_failed"), F.coalesce(ok, F.lit(False)).alias("ok"))


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Orders first seen in an extract later than the daily run of their business day."""
    recs = page_records(read_table(spark, root, "order_pages"))
    r = recs.select(F.col("fields")["id"].alias("id"), "outlet_name", "run_id", "run_kind", "window_start",
                    "window_end", "fetched_at", to_timestamp(F.col("fields")["order_date"]).alias("order_ts"))
    r = r.withColumn("business_day", F.to_date("order_ts"))
    in_daily = ((F.col("run_kind") == "daily") & (F.col("window_start") == F.col("business_day"))
                & (F.col("window_end") == F.col("business_day")))
    return (r.groupBy("id").agg(
        F.min_by("outlet_name", F.struct("fetched_at", "run_id")).alias("outlet_name"),
        F.min_by("business_day", F.struct("fetched_at", "run_id")).alias("business_day"),
        F.min_by("run_id", F.struct("fetched_at", "run_id")).alias("first_run"),
        (~F.max(in_daily)).alias("late"),
        F.min_by(F.hour("order_ts"), F.struct("fetched_at", "run_id")).alias("order_hour")))
