"""Reports on what was sold: daily takings, products bought together, stock against sales, prices charged, demand to come.

An order counts once, by its newest usable document. Amounts and quantities
are read from the documents as exact decimals, whether written as numbers or
as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions import try_cast
from tillflow.session import run_folder
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources.landed import latest_usable_docs, pages, read_table

AMOUNTS = {"sales": "order_amount", "discounts": "discount_amount", "tax": "tax_amount",
           "service": "service_charge_amount", "takings": "total_amount"}
TAKINGS = "struct<order_date: string, payment_mode_name: string, status: string, {}>".format(
    ", ".join(f"{name}: decimal(28,2)" for name in AMOUNTS.values()))
LINES = ("struct<status: string, order_date: string, order_time: string, orderitems: array<struct<status: string, "
         "product_id: string, product_combo_id: string, qty: decimal(18,2), "
         "products: array<struct<product_id: string, qty: decimal(18,2)>>>>>")
CHARGED = ("struct<status: string, order_date: string, order_time: string, orderitems: array<struct<status: string, "
           "product_id: string, product_variant_id: string, qty: decimal(18,2), price: decimal(18,2)>>>")
PRICED = "struct<id: string, sell_price: decimal(18,2), variants: array<struct<id: string, sell_price: decimal(18,2)>>>"
#: Orders carry the outlets' local time, fetches carry UTC.
LOCAL_HOURS = 7


def not_void(status: str = "status"):
    """True for orders that count as sold, those without a status included."""
    return ~F.col(status).eqNullSafe("X")


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, voids and amounts per outlet, business day and payment mode.

    Orders that have no usable document count by their stored detail, under
    the outlet of their stored header. Void orders add to no amount.
    """
    columns = ["outlet_name", "order_date", "payment_mode_name", "status", *AMOUNTS.values()]
    fetched = (latest_usable_docs(read_table(spark, root, "order_docs"))
               .select("requested_id", "outlet_name", F.from_json("data", TAKINGS).alias("d"))
               .select("requested_id", "outlet_name", "d.*").withColumn("order_date", try_cast("order_date", "date")))
    stored = (read_table(spark, root, "stored_order_details").withColumn("requested_id", F.col("id").cast("string"))
              .select("requested_id", *columns[1:]).dropDuplicates(["requested_id"])
              .join(fetched.select("requested_id"), "requested_id", "left_anti"))
    outlets = (read_table(spark, root, "stored_orders").groupBy(F.col("id").alias("requested_id"))
               .agg(F.min("outlet_name").alias("outlet_name")))
    every = fetched.select(*columns).unionByName(stored.join(outlets, "requested_id", "left").select(*columns))
    sold = not_void()
    return every.groupBy("outlet_name", "order_date", "payment_mode_name").agg(
        F.count_if(sold).alias("orders"), F.count_if(~sold).alias("void_orders"),
        *[F.coalesce(F.sum(F.when(sold, F.col(source))), F.lit(0)).cast("decimal(28,2)").alias(name)
          for name, source in AMOUNTS.items()])


def sold_lines(spark: SparkSession, root: str, schema: str = LINES) -> DataFrame:
    """Orders that are not void, with the array ``lines`` of their active lines."""
    return (latest_usable_docs(read_table(spark, root, "order_docs"))
            .select("requested_id", "outlet_name", F.from_json("data", schema).alias("d"))
            .select("requested_id", "outlet_name", "d.*").where(not_void())
            .withColumn("lines", F.filter("orderitems", lambda line: line["status"] == "A")).drop("orderitems", "status"))


def basket_affinity(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pairs of products in one basket, per outlet, with how much more often than by chance (lift).

    Pairs are made within one order, so their number follows the orders' own
    lengths, and are counted in each task before the shuffle.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "basket_affinity"))
    products = F.array_sort(F.array_distinct(F.array_compact(
        F.transform("lines", lambda line: try_cast(line["product_id"], "bigint")))))
    baskets = wh.stage("baskets", sold_lines(spark, root).select("outlet_name", products.alias("products"))
                       .where(F.size("products") > 0))
    totals = baskets.groupBy("outlet_name").agg(F.count("*").alias("baskets"))
    single = baskets.select("outlet_name", F.explode("products").alias("product")).groupBy("outlet_name", "product").count()
    pairs = (baskets.select("outlet_name", "products", F.posexplode("products").alias("at", "product_a"))
             .select("outlet_name", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("outlet_name", "product_a", "product_b").agg(F.count("*").alias("both")))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF("outlet_name", f"product_{side}", f"baskets_{side}"), ["outlet_name", f"product_{side}"])
    lift = F.col("both").cast("double") * F.col("baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(totals, "outlet_name").select(
        "outlet_name", "product_a", "product_b", "both", "baskets_a", "baskets_b", "baskets", lift.alias("lift"))


def stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each product in every complete run, with when it was counted and the outlet's run before."""
    copies = pages(read_table(spark, root, "stock_pages")).where("usable")
    newest = (copies.groupBy("outlet_name", "run_id", "page")
              .agg(F.max_by(F.struct("last_page", "fetched_at", "records"), F.struct("fetched_at", "page_id")).alias("p"))
              .select("outlet_name", "run_id", "page", "p.*"))
    first = newest.where("page = 1").select("outlet_name", "run_id", F.greatest("last_page", F.lit(1)).alias("n")).where("n is not null")
    runs = (newest.select("outlet_name", "run_id", "page").join(first, ["outlet_name", "run_id"])
            .groupBy("outlet_name", "run_id", "n").agg(F.count_if(F.col("page").between(1, F.col("n"))).alias("there"))
            .where("there = n")
            .withColumn("old_run", F.lag("run_id").over(Window.partitionBy("outlet_name").orderBy("run_id"))))
    record = F.from_json("record", "struct<id: string, stock_qty: decimal(18,2)>")
    return (newest.join(runs, ["outlet_name", "run_id"]).where("page <= n")
            .select("outlet_name", "run_id", "old_run", "page", "fetched_at", F.posexplode("records").alias("at", "record"))
            .withColumn("r", record).withColumn("product_id", try_cast(F.col("r.id"), "bigint")).where("product_id is not null")
            .groupBy("outlet_name", "run_id", "old_run", "product_id")
            .agg(F.max_by(F.struct(F.col("r.stock_qty").alias("qty"), (F.col("fetched_at") + F.expr(f"interval {LOCAL_HOURS} hours")).alias("counted")),
                          F.struct("page", "at")).alias("c"))
            .select("outlet_name", "run_id", "old_run", "product_id", "c.*"))


def quantities_sold(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and local time of each product sold; a bundle sells its components."""
    line = (sold_lines(spark, root)
            .select("outlet_name", try_cast(F.concat_ws(" ", "order_date", "order_time"), "timestamp_ntz").alias("sold_at"),
                    F.explode("lines").alias("line")))
    own = F.array(F.struct(F.col("line.product_id").alias("product_id"), F.lit(1).cast("decimal(18,2)").alias("qty")))
    return (line.withColumn("part", F.explode(F.when(F.col("line.product_combo_id").isNull(), own).otherwise(F.col("line.products"))))
            .select("outlet_name", "sold_at", try_cast(F.col("part.product_id"), "bigint").alias("product_id"),
                    (F.col("line.qty") * F.col("part.qty")).cast("decimal(18,2)").alias("qty")))


def stock_movements(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stock change of each product between consecutive complete runs against what was sold in between.

    Each product has one row of intervals, one for each pair of runs, which
    its sales look up; a product with very many sales can so be split over tasks.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "stock_movements"))
    counts = wh.stage("stock_counts", stock_counts(spark, root))
    old = counts.select("outlet_name", "product_id", F.col("run_id").alias("old_run"), F.col("qty").alias("old_qty"), F.col("counted").alias("since"))
    pairs = (counts.withColumnsRenamed({"run_id": "new_run", "qty": "new_qty", "counted": "until"})
             .join(old, ["outlet_name", "product_id", "old_run"]))
    keys = ["outlet_name", "product_id"]
    intervals = pairs.groupBy(*keys).agg(F.collect_list(F.struct("new_run", "since", "until")).alias("intervals"))
    at = F.col("sold_at")
    sold = (quantities_sold(spark, root).join(intervals, keys)
            .select(*keys, "qty", F.explode(F.filter("intervals", lambda i: (at > i["since"]) & (at <= i["until"]))).alias("i"))
            .groupBy(*keys, F.col("i.new_run").alias("new_run")).agg(F.sum("qty").alias("sold")))
    amount = lambda value, name: value.cast("decimal(18,2)").alias(name)
    quantity = F.coalesce("sold", F.lit(0))
    return pairs.join(sold, [*keys, "new_run"], "left").select(
        *keys, "old_run", "new_run", "old_qty", "new_qty", amount(quantity, "sold_qty"),
        amount(F.col("new_qty") - F.col("old_qty") + quantity, "unexplained_qty"))


def menu_pages(spark: SparkSession, root: str) -> DataFrame:
    """The usable product pages of every complete catalog run, with the local time ``since`` from which the run's prices hold."""
    usable = (pages(read_table(spark, root, "catalog_pages").where("entity = 'products'")).where("usable")
              .select("outlet_name", "run_id", "page", "page_id", "last_page", "fetched_at", "records"))
    runs = ["outlet_name", "run_id"]
    first = (usable.where("page = 1").groupBy(*runs).agg(F.max_by(F.greatest("last_page", F.lit(1)), F.struct("fetched_at", "page_id")).alias("n"))
             .where("n is not null"))
    within = usable.join(first, runs).where("page between 1 and n")
    complete = (within.groupBy(*runs, "n", "page").agg(F.max("fetched_at").alias("fetched"))
                .groupBy(*runs, "n").agg(F.count("*").alias("there"), (F.max("fetched") + F.expr(f"interval {LOCAL_HOURS} hours")).alias("since"))
                .where("there = n").select(*runs, "since"))
    return within.join(complete, runs).select(*runs, "since", "records")


def till_prices(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines sold at another price than the menu's at the time, per outlet, product, variant and catalog run.

    A run's prices hold until the outlet's next complete run; of an item listed
    repeatedly, the highest price counts. ``undercharged`` is what guests paid
    too little. Lines from before the first run or without a menu price are left out.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "till_prices"))
    menu = wh.stage("menu_pages", menu_pages(spark, root))
    number = lambda value: try_cast(value, "bigint")
    item = F.from_json("record", PRICED)
    listed = F.concat(F.array(F.struct(F.lit(False).alias("variant"), F.col("item.id").alias("id"), F.col("item.sell_price").alias("price"))),
                      F.coalesce(F.transform("item.variants", lambda v: F.struct(F.lit(True).alias("variant"), v["id"].alias("id"), v["sell_price"].alias("price"))), F.array()))
    prices = (menu.select("outlet_name", "run_id", F.explode("records").alias("record")).select("outlet_name", "run_id", item.alias("item"))
              .select("outlet_name", "run_id", F.explode(listed).alias("i"))
              .groupBy("outlet_name", "run_id", F.col("i.variant").alias("variant"), number(F.col("i.id")).alias("item_id"))
              .agg(F.max("i.price").alias("menu_price")).where("menu_price is not null"))
    # One row per outlet lists its runs, so each order finds its run before its lines are unfolded.
    runs = menu.groupBy("outlet_name").agg(F.collect_set(F.struct("since", "run_id")).alias("runs"))
    sold_at = try_cast(F.concat_ws(" ", "order_date", "order_time"), "timestamp_ntz")
    lines = (sold_lines(spark, root, CHARGED).withColumn("sold_at", sold_at).join(runs, "outlet_name")
             .withColumn("run_id", F.array_max(F.filter("runs", lambda run: run["since"] <= F.col("sold_at")))["run_id"]).where("run_id is not null")
             .select("outlet_name", "run_id", F.explode("lines").alias("line"))
             .select("outlet_name", "run_id", number(F.col("line.product_id")).alias("product_id"),
                     number(F.col("line.product_variant_id")).alias("product_variant_id"), "line.qty", "line.price").where("product_id is not null")
             .withColumns({"variant": F.col("product_variant_id").isNotNull(), "item_id": F.coalesce("product_variant_id", "product_id")}))
    missing = F.col("qty") * (F.col("menu_price") - F.col("price"))
    return (lines.join(prices, ["outlet_name", "run_id", "variant", "item_id"]).groupBy("outlet_name", "product_id", "product_variant_id", "run_id")
            .agg(F.count("*").alias("lines"), F.count_if(F.col("price") != F.col("menu_price")).alias("wrong_lines"),
                 F.coalesce(F.sum(missing), F.lit(0)).cast("decimal(28,2)").alias("undercharged")))


#: Days after which a day counts half as much for a forecast, and how many weeks of the outlet's overall level are mixed into each weekday's.
HALVED_DAYS = 28
LEVEL_WEEKS = 1


def expected_demand(demand: DataFrame, first: dt.date, days: int) -> DataFrame:
    """Orders expected per outlet on each of ``days`` days from ``first``, learned from the days before it.

    The mean of the same weekday in all weeks, older ones counting less, drawn
    towards the outlet's mean of all days. Only outlets with demand before ``first`` have rows.
    """
    past = demand.where(F.col("day") < F.lit(first))
    weight = lambda days: F.pow(F.lit(0.5), F.floor(days / HALVED_DAYS))
    weighted = F.col("orders") * weight(F.date_diff(F.lit(first), "day") - 1)
    same = [F.sum(F.when(F.weekday("day") == k, weighted).otherwise(0.0)) for k in range(7)]
    age = F.date_diff(F.lit(first), F.min("day"))
    # The weights of all days since the first one, those without orders too.
    span = 2 * HALVED_DAYS * (1 - weight(age)) + age % HALVED_DAYS * weight(age)
    learned = past.groupBy("outlet_name").agg(F.array(*same).alias("by_weekday"), F.sum(weighted).alias("total"), span.alias("span"))
    grid = learned.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))))
    weekly = F.get("by_weekday", F.weekday("day"))
    level = F.col("total") / F.col("span")
    weeks = F.greatest(F.col("span") / 7, F.lit(1.0))
    return grid.select("outlet_name", "day", ((weekly + LEVEL_WEEKS * level) / (weeks + LEVEL_WEEKS)).cast("double").alias("forecast"))


def demand_forecast(spark: SparkSession, root: str, held_out: int = 14, ahead: int = 7,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Forecast orders per outlet and day, beside what came on the last days, which it has not seen.

    The forecast of the coming days, learned from all days, goes to the
    warehouse table ``demand_forecast``.
    """
    wh = warehouse or Warehouse(spark, run_folder(spark, "demand_forecast"))
    demand = wh.stage("demand", read_table(spark, root, "stored_orders").where(not_void())
                      .groupBy("outlet_name", F.to_date("order_date").alias("day")).agg(F.count("*").alias("orders"))
                      .where("outlet_name is not null and day is not null"))
    latest = demand.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    wh.overwrite("demand_forecast", expected_demand(demand, latest + dt.timedelta(days=1), ahead))
    first = latest - dt.timedelta(days=held_out - 1)
    forecast = expected_demand(demand, first, held_out)
    back = (F.floor(F.date_diff("day", F.lit(first)) / 7).cast("int") + 1) * 7
    seen = lambda day, name: demand.select("outlet_name", F.col("day").alias(day), F.col("orders").alias(name))
    return (forecast.withColumn("week_before", F.date_sub("day", back))
            .join(seen("day", "actual"), ["outlet_name", "day"], "left")
            .join(seen("week_before", "naive"), ["outlet_name", "week_before"], "left")
            .select("outlet_name", "day", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                    F.coalesce("naive", F.lit(0)).cast("bigint").alias("naive"), "forecast"))
