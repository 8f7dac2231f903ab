"""Reports on all orders: what items earn, which guests come back, and who voids more than chance explains.

An order counts once: by its newest usable document or, without one, by its
stored detail. Amounts are summed exactly.
"""

from __future__ import annotations

from math import exp, lgamma, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import try_cast
from tillflow.plans.sales import not_void
from tillflow.sources.landed import latest_usable_docs, read_table

#: The delivery platform's account, which stands for no guest.
PLATFORM = 1
MONEY = "decimal(28,2)"
ITEMS = ("struct<status: string, order_date: string, order_time: string, orderitems: array<struct<status: string, product_id: string, "
         "product_combo_id: string, qty: string, amount: string, cost_price: string, products: array<struct<product_id: string, qty: string>>>>>")


def all_orders(spark: SparkSession, root: str, columns: dict[str, str]) -> DataFrame:
    """The given columns, with their types, of every order; ``outlet_name`` is the document's or the stored header's."""
    fields = "struct<" + ", ".join(f"{name}: string" for name in columns) + ">"
    typed = [try_cast(F.col(f"d.{name}"), kind).alias(name) for name, kind in columns.items()]
    fetched = (latest_usable_docs(read_table(spark, root, "order_docs"))
               .select("requested_id", "outlet_name", F.from_json("data", fields).alias("d")).select("requested_id", "outlet_name", *typed))
    stored = (read_table(spark, root, "stored_order_details").withColumn("requested_id", F.col("id").cast("string"))
              .select("requested_id", *[F.col(name).cast(kind).alias(name) for name, kind in columns.items()]).dropDuplicates(["requested_id"])
              .join(fetched.select("requested_id"), "requested_id", "left_anti"))
    outlets = read_table(spark, root, "stored_orders").groupBy(F.col("id").alias("requested_id")).agg(F.min("outlet_name").alias("outlet_name"))
    return fetched.unionByName(stored.join(outlets, "requested_id", "left"))


def menu_margin(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, sales, cost and margin of each product and bundle per outlet.

    A line without a cost takes the product's latest known one, at any outlet;
    a bundle costs what its components do. Where a cost can't be found, the
    item's cost and margin are null.
    """
    number = lambda value: try_cast(F.trim(value), "decimal(18,2)")
    line = F.col("line")
    lines = (latest_usable_docs(read_table(spark, root, "order_docs")).select("outlet_name", F.from_json("data", ITEMS).alias("d"))
             .select("outlet_name", "d.*").where(not_void())
             .select("outlet_name", "order_date", "order_time", F.explode("orderitems").alias("line"))
             .where(line["status"] == "A")
             .select("outlet_name", "order_date", "order_time", F.when(line["product_combo_id"].isNull(), "product").otherwise("bundle").alias("item_kind"),
                     try_cast(F.coalesce(line["product_combo_id"], line["product_id"]), "bigint").alias("item_id"), number(line["qty"]).alias("qty"),
                     number(line["amount"]).alias("amount"), number(line["cost_price"]).alias("cost_price"), line["products"].alias("products"))
             .where("item_id is not null"))
    known = (lines.where("item_kind = 'product' and cost_price is not null").groupBy(F.col("item_id").alias("part_id"))
             .agg(F.max(F.struct("order_date", "order_time", "cost_price"))["cost_price"].alias("latest")))
    # Every line is made of parts with a cost of their own: a product of itself, a bundle of its components.
    own = F.array(F.struct(F.col("item_id").cast("string").alias("product_id"), F.lit("1").alias("qty")))
    part = F.explode_outer(F.when(F.col("item_kind") == "product", own).otherwise(F.col("products")))
    parts = lines.withColumn("part", part).withColumn("part_id", try_cast(F.col("part.product_id"), "bigint")).join(known, "part_id", "left")
    price = F.when(F.col("item_kind") == "product", F.coalesce("cost_price", "latest")).otherwise(F.col("latest"))
    cost = (F.col("qty") * number(F.col("part.qty"))).cast("decimal(18,2)") * price
    keys = ["outlet_name", "item_kind", "item_id"]
    sums = lines.groupBy(*keys).agg(F.sum("qty").cast("bigint").alias("qty"), F.sum("amount").cast(MONEY).alias("sales"))
    costs = parts.groupBy(*keys).agg(F.when(F.count_if(cost.isNull()) == 0, F.sum(cost)).cast(MONEY).alias("cost"))
    return sums.join(costs, keys).withColumn("margin", (F.col("sales") - F.col("cost")).cast(MONEY))


def guest_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Guests and takings by the week of the guests' first order and the weeks since."""
    orders = (all_orders(spark, root, {"customer_id": "bigint", "order_date": "date", "status": "string", "total_amount": MONEY})
              .where(not_void() & F.col("order_date").isNotNull() & (F.col("customer_id") != PLATFORM))
              .groupBy("customer_id", F.to_date(F.date_trunc("week", "order_date")).alias("week")).agg(F.sum("total_amount").alias("takings")))
    first = orders.groupBy("customer_id").agg(F.min("week").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_guests"))
    weeks = (F.date_diff("week", "cohort") / 7).cast("int").alias("weeks_since")
    return (orders.join(first, "customer_id").groupBy("cohort", weeks)
            .agg(F.count("*").alias("guests"), F.coalesce(F.sum("takings"), F.lit(0)).cast(MONEY).alias("takings"))
            .join(sizes, "cohort").select("cohort", "weeks_since", "guests", "cohort_guests", "takings"))


def at_least(hits: int, tries: int, share: float) -> float:
    """The probability of ``hits`` or more in ``tries`` independent tries that each hit with probability ``share``."""
    if hits <= 0 or share >= 1:
        return 1.0
    upper = hits > tries * share  # add up the side without the bulk, from its largest term outwards
    at, step = (hits, 1) if upper else (hits - 1, -1)
    term = exp(lgamma(tries + 1) - lgamma(at + 1) - lgamma(tries - at + 1) + at * log(share) + (tries - at) * log(1 - share))
    total, odds = 0.0, share / (1 - share)
    while 0 <= at <= tries and total + term != total:
        total += term
        term *= (tries - at) / (at + 1) * odds if upper else at / (tries - at + 1) / odds
        at += step
    return total if upper else 1 - total


@F.pandas_udf(T.DoubleType())
def _chance(voids: pd.Series, orders: pd.Series, share: pd.Series) -> pd.Series:
    return pd.Series([at_least(*row) for row in zip(voids, orders, share)], dtype="float64")


def void_audit(spark: SparkSession, root: str) -> DataFrame:
    """Voided orders of each member of staff, and how likely as many are by the outlet's own share of voids."""
    void = ~not_void()
    staff = (all_orders(spark, root, {"serve_by_name": "string", "status": "string", "total_amount": MONEY}).groupBy("outlet_name", "serve_by_name")
             .agg(F.count("*").alias("orders"), F.count_if(void).alias("voids"),
                  F.coalesce(F.sum(F.when(void, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("void_amount")))
    shares = staff.groupBy(F.col("outlet_name").alias("_outlet")).agg((F.sum("voids") / F.sum("orders")).alias("share"))
    return (staff.join(shares, F.col("outlet_name").eqNullSafe(F.col("_outlet")))
            .select("outlet_name", "serve_by_name", "orders", "voids", "void_amount", _chance("voids", "orders", "share").alias("chance")))
