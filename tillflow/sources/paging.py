"""Paging of list endpoints: which pages a scan reads and which extracts are complete.

A scope is one extract: a run, an outlet and (for windowed entities) a
business-day window. Page 1 is always read and its ``meta.last_page`` says
how many pages the extract has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.sources.landed import pages

ORDER_SCOPE = ["run_id", "outlet_name", "window_start", "window_end"]
CATALOG_SCOPE = ["run_id", "outlet_name", "entity", "window_start", "window_end"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (catalog scopes have no window)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def scope_status(landed: DataFrame, scope: list[str]) -> DataFrame:
    """Completeness of every scope of landed pages.

    Complete means: usable copies (status 200, valid JSON, data array) exist
    for pages 1..N, N being page 1's ``meta.last_page``, and no usable page
    reports another last page. ``scope_time`` is the latest usable fetch.

    Two aggregations, both combined map-side: first N per scope from page 1,
    then per (scope, page) and per scope the pages present and disagreements.
    Nothing per scope is collected, so a scope with very many pages costs no
    more memory than a small one.
    """
    p = (pages(landed).withColumn("ok", F.col("usable") & F.col("records").isNotNull())
         .select(*scope, "page", "last_page", "fetched_at", "ok"))
    first = (p.where((F.col("page") == 1) & F.col("ok")).groupBy(*scope)
             .agg(F.min("last_page").alias("_n_min"), F.max("last_page").alias("_n_max")))
    all_scopes = p.groupBy(*scope).agg(F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("scope_time"))
    with_n = join_null_safe(p.where("ok"), first, scope, "inner")
    need = F.greatest(F.col("_n_min"), F.lit(1))
    per_page = (with_n.groupBy(*scope, "page", "_n_min")
                .agg(F.max((F.col("last_page").isNotNull() & (F.col("last_page") != F.col("_n_min"))).cast("int"))
                     .alias("_disagree")))
    counted = per_page.groupBy(*scope).agg(
        F.sum(F.when((F.col("page") >= 1) & (F.col("page") <= need), 1).otherwise(0)).alias("_have"),
        F.max("_disagree").alias("_disagree"))
    out = join_null_safe(join_null_safe(all_scopes, first, scope, "left"), counted, scope, "left")
    complete = (F.col("_n_min").isNotNull() & (F.col("_n_min") == F.col("_n_max"))
                & (F.col("_have") == F.greatest(F.col("_n_min"), F.lit(1))) & (F.col("_disagree") == 0))
    return out.select(*scope, F.col("_n_min").alias("last_page"), "scope_time",
                      F.coalesce(complete, F.lit(False)).alias("complete"))


def scope_pages(landed: DataFrame, scope: list[str]) -> DataFrame:
    """The copy of each page a complete read uses: usable, newest fetched_at, pages 1..N."""
    p = pages(landed).where(F.col("usable") & F.col("records").isNotNull())
    best = (p.groupBy(*scope, "page")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("_b"))
            .select(*scope, "page", F.col("_b.page_id").alias("page_id")))
    return p.join(best.select("page_id"), "page_id", "left_semi")


def paged_read(landed: DataFrame, scope: list[str]) -> DataFrame:
    """Pages a sequential scan reads: page 1, then i+1 while i+1 <= the last page page i reported.

    The scan stops at the first page without a usable copy.
    """
    p = (pages(landed).where(F.col("usable") & F.col("records").isNotNull())
         .select(*scope, "page", "page_id", "last_page", F.size("records").alias("records"), "fetched_at"))
    best = (p.groupBy(*scope, "page").agg(F.max(F.struct("fetched_at", "page_id", "last_page", "records")).alias("_b"))
            .select(*scope, "page", "_b.*"))
    w = Window.partitionBy(*scope).orderBy("page")
    step = (F.when(F.col("page") == 1, F.lit(True))
            .otherwise((F.lag("page").over(w) == F.col("page") - 1) & (F.col("page") <= F.lag("last_page").over(w))))
    reached = F.min(F.coalesce(step, F.lit(False)).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (best.withColumn("_read", reached == 1).where("_read")
            .select(*scope, "page", "page_id", "last_page", "records", "fetched_at"))


def join_scopes(pages_df: DataFrame, scopes: DataFrame, keys: list[str]) -> DataFrame:
    """Pages of the given scopes, with the scopes' other columns; keys compare null-safely.

    Catalog scopes have no window, so their window keys are null.
    """
    extra = [c for c in scopes.columns if c not in keys]
    r = scopes.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *extra)
    cond = None
    for k in keys:
        c = pages_df[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return pages_df.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])
