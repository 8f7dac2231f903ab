"""Landed API responses: pages of list endpoints and detail documents.

Raw responses are landed once, as they arrive, so every transformation can be
recomputed without calling the source again. Rows landed twice carry the same
``page_id`` / ``doc_id`` and are identical, so one copy per id is kept.
Bodies are parsed once per job with ``from_json`` into string-typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import once
from tillflow.functions.json import RECORD, is_json

ENVELOPE = "struct<data: string, meta: struct<current_page: int, last_page: int, per_page: int, total: int>>"
LIST_ENVELOPE = "struct<data: array<string>, meta: struct<last_page: int>>"
DETAIL_ENVELOPE = "struct<data: string>"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed or stored table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def pages(df: DataFrame) -> DataFrame:
    """Distinct landed pages with validity flags and the parsed envelope.

    Adds ``valid`` (body is one JSON value), ``usable`` (status 200 and valid),
    ``records`` (array<string> of record JSON text, null unless data is an
    array) and ``last_page``.
    """
    if "usable" in df.columns:
        return df
    env = F.from_json("body", LIST_ENVELOPE)
    checked = once(df.dropDuplicates(["page_id"]), valid=is_json(F.col("body")))
    return (once(checked, _env=F.when(F.col("valid"), env))
            .withColumn("usable", (F.col("http_status") == 200) & F.col("valid"))
            .withColumn("records", F.col("_env.data"))
            .withColumn("last_page", F.col("_env.meta.last_page"))
            .drop("_env"))


def parsed_pages(df: DataFrame) -> DataFrame:
    """Pages parsed once, without the raw body, for jobs that read them several times."""
    return pages(df).drop("body")


def usable_pages(df: DataFrame) -> DataFrame:
    """Pages with status 200, a valid body and a data array."""
    return pages(df).where(F.col("usable") & F.col("records").isNotNull())


def page_records(df: DataFrame, keep: tuple = ("page_id", "run_id", "run_kind", "outlet_name", "window_start",
                                                "window_end", "page", "fetched_at")) -> DataFrame:
    """One row per record of each usable page: ``ordinal`` (from 0), ``record`` text and ``fields`` map."""
    cols = [c for c in keep if c in df.columns]
    return (usable_pages(df)
            .select(*cols, F.posexplode("records").alias("ordinal", "record"))
            .withColumn("fields", F.from_json("record", RECORD)))


def record_pairs(records: DataFrame) -> DataFrame:
    """Key/value pairs of record fields: ``page_id, ordinal, field_name, value``."""
    return records.select("page_id", "ordinal", F.explode("fields").alias("field_name", "value"))


def docs(df: DataFrame) -> DataFrame:
    """Distinct landed documents with ``valid``, ``usable`` and ``data`` (object JSON text)."""
    if "usable" in df.columns:
        return df
    return (once(df.dropDuplicates(["doc_id"]), valid=is_json(F.col("body")))
            .withColumn("usable", (F.col("http_status") == 200) & F.col("valid"))
            .withColumn("data", F.when(F.col("valid"), F.from_json("body", DETAIL_ENVELOPE).getField("data"))))


def parsed_docs(df: DataFrame) -> DataFrame:
    """Documents parsed once, without the raw body."""
    return docs(df).drop("body")


def newest(df: DataFrame, keys: list[str], order: tuple = ("fetched_at", "doc_id")) -> DataFrame:
    """The row with the greatest ``order`` tuple per key.

    Written as ``max(struct(...))`` so Spark combines map-side before the
    shuffle; a key with very many copies is reduced per task first.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload if c not in order]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in order]
    cols += [F.col(f"_best._p_{c}").alias(c) for c in payload if c not in order]
    return out.select(*cols)


def latest_usable_docs(df: DataFrame, keys: list[str] | None = None, entity: str | None = None) -> DataFrame:
    """Newest usable document (status 200, valid JSON) per key, by fetched_at then doc_id."""
    d = docs(df)
    if entity is not None:
        d = d.where(F.col("entity") == entity)
    d = d.where("usable").drop("valid", "usable")
    if "body" in d.columns:
        d = d.drop("body")
    return newest(d, keys or ["requested_id"])


def run_day(run_id: Column) -> Column:
    """The run's day: run ids are yyyymmdd times ten plus a kind digit."""
    return F.to_date(F.floor(run_id / 10).cast("string"), "yyyyMMdd")
