"""From raw documents to packed training sequences.

Each stage gets the documents its predecessor kept and returns a table with
the same columns; the last returns where each document's tokens go. ``run``
writes every stage's result to the session's shared folder and reads it again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import fingerprints, personal_data, quality, queries, repeats
from tillflow.session import run_folder


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` set to the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the learned quality rules."""
    return quality.drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return fingerprints.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier place too; the first copy stays."""
    return _measured(repeats.remove_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of each piece of personal data."""
    return _measured(docs.withColumn("text", personal_data.masked(F.col("text"))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = stage(spark, docs, sf_dir)
        written.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(written.schema).parquet(f"{folder}/{number}")
    return docs
