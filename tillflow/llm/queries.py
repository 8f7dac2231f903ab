"""Each corpus operator applied to the whole of its table, read from ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (byte_pairs, collocations, fingerprints, likelihood, near_copies, neighbours, packing, pages, personal_data,
                          quality, repeats, subwords, token_counts)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return fingerprints.near_duplicates(_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them."""
    return byte_pairs.round_trip(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that also stand elsewhere."""
    return repeats.digests(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of 4,096 tokens that each piece of each document goes to; near copies are a cluster."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return packing.pack(near_copies.clusters(docs, keep=("doc_id", "source"), lengths=packing.token_counter))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Count tokens and pack documents without near duplicates; texts that differ in letter case at most are one cluster."""
    clustered = docs.select("doc_id", "text", "source", F.xxhash64(F.lower("text")).alias("cluster"))
    return packing.pack(packing.token_lengths(clustered, keep=("doc_id", "source", "cluster")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds emails, addresses, cards, phone numbers and other personal data."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def subword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subword tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log likelihood of every document, learned from those not held out."""
    return likelihood.score_texts(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours, by cosine, of every fiftieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together more often than chance."""
    return collocations.collocations(_table(spark, folder, "documents"))


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Subword count and digests of the subword ids and of the text decoded from them."""
    return subwords.round_trip(_table(spark, folder, "documents"))
