"""Packing documents into training sequences, best fit first.

Documents longer than a sequence are cut into full sequences and a rest.
Pieces are dealt at random into groups of bounded size and packed there,
longest first: open sequences stand in order of the room left, each with
bitmaps of the sources and duplicate clusters it holds. The search starts at the
tightest one with enough room and goes on to the next until neither bitmap
forbids the piece.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import SPLIT, BytePairs
from tillflow.llm.texts import map_texts, settled

#: Pieces that are packed together. The search for room takes time with the square of it.
GROUP = 2_000
#: Runs of white space that the tokenizer's library can't split.
BLANKS = re.compile(r"\s{10000}")


def token_counter(file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Callable[[str], int]:
    """A function that counts the tokens of a text."""
    own = BytePairs.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    library = tiktoken.Encoding(file, pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    return lambda value: len(own.encode(value) if BLANKS.search(value) else library.encode_ordinary(value))


def token_lengths(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), file: str = "byte_bpe_50k.tiktoken",
                  folder: str | None = None) -> DataFrame:
    """The columns ``keep`` and each whole text's ``n_tokens`` in byte-level BPE; none for a null text.

    ``folder`` holds the rank file on every executor; without it, the
    environment variable TOKENIZER_DIR names it.
    """
    def load():
        count = token_counter(file, folder)
        return lambda value: (count(value),)
    return map_texts(docs, text, keep, load, "n_tokens long")


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence and offset for each piece, longest pieces first; sources and clusters are numbers, -1 for none."""
    rooms: list[tuple[int, int]] = []  # room left and number of each open sequence
    held: list[list[int]] = []  # bitmaps of sources and clusters by sequence
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source, cluster = (1 << n if n >= 0 else 0 for n in (sources[i], clusters[i]))
        at = bisect_left(rooms, (lengths[i], -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & source or held[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(held)
            held.append([0, 0])
        held[number][0] |= source
        held[number][1] |= cluster
        placed[i] = number, capacity - room
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], number))
    return placed


def _pack(capacity: int, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "piece"], kind="stable")
    codes = [pd.factorize(rows[name])[0].tolist() for name in ("source", "cluster")]  # -1 for null
    placed = best_fit(rows["length"].tolist(), *codes, capacity)
    group = rows["dealt"].iloc[0]
    return rows.assign(sequence_id=[f"{group}-{n}" for n, _ in placed], offset=[at for _, at in placed])[
        ["sequence_id", "offset", "doc_id", "piece", "start", "length"]]


def pack(docs: DataFrame, capacity: int = 4096, doc_id: str = "doc_id", length: str = "n_tokens", source: str = "source",
         cluster: str = "cluster", group: int = GROUP) -> DataFrame:
    """Where each piece of each document goes: no two of one source or one duplicate cluster share a sequence.

    Returns ``sequence_id``, the ``offset`` in it, ``doc_id``, the ``piece`` of
    the document (from 0), its ``start`` in the document and its ``length``.
    Every token is placed once. Empty documents take no room and give no row;
    a null source or cluster conflicts with nothing. Repeated rows are packed
    each.
    """
    rows = settled(docs.select(F.col(doc_id).alias("doc_id"), F.col(length).cast("long").alias("n"), F.col(source).cast("string").alias("source"),
                               F.col(cluster).cast("string").alias("cluster")).where("n > 0"))  # lengths may be costly to count
    pieces = (rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / capacity).cast("int"))))
              .withColumn("start", F.col("piece").cast("long") * capacity)
              .withColumn("length", F.least(F.lit(capacity), F.col("n") - F.col("start"))))
    full = pieces.where(F.col("length") == capacity).select(
        F.concat_ws("-", F.lit("full"), F.coalesce("doc_id", F.lit("")), "piece", F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), "doc_id", "piece", "start", "length")
    groups = math.ceil(rows.count() / group) or 1
    dealt = pieces.where(F.col("length") < capacity).withColumn("dealt", F.pmod(F.xxhash64("doc_id", "n", F.monotonically_increasing_id()), F.lit(groups)))
    packed = dealt.groupBy("dealt").applyInPandas(
        lambda rows: _pack(capacity, rows), f"sequence_id string, offset long, doc_id {dict(rows.dtypes)['doc_id']}, piece int, start long, length long")
    return packed.union(full)
