"""Clusters of texts that share most of their passages, by MinHash.

Each text's set of five-word passages gets ``BANDS`` keys of ``ROWS`` smallest
hashes each, and texts with a common key are linked. Of two texts that share
four fifths of their passages, 98 in 100 pairs are linked directly; at half,
8 in 100. Links join up, so a cluster holds the copies of copies too.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.texts import map_texts, settled

BANDS, ROWS = 20, 8
_STEP = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio
_FACTORS, _OFFSETS = np.random.default_rng(7).integers(0, 1 << 32, (2, BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)


def passages(words: list[bytes], width: int) -> np.ndarray:
    """A 32-bit hash of every run of ``width`` words, or of all words if there are fewer."""
    width = min(width, len(words))
    each = np.fromiter(map(crc32, words), np.uint64, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * _STEP + each[at:at + len(runs)]
    return ((runs ^ (runs >> np.uint64(29))) * _STEP >> np.uint64(32)).astype(np.uint32)


def keys(text: str, width: int = 5) -> tuple[int, list[int]]:
    """A number for the text's words in lower case, and its keys; none for a text without words."""
    words = text.encode().lower().split()
    own = xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63)
    if not words:
        return own, []
    hashes = passages(words, width)
    least = np.minimum.reduce([(hashes[at:at + 1024] * _FACTORS + _OFFSETS).min(axis=1) for at in range(0, len(hashes), 1024)])
    return own, [xxhash.xxh64_intdigest(band.tobytes(), n) - (1 << 63) for n, band in enumerate(least.reshape(BANDS, ROWS))]


def clusters(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
             lengths: Callable[[], Callable[[str], int]] | None = None) -> DataFrame:
    """The columns ``keep`` of every row and the number of its text's ``cluster``.

    With ``lengths``, which is loaded in each task, the rows also get the
    ``n_tokens`` that it counts, in the same pass over the texts. Null, empty and
    blank texts are copies of each other.
    """
    def load():
        count = lengths() if lengths else lambda value: None
        return lambda value: (*keys(value), count(value))
    rows = settled(map_texts(docs, text, keep, load, "_own long, _keys array<long>, n_tokens long"))
    keep = (*keep, "n_tokens") if lengths else keep
    placed = rows.select("_own", F.explode("_keys").alias("key")).distinct()
    first = placed.groupBy("key").agg(F.min("_own").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    links = placed.join(first, "key").where("_own != b").select(F.col("_own").alias("a"), "b").distinct()
    roots = components(links)
    return rows.join(roots, rows["_own"] == roots["node"], "left").select(*keep, F.coalesce("root", "_own").alias("cluster"))
