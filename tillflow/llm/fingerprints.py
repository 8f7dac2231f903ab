"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Two fingerprints within ``bits`` differing bits agree in at least one of
``bits + 1`` blocks, so each is indexed once per block under the pattern it
shares there. Below a pattern, fingerprints stand in Gray order, where
neighbours differ in few bits, and every eight nodes form an upper node that
keeps the bits common to all below it. Two nodes whose common bits already
differ too often are dropped with everything under them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.texts import map_texts, settled

FANOUT = 8
#: Fingerprints under one pattern that one task compares; larger groups are dealt out in pairs of parts.
GROUP = 50_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingles(text: str, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, or of all words if there are fewer."""
    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - width + 1)


def fingerprint(text: str, width: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer; zero for a text without words."""
    hashes = shingles(text, width)
    if not len(hashes):
        return 0
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; a set's root is its smallest member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (above := root[root]).tobytes() != root.tobytes():
            root[:] = above


def linked(group: np.ndarray, codes: np.ndarray, bits: int) -> np.ndarray:
    """For codes in order of group and Gray rank, the first code of each one's set of linked codes, by place."""
    root = np.arange(len(codes))
    for step in range(1, FANOUT + 1):  # neighbours first: they settle most of a dense group
        near = np.flatnonzero((np.bitwise_count(codes[step:] ^ codes[:-step]) <= bits) & (group[step:] == group[:-step]))
        unite(root, near, near + step)
    levels = [(np.arange(len(codes) + 1), codes, ~codes, root, root, group)]
    while len(levels[-1][5]) > len(np.unique(levels[-1][5])):
        _, ones, zeros, low, high, of = levels[-1]
        first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        place = np.arange(len(of)) - np.repeat(first, np.diff(np.append(first, len(of))))
        cut = np.flatnonzero(place % FANOUT == 0)
        levels.append((np.append(cut, len(of)), np.bitwise_and.reduceat(ones, cut), np.bitwise_and.reduceat(zeros, cut),
                       np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut), of[cut]))
    top = np.arange(len(levels[-1][5]))
    waiting, below = [(len(levels) - 1, top, top)], np.arange(FANOUT)
    while waiting:
        level, i, j = waiting.pop()
        if level == 0:
            unite(root, i, j)
            continue
        if len(i) > 4096:
            waiting += [(level, i[k:k + 4096], j[k:k + 4096]) for k in range(0, len(i), 4096)]
            continue
        cut, (_, ones, zeros, low, high, _) = levels[level][0], levels[level - 1]
        shape = (len(i), FANOUT, FANOUT)
        a = np.broadcast_to(cut[i][:, None, None] + below[None, :, None], shape)
        b = np.broadcast_to(cut[j][:, None, None] + below[None, None, :], shape)
        there = (a < cut[i + 1][:, None, None]) & (b < cut[j + 1][:, None, None]) & (a <= b)
        a, b = a[there], b[there]
        differing = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        settled_pair = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        a, b = a[keep := (differing <= bits) & ~settled_pair], b[keep]
        if len(a):
            waiting.append((level - 1, a, b))
    return root


def _links(bits: int):
    """Links within each cell, cells being whole and in a row; a member links to the first of its set."""
    def found(cell: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(codes), cell))
        codes = codes[order]
        root = linked(cell[order], codes, bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(codes[moved].view(np.int64)), pa.array(codes[root[moved]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch["cell"].to_numpy()])
            codes = np.concatenate([codes, batch["print"].to_numpy().view(np.uint64)])
            if len(cells) and (whole := int(np.argmax(cells == cells[-1]))):  # the last cell may go on
                yield found(cells[:whole], codes[:whole])
                cells, codes = cells[whole:], codes[whole:]
        if len(cells):
            yield found(cells, codes)
    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4, bits: int = 4,
                    group: int = GROUP) -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id among documents reachable through links of at most
    ``bits`` differing bits. Texts without words, null ones included, share
    fingerprint zero and are linked like any other. Rows without an id keep a
    null id; a component of such rows alone has no id. Repeated rows stay.
    """
    prints = settled(map_texts(docs, text, (doc_id,), lambda: lambda value: (fingerprint(value, width),), "print long"))
    codes = prints.groupBy("print").agg(F.min(doc_id).alias("least"))
    size, wider = divmod(64, bits + 1)
    blocks, at = [], 0
    for k in range(bits + 1):
        length = size + (k < wider)
        blocks.append(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.col("print"), at)
                               .bitwiseAND(F.lit((1 << length) - 1)).alias("pattern")))
        at += length
    placed = codes.select("print", F.explode(F.array(*blocks)).alias("b")).select("print", "b.*")
    # A pattern with too many codes for one task: every two of its parts meet in a cell of their own.
    large = (placed.groupBy("block", "pattern").count().where(F.col("count") > group)
             .select("block", "pattern", F.ceil(F.col("count") / group).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    cells = (placed.join(large, ["block", "pattern"], "left").fillna(1, ["parts"])
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("print", F.xxhash64("block", "pattern", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(bits), "a long, b long")
    roots = components(links)
    named = codes.join(roots, codes["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "root").select("print", "component_id")
    return prints.join(classes, "print").select(
        doc_id, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4,
                         bits: int = 4) -> DataFrame:
    """The documents with one of each component left: the one with the smallest id.

    Rows with the same id are copies and one of them stays. Rows without an id
    can't be told apart, so all of them stay.
    """
    found = near_duplicates(docs, doc_id, text, width, bits)
    others = found.where(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct()
    row = F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id())
    return docs.join(others, doc_id, "left_anti").withColumn("_row", row).dropDuplicates([doc_id, "_row"]).select(docs.columns)
