"""Removing long repeated passages by suffix order.

A passage counts as repeated if ``length`` bytes in a row also stand somewhere
else. Comparing all suffixes of a corpus at once would move every byte
``length`` times. So each window of ``length`` bytes is first filed under its
anchor, the short string in it with the smallest hash: equal windows have equal
anchors. Neighbouring windows with one anchor travel together as a stretch, and
stretches that are the same string everywhere count as one. Anchors that stand
in one place only are left out before anything moves. Anchors with different
stretches get a suffix array; from the previous and next smaller positions in
suffix order comes each suffix's longest match with an earlier place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import settled

#: Bytes of an anchor, a power of two.
ANCHOR = 32
#: Different stretches of one anchor that one task sorts; more are compared window by window across tasks.
GROUP = 20_000
#: Bits of the map of repeated anchors. When they fill up, more stretches are compared in vain; results stay the same.
BITS = 1 << 27
#: Suffixes sorted at a time, and the bytes of a text that are scanned at a time (their places take 20 bits).
SORTED, SCANNED = 200_000, 1 << 20
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.random.default_rng(8).integers(1, 1 << 62, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    hashes, size = _BYTE[data], 1
    for factor in _STEP:
        if size == length:
            return hashes
        step = min(size, length - size)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) * factor + hashes[step:]
        size += step
    raise ValueError("length is too large")


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each run of windows with the same anchor at the same place; ends include the last window."""
    values = (rolling(data, ANCHOR) >> np.uint64(20) << np.uint64(20)) | np.arange(len(data) - ANCHOR + 1, dtype=np.uint64)
    reach, size = length - ANCHOR + 1, 1
    while size < reach:  # the smallest hash of each window, the leftmost of equal ones
        step = min(size, reach - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return (values[first] >> np.uint64(20)).view(np.int64), first, np.append(first[1:], len(values)) + length - 1


def _parts(data: bytes, length: int) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Place, bytes and stretches of each part of a text; parts overlap, so every window lies in one."""
    for at in range(0, len(data) - length + 1, SCANNED - length + 1):
        part = data[at:at + SCANNED]
        yield at, part, *stretches(np.frombuffer(part, np.uint8), length)


def repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """A map of ``BITS`` bits with those set on which more than one stretch falls."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchor & (BITS - 1) for text in batch["text"] for _, _, anchor, _, _ in _parts(text.as_py().encode(), length)]
            if found:
                slot, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(n > 1)], ["slot", "several"])

    several = (texts.select("text").mapInArrow(run, "slot int, several boolean").groupBy("slot")
               .agg((F.bool_or("several") | (F.count("*") > 1)).alias("several")).where("several"))
    words = several.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _scan(length: int, repeated: np.ndarray):
    """Rows for the stretches of each text whose anchors may stand elsewhere too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                for at, part, anchor, start, end in _parts(text.as_py().encode(), length):
                    slot = anchor.view(np.uint64) & np.uint64(BITS - 1)
                    may = (repeated[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)) > 0
                    anchor, start, end = anchor[may], start[may], end[may]
                    content = [xxhash.xxh3_128_digest(part[a:b]) for a, b in zip(start.tolist(), end.tolist())]
                    same = [pa.repeat(batch[name][row], len(start)) for name in ("doc_id", "key")]
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content, pa.binary()), *same, pa.array(start + at), pa.array(end - start)],
                                                     ["anchor", "content", "doc_id", "key", "start", "size"])
    return run


def windows(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """String, offset, place in the joined text, and hash of every window of the strings."""
    text = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    owner = np.repeat(np.arange(len(strings)), count := sizes - length + 1)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = (np.cumsum(sizes) - sizes)[owner] + offset
    return owner, offset, place, rolling(text, length)[place]


def previous_factors(position: list[int], shared: list[int]) -> tuple[list[int], list[int]]:
    """Length of each suffix's longest match with one at an earlier position, and the rank of that one.

    ``position`` is in suffix order, and ``shared`` says how much each suffix
    shares with the one before it in that order (the first: 0). Of all suffixes
    at earlier positions, the previous or the next one in suffix order shares
    most. Without a match, the length is 0.
    """
    length, source = [0] * len(position), [0] * len(position)
    open_: list[tuple[int, int, int]] = []  # rank, position, match with the entry below, which is the previous smaller position
    for rank, (place, match) in enumerate(zip(position, shared)):
        while open_ and place < open_[-1][1]:  # the next smaller position of the top entry is here
            top, _, before = open_.pop()
            length[top], source[top] = (before, open_[-1][0]) if open_ and before >= match else (match, rank)
            match = min(before, match)
        open_.append((rank, place, match))
    for below, (top, _, before) in zip([(0, 0, 0), *open_], open_):
        length[top], source[top] = before, below[0]
    return length, source


def earlier_matches(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that stand in more than one place: string, offset, and whether an earlier place holds the same.

    Suffixes are compared up to ``length`` bytes. Those whose hash is unique are left out before.
    """
    text = np.frombuffer(b"".join(strings), np.uint8)
    owner, offset, place, hashes = windows(strings, length)
    _, kind, count = np.unique(hashes, return_inverse=True, return_counts=True)
    likely = np.flatnonzero(count[kind] > 1)
    rounds, found = len(likely) // SORTED + 1, [np.empty((3, 0), np.int64)]
    for k in range(rounds):
        here = likely[kind[likely] % rounds == k] if rounds > 1 else likely
        if not len(here):
            continue
        suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[place[here]]
        order = np.argsort(suffixes.view(f"S{length}").ravel(), kind="stable")
        differ = suffixes[order[1:]] != suffixes[order[:-1]]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        here = here[order]
        factor, source = map(np.array, previous_factors(place[here].tolist(), [0, *shared.tolist()]))
        later = factor >= length
        repeated = later.copy()
        repeated[source[later]] = True
        found.append(np.stack([owner[here], offset[here], later])[:, repeated])
    return tuple(np.concatenate(found, axis=1))


_MATCHED = "anchor long, content binary, low int, high int, later_low int, later_high int"


def _match(length: int):
    """First and last repeated window of each stretch, and of those with an earlier match; anchors come whole and in a row."""
    def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows = list({row[:2]: row for row in rows}.values())  # a repeated document brings its stretches twice
        owner, offset, later = earlier_matches([row[2] for row in rows], length)
        edges = []
        for chosen in (np.ones(len(owner), bool), later > 0):
            low, high = np.full(len(rows), 1 << 30), np.full(len(rows), -1)
            np.minimum.at(low, owner[chosen], offset[chosen])
            np.maximum.at(high, owner[chosen], offset[chosen])
            edges += [pa.array(side, pa.int32(), mask=high < 0) for side in (low, high)]
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.binary()), *edges],
                                          ["anchor", "content", "low", "high", "later_low", "later_high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        for batch in batches:
            rows += zip(*(batch[name].to_pylist() for name in ("anchor", "content", "string")))
            whole = next((i for i in range(len(rows), 0, -1) if rows[i - 1][0] != rows[-1][0]), 0)
            if whole:  # the last anchor may go on
                yield found(rows[:whole])
                rows = rows[whole:]
        if rows:
            yield found(rows)
    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                strings = batch["string"].to_pylist()
                owner, offset, _, _ = windows(strings, length)
                hashes = [xxhash.xxh3_128_digest(strings[i][at:at + length]) for i, at in zip(owner.tolist(), offset.tolist())]
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays([*(batch[name].take(owner) for name in ("anchor", "content", "first")), pa.array(offset, pa.int32()), pa.array(hashes, pa.binary())],
                                                 ["anchor", "content", "first", "offset", "window"])
    return run


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, keep_first: bool = False) -> DataFrame:
    """``docs`` with ``_spans``: the byte ranges of each whole text that repeated passages of ``length`` bytes cover.

    A passage repeats if it also starts anywhere else, in the same document or
    another; overlapping places count. With ``keep_first``, the first place, by
    document id and position, is not covered. A null text is empty. Rows that
    are equal in id and text are copies: all their passages repeat, and all of
    them count as first.
    """
    texts = docs.withColumn("_key", F.xxhash64(doc_id, text))
    whole_texts = texts.select(F.col(doc_id).alias("doc_id"), F.col("_key").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    places = (whole_texts.mapInArrow(_scan(length, repeated_anchors(whole_texts, length)), f"anchor long, content binary, doc_id {dict(docs.dtypes)[doc_id]}, key long, start long, size long"))
    place = F.struct("doc_id", "key", "start")
    kinds = places.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.first("size").alias("size"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    known = settled(kinds.join(several, "anchor").where("n > 1 or kinds > 1"))

    # The strings need the columns that the result needs, under the same names: so both joins share one shuffle of the texts.
    wanted = known.where("kinds > 1").select(*[F.col(name).alias(f"_{name}") for name in ("anchor", "content", "kinds", "size", "first")])
    strings = texts.select(doc_id, text, "_key").join(wanted, F.col("_key") == F.col("_first.key")).select(
        F.col("_anchor").alias("anchor"), F.col("_content").alias("content"), F.col("_kinds").alias("kinds"),
        F.struct(F.col(doc_id).alias("doc_id"), F.col("_key").alias("key"), F.col("_first.start").alias("start")).alias("first"),
        F.substring(F.col(text).cast("binary"), F.col("_first.start").cast("int") + 1, F.col("_size").cast("int")).alias("string"))
    sorted_ = (strings.where(F.col("kinds") <= GROUP).drop("kinds").repartition("anchor").sortWithinPartitions("anchor", "first")
               .select("anchor", "content", "string").mapInArrow(_match(length), _MATCHED))
    # Very common anchors: the same comparison by hash, with partial counts in every task.
    first_type = dict(known.dtypes)["first"]
    single = (strings.where(F.col("kinds") > GROUP).select("anchor", "content", "first", "string")
              .mapInArrow(_windows(length), f"anchor long, content binary, first {first_type}, offset int, window binary"))
    shared = single.groupBy("window").agg(F.count("*").alias("n"), F.min("first").alias("earliest")).where("n > 1")
    later = F.when(F.col("first") > F.col("earliest"), F.col("offset"))
    common = single.join(shared, "window").groupBy("anchor", "content").agg(F.min("offset"), F.max("offset"), F.min(later), F.max(later))

    low, high = ("later_low", "later_high") if keep_first else ("low", "high")
    whole = (F.col("n") > 1) & (place != F.col("first") if keep_first else F.lit(True))
    marks = known.join(sorted_.union(common), ["anchor", "content"], "left").where((F.col("n") > 1) | F.col(low).isNotNull())
    spans = (places.join(marks.select("anchor", "content", "n", "first", low, high), ["anchor", "content"])
             .select("key", F.when(whole, F.struct("start", (F.col("start") + F.col("size")).alias("end")))
                     .when(F.col(low).isNotNull(), F.struct((F.col("start") + F.col(low)).alias("start"), (F.col("start") + F.col(high) + length).alias("end"))).alias("span")))
    by_text = spans.where("span is not null").groupBy("key").agg(F.collect_set("span").alias("_spans")).withColumnRenamed("key", "_repeated")
    return texts.join(by_text, F.col("_key") == F.col("_repeated"), "left").drop("_repeated", "_key")


def runs(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _kept(data: bytes, removed: list[tuple[int, int]]) -> list[bytes]:
    edges = [0, *(edge for run in removed for edge in run), len(data)]
    return [data[a:b] for a, b in zip(edges[::2], edges[1::2])]


def digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, keep_first: bool = False) -> DataFrame:
    """What removing repeated passages does to each text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` of the bytes left.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch["text"], batch["_spans"]):
                data, removed = (value.as_py() or "").encode(), runs(spans.as_py())
                rows.append((len(data), sum(b - a for a, b in removed), len(removed), hashlib.sha256(b"".join(_kept(data, removed))).hexdigest()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    found = repeated_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), length=length, keep_first=keep_first)
    return found.mapInArrow(run, f"doc_id {dict(docs.dtypes)[doc_id]}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, keep_first: bool = True) -> DataFrame:
    """``docs`` without their repeated passages; the first copy of each stays.

    A character that a range cuts in two goes with it. Null texts stay null.
    """
    @F.udf("string", useArrow=True)
    def cut(value: str | None, spans: list | None) -> str | None:
        if value is None or not spans:
            return value
        ranges = runs([{"start": s[0], "end": s[1]} for s in spans])
        return "".join(part.decode(errors="ignore") for part in _kept(value.encode(), ranges))
    return repeated_spans(docs, doc_id, text, length, keep_first).withColumn(text, cut(text, "_spans")).select(docs.columns)
