"""Word sequences that stand together more often than chance, by stripes.

A stripe belongs to a sequence of words, its prefix, and counts the words that
follow it. Stripes add up word by word, so tasks count what they see and Spark
merges the counts; a stripe lies in rows (prefix, word, n), so that of the
commonest prefix is spread over tasks like any other. The empty prefix's stripe
holds the words themselves. From merged stripes come the extensions of a
sequence, the number of places of its parts, and the commonest longer sequence
that contains it.

A sequence is as common as its rarest part at most. So stripes of longer
prefixes only count where both parts, without the last and without the first
word, are common; a bitmap of fixed size tells the tasks which may be.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.texts import settled

#: Signs that end a sequence, all read as line breaks; letters A to Z are read as lower case.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
#: Words a task gathers before it counts them.
HELD = 500_000
#: Bits of the map of common sequences. When they fill up, more rare sequences are counted in vain; results stay the same.
BITS = 1 << 27


def words(text: str) -> list[bytes]:
    """The words of a text, with a line break after each run of words that belong together."""
    found: list[bytes] = []
    for run in text.encode().lower().translate(BREAKS).split(b"\n"):
        if own := run.split():
            found += own
            found.append(b"\n")
    return found


def count(tokens: list[bytes], sizes: range, common: np.ndarray | None) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """For each size, the prefix, last word and number of places of each sequence of so many words.

    With ``common``, sequences of the last size only count if both of their parts may be common.
    """
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    code, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    end = known.index(b"\n").as_py()
    kind = np.where(code == end, -1, code)  # the sequence that starts at each place
    members = np.arange(len(known))[:, None]

    def spelled(columns: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*(known.take(pa.array(column)) for column in columns.T), pa.scalar(b" ", pa.binary()))

    for size in range(1, sizes.stop):
        if size > 1:
            at = np.flatnonzero(kind >= 0)
            at = at[code[at + size - 1] != end]
            if common is not None and size == sizes.stop - 1:
                hashes = np.fromiter((xxhash.xxh64_intdigest(part, 42) for part in spelled(members).to_pylist()), np.uint64, len(members))
                may = common[(hashes & np.uint64(BITS - 1)) >> np.uint64(6)] >> (hashes & np.uint64(63)) & np.uint64(1) > 0
                at = at[may[kind[at]] & may[kind[at + 1]]]
            pairs, found = np.unique(kind[at] * len(known) + code[at + size - 1], return_inverse=True)
            members = np.column_stack([members[pairs // len(known)], pairs % len(known)])
            kind = np.full(len(code), -1)
            kind[at] = found
        if size in sizes:
            places = np.bincount(kind[kind >= 0], minlength=len(members))
            seen = np.flatnonzero(places)
            prefix = spelled(members[seen, :-1]) if size > 1 else pa.repeat(pa.scalar(b"", pa.binary()), len(seen))
            yield prefix, known.take(pa.array(members[seen, -1])), places[seen]


def stripes(docs: DataFrame, text: str, lang: str, sizes: range, common: np.ndarray | None = None) -> DataFrame:
    """Merged stripes (lang, prefix, word, n) of the sequences of the given sizes; the empty prefix and word have all words of a language."""
    def counted(tokens: list[bytes], language: str) -> Iterator[pa.RecordBatch]:
        total = len(tokens) - tokens.count(b"\n")
        for prefix, word, n in [([b""], [b""], [total])] * (sizes.start == 1) + [*count(tokens, sizes, common)]:
            columns = [pa.array(side, pa.binary()).cast(pa.string()) for side in (prefix, word)]
            yield pa.RecordBatch.from_arrays([pa.repeat(language, len(word)), *columns, pa.array(n, pa.int64())], ["lang", "prefix", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for language, value in zip(batch["lang"].to_pylist(), batch["text"]):
                own = words(value.as_py())
                if own:
                    held[language] += own
                    size += len(own)
                if size > HELD:
                    for language, tokens in held.items():
                        yield from counted(tokens, language)
                    held, size = defaultdict(list), 0
        for language, tokens in held.items():
            yield from counted(tokens, language)

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "lang string, prefix string, word string, n long").groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))


def bitmap(sequences: DataFrame) -> np.ndarray:
    """A map of ``BITS`` bits with that of each sequence's hash set, whatever their number."""
    place = F.xxhash64("phrase").bitwiseAND(F.lit(BITS - 1))
    parts = sequences.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
    found = parts.toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def common_sequences(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> DataFrame:
    """Every sequence of up to ``longest`` words with ``least`` places or more, with its stripe's prefix; all words of a language have size 0."""
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    size = lambda most: F.when(F.col("word") == "", 0).when(F.col("prefix") == "", 1).otherwise(most)
    level = lambda sizes, common=None: settled(stripes(docs, text, lang, sizes, common).where((F.col("n") >= least) | (F.col("word") == ""))
                                               .select("lang", "prefix", phrase.alias("phrase"), size(sizes.stop - 1).alias("size"), "n"))
    levels = [level(range(1, 3))]
    for most in range(3, longest + 1):
        levels.append(level(range(most, most + 1), bitmap(levels[-1].where(F.col("size") == most - 1))))
    found = levels[0]
    for more in levels[1:]:
        found = found.union(more)
    return found


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10, share: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more often than chance.

    A phrase has 2 to ``longest`` words and ``least`` places (``a``) or more.
    It is cut in two where its parts, with ``l`` and ``r`` places, explain it
    best; ``score`` is a million times a² / (l r), rounded down, and ``n`` the
    number of the language's words. A phrase goes if a longer one has at least
    ``share`` percent of its places. Ranks follow score, places, then the phrase.

    Null languages are ``und``; null and empty texts have no words. Repeated
    rows count each; other columns play no part. No documents give no rows.
    """
    known = common_sequences(docs, text, lang, longest, least)
    phrases = known.where("size > 1").withColumnRenamed("n", "a")
    places = lambda part, name: known.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = (phrases.select("lang", "phrase", "a", F.split("phrase", " ").alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("first"),
                    F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("rest"))
            .join(places("first", "l"), ["lang", "first"]).join(places("rest", "r"), ["lang", "rest"]))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    squared, chance = (exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")), exact("l") * exact("r")
    scored = (cuts.withColumn("over", squared).withColumn("under", chance).withColumn("score", F.expr("over div under"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = phrases.where("size > 2")
    inside = (longer.select("lang", F.col("prefix").alias("phrase"), "a")
              .union(longer.select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * share))
            .join(known.where("size = 0").select("lang", "n"), "lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
