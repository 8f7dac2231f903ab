"""Scoring texts by the likelihood of all their subword segmentations.

A word's likelihood is the sum over every way to build it from the pieces of an
existing vocabulary, added up from left to right in log space. The vocabulary's
own order gives the first weights of the pieces; one pass over the words of the
training texts then weighs each piece by how often it is expected to be used.
After each word a text ends or goes on, so the whole is a probability over texts.
"""

from __future__ import annotations

import math
import os
import sys
from collections import Counter
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import settled

START = "▁"
#: Bytes of text that are scored together, with the words they use.
BLOCK = 16 << 20
#: Words a task counts before it hands its counts on.
HELD = 300_000


@cache
def vocabulary(path: str) -> dict[str, float]:
    """Natural log weights of the model's pieces by their rank, first and later pieces of a word apart; '' ends a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    kept = [START, *(p for p in kept if START not in p[1:]), *(byte(b) for b in range(256))]
    return normalised({p: 1 / (rank + 10) for rank, p in enumerate(dict.fromkeys(kept))} | {"": 0.3})


def byte(value: int) -> str:
    """The piece for a single byte, a name that no word can hold."""
    return f"\n{value:02x}"


def normalised(weights: dict[str, float]) -> dict[str, float]:
    first = sum(w for p, w in weights.items() if p.startswith(START))
    later = sum(w for p, w in weights.items() if not p.startswith(START))
    return {p: math.log(w / (first if p.startswith(START) else later)) for p, w in weights.items()}


Edge = tuple[int, str | tuple[str, ...], float]


class Pieces:
    """Pieces with their log weights, all found in one scan of a word."""

    def __init__(self, logs: dict[str, float]) -> None:
        self.logs, self.scan = logs, ahocorasick.Automaton()
        for piece, weight in logs.items():
            if piece:
                self.scan.add_word(piece, (len(piece), piece, weight))
        self.scan.make_automaton()

    def lattice(self, word: str) -> list[list[Edge]]:
        """By position in a word, the edges that end there: where they start, their piece and its log weight."""
        text = START + word
        into: list[list[Edge]] = [[] for _ in range(len(text) + 1)]
        for last, (length, piece, weight) in self.scan.iter(text):
            into[last + 1].append((last + 1 - length, piece, weight))
        for end, edges in enumerate(into[1:], 1):
            if not edges or edges[-1][0] != end - 1:  # a character that is no piece is made of its bytes
                parts = tuple(map(byte, text[end - 1].encode()))
                edges.append((end - 1, parts, sum(map(self.logs.__getitem__, parts))))
        return into


def log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + math.log(sum([math.exp(x - top) for x in values]))


def forward(into: list[list[Edge]]) -> list[float]:
    """Log likelihood of each prefix over all its segmentations."""
    total = [0.0]
    for edges in into[1:]:
        total.append(log_sum([total[i] + weight for i, _, weight in edges]))
    return total


def expect(word: str, pieces: Pieces, times: float, uses: dict[str, float]) -> None:
    """Add to ``uses`` how often each piece is expected in ``times`` appearances of the word."""
    into = pieces.lattice(word)
    total = forward(into)
    after = [0.0] * len(total)  # share of the segmentations that pass each position
    after[-1] = times
    for j in range(len(into) - 1, 0, -1):
        here, passing = total[j], after[j]
        for i, piece, weight in into[j]:
            share = passing * math.exp(total[i] + weight - here)
            after[i] += share
            for part in (piece,) if isinstance(piece, str) else piece:
                uses[part] = uses.get(part, 0.0) + share
    uses[""] = uses.get("", 0.0) + times


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch and how often training texts use them, 0 for words that only others use."""
    def made(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    counts: Counter = Counter()
    for batch in batches:
        for text, held_out in zip(batch["text"], batch["held_out"]):
            words = (text.as_py() or "").encode().lower().split()
            counts.update(dict.fromkeys(words, 0) if held_out.as_py() else words)
            if len(counts) > HELD:
                yield made(counts)
                counts = Counter()
    yield made(counts)


def _score(end: tuple[int, float, float], texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
    """Scores of a block of texts from the table of the words they use; ``end``: known, base and log of a text's end."""
    place = dict(zip(words["word"], range(len(words))))
    known, base, logs = (words[name].to_numpy() for name in ("n", "base", "log"))
    known, rows = known > 0, []
    for doc_id, held_out, text in zip(texts["doc_id"], texts["held_out"], texts["text"]):
        at = np.array([place[word] for word in text.encode().lower().split()], np.int64)
        rows.append((doc_id, held_out, len(at) + 1, int(known[at].sum()) + end[0], base[at].sum() + end[1], logs[at].sum() + end[2]))
    return pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", file: str = "piece_bpe_32k.model",
                folder: str | None = None, block: int = BLOCK) -> DataFrame:
    """Log10 likelihood of every whole text, learned from six sevenths of the documents.

    Documents whose ``crc32`` of the id modulo 7 is 2 are ``held_out`` from
    learning; a row without an id is not. Tokens are lower-cased words and one
    end per text. ``base_score`` is the add-one unigram score of the same
    tokens, ``n_known`` the tokens seen in training, ``train_tokens`` all
    tokens of training. Null and empty texts hold the end alone.
    """
    path = lambda: os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
    held = F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts = docs.select(F.col(doc_id).alias("doc_id"), held.alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
    counted = settled(texts.select("text", "held_out").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    words, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends, size = texts.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    total, kinds = words + ends, distinct + (ends > 0)

    def expectations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, uses = Pieces(vocabulary(path())), {}
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"]):
                expect(word.as_py().decode(), pieces, n.as_py(), uses)
        yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.float64())], ["piece", "uses"])
    # As many rows as the vocabulary has pieces, whatever the corpus.
    uses = dict(map(tuple, counted.where("n > 0").mapInArrow(expectations, "piece string, uses double").groupBy("piece").sum("uses").collect()))

    stops = (ends + 1) / (total + 2)  # how likely a text is to end after any word

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(normalised({piece: uses.get(piece, 0.0) + 0.01 for piece in vocabulary(path())}))
        each = math.log(1 - stops) + pieces.logs[""]
        for batch in batches:
            base, score = [], []
            for word, n in zip(batch["word"], batch["n"].to_pylist()):
                score.append((each + forward(pieces.lattice(word.as_py().decode()))[-1]) / math.log(10))
                base.append(math.log10((n + 1) / (total + kinds + 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base, pa.float64()), pa.array(score, pa.float64())], ["word", "n", "base", "log"])

    def distinct_words(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        used = set().union(*(value.as_py().encode().lower().split() for value in texts["text"]))
        return pa.table({"block": pa.array([key[0].as_py()] * len(used), pa.int64()), "word": pa.array(used, pa.binary())})

    # Texts are dealt into blocks once, for the words they ask for and for their scores.
    placed = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / block) or 1)))
    asked = placed.groupBy("block").applyInArrow(distinct_words, "block long, word binary")
    answers = asked.join(counted.mapInArrow(weigh, "word binary, n long, base double, log double"), "word")
    end = (int(ends > 0), math.log10((ends + 1) / (total + kinds + 1)), math.log10(stops))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(lambda texts, words: _score(end, texts, words), schema)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
