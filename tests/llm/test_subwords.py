"""Subword encoding against the vocabulary's own library, on texts made up for the tests."""

import hashlib
import os
import random

import pytest
import sentencepiece

from tillflow.llm import subwords

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PARTS = ["a", "b", "th", "er", "ing", " ", "  ", "\n", "é", "😀", "1", "0", "$", "==", "梦", "　", "<s>", "▁", "\t", "\x00", "é", "ﬁ", "qzx"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(library):
    own, rng = subwords.Subwords.load(MODEL), random.Random(12)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(5000)]
    for text in [*texts, "=" * 20_000, " " * 20_000, "ab" * 20_000, "=-" * 20_000 + "é"]:
        ids = library.encode(text)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)


def test_backtracking_finds_the_merged_encoding():
    # Merging takes "bc" first, so the longest first piece "ab" has to give way.
    own = subwords.Subwords({piece: (n, -float(n)) for n, piece in enumerate(["bc", "ab", "abcd", "a", "b", "c", "d"])}, [*range(100, 356)])
    assert own.cut("abc") == ["a", "bc"] and own.cut("abcd") == ["a", "bc", "d"] and own.cut("abé") == ["ab", "é"]
    assert own.encode("é") == [*(100 + byte for byte in "▁".encode()), 100 + 0xC3, 100 + 0xA9]


def test_odd_rows(spark, library):
    texts = [None, "", " ", "one two", "one two", "x" * 100_000, "<s> é\n"]
    docs = spark.createDataFrame([(n if n else None, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = subwords.encode_texts(docs)
    assert {row.doc_id or 0: row.ids for row in encoded.collect()} == {n: library.encode(text or "") for n, text in enumerate(texts)}
    assert {row.doc_id or 0: row.text for row in subwords.decode_ids(encoded).collect()} == {n: text or "" for n, text in enumerate(texts)}
    for row in subwords.round_trip(docs).collect():
        text = texts[row.doc_id or 0] or ""
        ids = library.encode(text)
        assert row[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert subwords.round_trip(docs.limit(0)).collect() == []
