"""Phrases of words that stand together, against plain counts, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillflow.llm import collocations

random.seed(11)
WORDS = ["New", "York", "ÉTÉ", "été", "a", "b", "c", "x\x1cy", "  ", "\t", ".", "\n", "!"]
TEXTS = [" ".join(random.choices(WORDS, weights=[6, 6, 1, 1, 3, 3, 3, 1, 1, 1, 2, 1, 1], k=random.randint(0, 60))) for _ in range(120)]
#: Null and empty texts, a null language, repeated rows, one very long text and a column of a clashing name.
ROWS = [(random.choice(["en", "fr", None]), text, 1) for text in TEXTS] + [("en", TEXTS[0], 1)] * 3 + [("en", None, 1), ("xx", "", 1), ("de", "so so la " * 20_000, 1)]


def plain(rows, longest, least, top):
    """The same phrases, every sequence of words counted in one place."""
    places, totals = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            places[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, counts in places.items():
        common = {words: a for words, a in counts.items() if a >= least and len(words) > 1}
        inside = Counter()
        for words, a in common.items():
            for n in range(2, len(words)):
                for i in range(len(words) - n + 1):
                    inside[words[i:i + n]] = max(inside[words[i:i + n]], a)
        ranked = []
        for words, a in common.items():
            if 100 * inside[words] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (counts[words[:k]] * counts[words[k:]]), k, counts[words[:k]], counts[words[k:]])
                                            for k in range(1, len(words)))
                ranked.append((-score, -a, " ".join(words).encode(), left, right))
        found += [(lang, n, phrase.decode(), -a, left, right, totals[lang], -score)
                  for n, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return found


@pytest.mark.parametrize("longest, held", [(3, 500_000), (3, 500), (4, 500), (2, 500)])
def test_phrases_equal_plain_counts(spark, monkeypatch, longest, held):
    monkeypatch.setattr(collocations, "HELD", held)
    docs = spark.createDataFrame(ROWS, "lang string, text string, n int")
    got = [tuple(row) for row in collocations.collocations(docs, longest=longest, least=5, top=20).collect()]
    want = plain(ROWS, longest, 5, 20)
    assert len(want) > 20 and sorted(got) == sorted(want)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "lang string, text string, n int")
    want = sorted(map(tuple, collocations.collocations(docs).collect()))
    monkeypatch.setattr(collocations, "bitmap", lambda sequences: np.full(collocations.BITS // 64, (1 << 64) - 1, np.uint64))
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == want


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "")], "lang string, text string")
    big = 3_000_000_000_001
    known = spark.createDataFrame([("en", "", "", 0, 5 * big), ("en", "", "a", 1, 2 * big + 1), ("en", "", "b", 1, big + 7), ("en", "a", "a b", 2, big)],
                                  "lang string, prefix string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "common_sequences", lambda *_: known)
    assert [row.score for row in collocations.collocations(docs).collect()] == [10**6 * big * big // ((2 * big + 1) * (big + 7))]
