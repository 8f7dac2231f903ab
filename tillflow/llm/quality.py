"""Rejecting poor documents with a learned decision list.

Each document gets a few counts. From a bounded sample of labelled documents,
sequential covering learns rules one after another: a rule grows by the
threshold that gains most information about rejects, is pruned on documents it
has not seen, and its rejects leave the sample. The list becomes one ordered
Spark condition that is applied to all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.texts import map_texts

SYMBOLS = re.compile(r"[#*$%&|<>]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_upper long, n_digits long, n_marks long, n_distinct long, n_lines long")
#: Labelled documents the rules are learned from at most.
SAMPLE = 20_000


def counts(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated, until = 0, 0
    for i, window in enumerate(windows):
        if often[window] > 1:  # words i to i + 2, less those counted already
            repeated += i + 3 - max(i, until)
            until = i + 3
    joined = "".join(words)
    return (len(words), len(joined), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated,
            sum(map(str.isupper, joined)), sum(map(str.isdigit, joined)), joined.count("!") + joined.count("?"), len(set(words)), len(lines))


def features(frame: DataFrame) -> DataFrame:
    """Shares by word, line or letter, which don't depend on a text's length."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")
    return frame.withColumns({
        "f_words": F.col("n_words").cast("double"), "f_word_length": share("word_chars", "n_words"),
        "f_symbols": share("n_symbols", "n_words"), "f_dup_lines": share("n_dup_lines", "n_lines"),
        "f_repeats": share("n_repeat_words", "n_words"), "f_upper": share("n_upper", "word_chars"),
        "f_digits": share("n_digits", "word_chars"), "f_marks": share("n_marks", "n_words"), "f_distinct": share("n_distinct", "n_words")})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) <= self.threshold


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, reject: np.ndarray, names: list[str], most: int = 4) -> list[Condition]:
    """Add the condition with the largest information gain until only rejects are covered."""
    rule: list[Condition] = []
    while len(rule) < most:
        inside = _covered(rule, rows)
        here, bad = rows[inside], reject[inside]
        if not bad.sum() or bad.all():
            break
        before, best = np.log2(bad.mean()), (1e-9, None)
        for name in names:
            for threshold in np.unique(np.quantile(here[name], np.linspace(0, 1, 65))):
                for above in (True, False):
                    hit = (condition := Condition(name, above, float(threshold))).holds(here)
                    if p := bad[hit].sum():
                        best = max(best, (p * (np.log2(p / hit.sum()) - before), condition), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def learn_rules(rows: pd.DataFrame, reject: np.ndarray, names: list[str], purity: float = 0.97, least: int = 5) -> list[list[Condition]]:
    """An ordered list of conjunctions that reject; none without rejects to learn from.

    A rule stays only if, on the third of the rows held back from growing it,
    at least ``purity`` of what it covers are rejects, and ``least`` rows are.
    """
    rules: list[list[Condition]] = []
    held = np.arange(len(rows)) % 3 == 0
    while reject[~held].any():
        rule = _grow(rows[~held], reject[~held], names)

        def worth(rule: list[Condition]) -> float:
            hit = _covered(rule, rows[held])
            return (2 * reject[held][hit].sum() - hit.sum()) / max(1, hit.sum())
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)
        hit = _covered(rule, rows)
        if hit[held].sum() < least or reject[held & hit].mean() < purity:
            break
        rules.append(rule)
        rows, reject, held = rows[~hit], reject[~hit], held[~hit]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True unless one of the rules, tried in order, rejects the document."""
    kept = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        condition = F.lit(True)
        for part in rule:
            condition &= part.column()
        kept = kept.when(condition, F.lit(False))
    return kept.otherwise(F.lit(True))


#: The rule that no learned verdict overrides.
BASE_FAILED = "(n_words < 50 or 100 * n_repeat_words > 50 * n_words)"


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ("doc_id",),
          sample: int = SAMPLE) -> DataFrame:
    """The columns ``keep``, the counts of every whole text, and whether the document is kept.

    ``labels`` has ``doc_id`` and ``quality`` (0: reject); at most ``sample``
    of them, chosen by a hash of the id, teach the rules. ``base_failed`` marks
    documents under 50 words or with more than half of their words in repeated
    windows of three; they are never kept. A null text has no words. Without
    labels, the base rule alone decides.
    """
    taught = (labels.where("doc_id is not null and quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              .select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality")))
    labelled = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(taught), "_id")  # no more than the sample
    known = features(map_texts(labelled, "_text", ("_id", "_quality"), lambda: counts, COUNTS)).where(f"not {BASE_FAILED}")
    names = [c for c in known.columns if c.startswith("f_")]
    known = known.select("_id", "_quality", *names).toPandas().sort_values(["_id", *names], ignore_index=True)
    rules = learn_rules(known[names], (known["_quality"] == 0).to_numpy(), names)
    judged = features(map_texts(docs, text, keep, lambda: counts, COUNTS))
    return judged.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.expr(BASE_FAILED).alias("base_failed"), (~F.expr(BASE_FAILED) & verdict(rules)).alias("kept"))


def drop_poor(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    whole = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_words"), F.struct(*docs.columns).alias("_row"))
    return judge(whole, labels, "_doc", "_words", ("_row",)).where("kept").select("_row.*")
