"""Counting subword tokens with a transducer compiled from a piece vocabulary.

The vocabulary merges neighbouring pieces by score, so the last token of a
prefix's encoding depends only on a short stretch before it. A state holds that
stretch and the tokens that may still be reopened; a transition on one
character carries the change in the number of tokens. States and transitions
are made on first use. Text before and after a word start never merges, a word
being a run of letters or of other signs, so a chunk of text maps any entry
state to one exit state once it holds a word start, and the maps of chunks
compose in any grouping.
"""

from __future__ import annotations

import os
import re
from functools import cache, lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import merge_cuts
from tillflow.llm.texts import map_texts

BLANK = "▁"
#: Letters or other signs, with the blanks before them: no piece of the vocabulary holds more than one such run.
WORD = re.compile(rf"{BLANK}*(?:[^\W\d_²]+|(?:[\W\d_²](?<!{BLANK}))+)|{BLANK}+")
#: Characters per chunk of a long text.
CHUNK = 1 << 16
#: Remembered words, and transitions before the compiled part starts anew; only speed depends on them.
REMEMBERED, COMPILED = 150_000, 300_000


class State(dict):
    """Transitions by character: the next state and the change in tokens, made when first asked for.

    ``tail`` is the longest end of the input that may grow into a longer piece;
    ``lasts[k]`` is the last token of the input before ``tail[k:]`` and
    ``counts[k]`` its number of tokens, less that of the whole input.
    """

    __slots__ = ("machine", "tail", "lasts", "counts")

    def __init__(self, machine: TokenCounter, tail: str, lasts: tuple, counts: tuple) -> None:
        self.machine, self.tail, self.lasts, self.counts = machine, tail, lasts, counts

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = move = self.machine.move(self, char)
        return move


class TokenCounter:
    """Counts tokens as the library does for a BPE model with byte fallback."""

    def __init__(self, pieces: dict[str, float]) -> None:
        if not all(map(WORD.fullmatch, pieces)):
            raise ValueError("a piece goes on past a word's end, so words can't be counted apart")
        self.ranks = {piece: -score for piece, score in pieces.items()}
        self.grows = {piece[:i] for piece in pieces for i in range(1, len(piece))}
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.word = lru_cache(REMEMBERED)(self._word)
        self.restart()

    @classmethod
    def load(cls, path: str) -> TokenCounter:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = (i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        return cls({model.id_to_piece(i): model.get_score(i) for i in plain})

    def restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.made = 0
        self.start = self.state("", (None,), (0,))

    def state(self, *key) -> State:
        return self.states.get(key) or self.states.setdefault(key, State(self, *key))

    def _fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: a sequence is an encoding when all its neighbours do."""
        return merge_cuts(left + right, self.ranks) == [0, len(left), len(left) + len(right)]

    def move(self, state: State, char: str) -> tuple[State, int]:
        self.made += 1
        if char not in self.ranks and char not in self.grows:
            return self.start, len(char.encode())  # falls back to bytes and never merges
        tail = state.tail + char
        for k in range(len(tail)):
            token, last = tail[k:], state.lasts[k]
            if (token in self.ranks or len(token) == 1) and (last is None or self.fits(last, token)):
                break
        count = state.counts[k] + (1 if token in self.ranks else len(token.encode()))
        open_from = next((i for i in range(len(tail)) if tail[i:] in self.grows), len(tail))
        counts = [n - count for n in (*state.counts, count)[open_from:]]
        return self.state(tail[open_from:], (*state.lasts, token)[open_from:], tuple(counts)), count

    def run(self, state: State, text: str) -> tuple[State, int]:
        total = 0
        for char in text:
            state, emitted = state[char]
            total += emitted
        return state, total

    def _word(self, word: str) -> int:
        if self.made > COMPILED:
            self.restart()
        return self.run(self.start, word)[1]

    def chunk(self, text: str) -> tuple[str, int, str]:
        """What a chunk does: its first word, which may go on from before; the tokens of the next; the last, open one.

        A chunk with one word at most is all first word, with -1 for the rest.
        """
        first, *words = WORD.findall(text)
        return (first, sum(map(self.word, words[:-1])), words[-1]) if words else (first, -1, "")

    def compose(self, left: tuple[str, int, str], right: tuple[str, int, str]) -> tuple[str, int, str]:
        """What two neighbouring chunks do together; associative."""
        (head, n, tail), (more, m, end) = left, right
        seam = WORD.findall((head if n < 0 else tail) + more)
        if n < 0:
            head, n = seam.pop(0), 0 if seam or m >= 0 else -1
        if m < 0:
            end = seam.pop() if seam else ""
        return head, n + sum(map(self.word, seam)) + max(m, 0), end

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin, end or special tokens."""
        if not text:
            return 0
        text = BLANK + text.replace(" ", BLANK)
        maps = [self.chunk(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        first, words, last = maps[0]
        return self.word(first) + max(words, 0) + self.word(last)


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter.load(path)


def count_tokens(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), limit: int = 4096,
                 file: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """The columns ``keep``, each whole text's ``n_bytes`` and ``n_tokens``, and whether it is ``over_limit``.

    ``folder`` holds the model file on every executor; without it, the
    environment variable TOKENIZER_DIR names it. A null text counts as empty.
    """
    def load():
        counter = _counter(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        return lambda value: (len(value.encode()), counter.count(value))
    counts = map_texts(docs, text, keep, load, "n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
