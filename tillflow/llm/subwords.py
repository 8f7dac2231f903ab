"""Subword encoding and decoding for piece vocabularies with byte fallback, by backtracking.

Such a vocabulary's encoder merges neighbouring pieces, best score first, until
none can merge. A sequence of pieces is the result of that exactly when each
pair of neighbours, merged anew by itself, stays as it is. So a word can be
read from left to right: take the longest piece that starts here (one
Aho-Corasick scan of the word finds all of them), then shorter ones, until one
stays apart from the piece before it. If none does, no encoding has a cut here;
the place is marked as failed and the piece before gives way to a shorter one.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from tillflow.llm.byte_pairs import merge_cuts
from tillflow.llm.texts import map_texts
from tillflow.llm.token_counts import BLANK, WORD

#: Remembered words and pairs per worker process, the least recently used go first; only speed depends on it.
REMEMBERED = 200_000


class Subwords:
    """The encoder of one vocabulary: ``pieces`` with id and score, ``fallback`` with the ids of the 256 bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], fallback: list[int]) -> None:
        if not all(map(WORD.fullmatch, pieces)):
            raise ValueError("a piece goes on past a word's end, so words can't be encoded apart")
        self.ranks = {piece: -score for piece, (_, score) in pieces.items()}
        self.fallback = fallback
        self.bytes_of = {number: piece.replace(BLANK, " ").encode() for piece, (number, _) in pieces.items()}
        self.bytes_of |= {number: bytes([value]) for value, number in enumerate(fallback)}
        # Pieces that merging never yields can't be part of an encoding.
        self.ids = {piece: number for piece, (number, _) in pieces.items() if len(merge_cuts(piece, self.ranks)) == 2}
        self.shorter = {piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids or k == 1), "")
                        for piece in self.ids}
        self.scan = ahocorasick.Automaton()
        for piece in self.ids:
            self.scan.add_word(piece[::-1], piece)
        self.scan.make_automaton()
        self.apart = lru_cache(REMEMBERED)(self._apart)
        self.word = lru_cache(REMEMBERED)(self._word)

    @classmethod
    def load(cls, path: str) -> Subwords:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        plain = (i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces come out again when their text is merged anew."""
        return merge_cuts(left + right, self.ranks) == [0, len(left), len(left) + len(right)]

    def cut(self, word: str) -> list[str]:
        """The pieces of a word; characters that no piece holds stand alone."""
        # The word is scanned from its end, so all pieces that start at one place are found at once, the longest first.
        longest = dict(reversed([*self.scan.iter(word[::-1])]))
        last, apart, shorter = len(word) - 1, self.apart, self.shorter
        found, before = [], ""
        failed, at, piece = bytearray(len(word) // 8 + 1), 0, longest.get(last, word[0])
        while at <= last:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not before or apart(before, piece)):
                found.append(before := piece)
                at = end
                piece = longest.get(last - at) or word[at:at + 1]
            elif len(piece) > 1:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                before = found[-1] if found else ""
                at -= len(piece)
        return found

    def _word(self, word: str) -> tuple[int, ...]:
        if (whole := self.ids.get(word)) is not None:
            return (whole,)
        return tuple(chain.from_iterable([self.ids[piece]] if piece in self.ids else map(self.fallback.__getitem__, piece.encode())
                                         for piece in self.cut(word)))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end; an empty text has none."""
        words = WORD.findall(BLANK + text.replace(" ", BLANK)) if text else ()
        return [*chain.from_iterable(map(self.word, words))]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank that encoding puts before it; bytes that are no text give U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@cache
def _encoder(path: str) -> Subwords:
    return Subwords.load(path)


def encode_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), file: str = "piece_bpe_32k.model",
                 folder: str | None = None) -> DataFrame:
    """The columns ``keep`` and the ids of each whole text's subwords, as ``ids``.

    ``folder`` holds the model file on every executor; without it, the
    environment variable TOKENIZER_DIR names it. A null or empty text has no
    ids. Repeated rows are encoded each; other columns play no part.
    """
    def load():
        encoder = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        return lambda value: (encoder.encode(value),)
    return map_texts(docs, text, keep, load, "ids array<int>")


def decode_ids(encoded: DataFrame, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",), file: str = "piece_bpe_32k.model",
               folder: str | None = None) -> DataFrame:
    """The columns ``keep`` and the ``text`` of each row's ids; null or no ids give an empty text."""
    def load():
        encoder = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        return lambda value: (encoder.decode(value),)
    return map_texts(encoded, ids, keep, load, "text string")


def round_trip(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), file: str = "piece_bpe_32k.model",
               folder: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again, and return both as digests.

    Gives ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text), so two corpora can be compared
    without shipping their ids. Null and empty texts have no ids.
    """
    def load():
        encoder = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))

        def digest(value: str) -> tuple[int, str, str]:
            ids = encoder.encode(value)
            return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()
        return digest
    return map_texts(docs, text, keep, load, "n_tokens long, ids_sha256 string, decoded_sha256 string")
