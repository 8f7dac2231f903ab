"""Byte-level BPE encoding and decoding of whole texts as a tree of joins.

Encoding is a monoid over pieces of text: a piece is halved until a half is a
single token, and two encoded neighbours are joined by encoding a small window
around their seam again. The join holds once the tokens beside the window fit
the tokens inside it: a token sequence is the encoding of its bytes exactly
when each pair of neighbours is the encoding of its own bytes, so nothing
outside the window can change any more. Decoding concatenates token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from array import array
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import regex
from pyspark.sql import DataFrame

from tillflow.llm.texts import map_texts

#: Where texts are cut before merging, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Halving stops at pieces of this many bytes, which are merged at once.
LEAF = 6
#: Longer windows, which only repetitive text needs, are merged by way of a queue.
SCANNED = 64
#: Remembered encodings per worker process, the least recently used go first; only speed depends on it.
REMEMBERED = 300_000
NONE = 1 << 62


def merge_cuts(piece: bytes | str, ranks: dict) -> list[int]:
    """Where tokens begin and end once no neighbours can merge, lowest rank and then leftmost first; for short pieces."""
    rank, cuts = ranks.get, [*range(len(piece) + 1)]
    pairs = [rank(piece[i:i + 2], NONE) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) != NONE:
        i = pairs.index(lowest)
        del pairs[i], cuts[i + 1]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i]:cuts[i + 2]], NONE)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], NONE)
    return cuts


class BytePairs:
    """The encoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = dict(zip(ranks.values(), ranks))
        self.cut = regex.compile(SPLIT)
        self.fits = lru_cache(REMEMBERED // 4)(self._fits)
        self.window = lru_cache(REMEMBERED // 4)(self.merged)
        self.encode_piece = lru_cache(REMEMBERED)(self._encode_piece)

    @classmethod
    def load(cls, path: str) -> BytePairs:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Merge neighbouring tokens, lowest rank first, until none of the pairs is a token."""
        if len(piece) > SCANNED:
            return self.merged_by_queue(piece)
        cuts = merge_cuts(piece, self.ranks)
        return tuple([self.ranks[piece[i:j]] for i, j in pairwise(cuts)])

    def merged_by_queue(self, piece: bytes) -> tuple[int, ...]:
        """The same for long windows, which only repetitive text needs, in n log n steps."""
        rank, size = self.ranks.get, len(piece)
        end, before = [*range(1, size + 1)], [*range(-1, size - 1)]  # of the token that starts here; 0: none does
        queue = [(found, i) for i in range(size - 1) if (found := rank(piece[i:i + 2])) is not None]
        heapify(queue)
        while queue:
            found, i = heappop(queue)
            middle = end[i]
            if not middle or middle == size or rank(piece[i:end[middle]]) != found:
                continue  # one of the two has been merged meanwhile
            end[i], end[middle] = stop, _ = end[middle], 0
            if stop < size:
                before[stop] = i
                if (found := rank(piece[i:end[stop]])) is not None:
                    heappush(queue, (found, i))
            if before[i] >= 0 and (found := rank(piece[before[i]:stop])) is not None:
                heappush(queue, (found, before[i]))
        return tuple(self.ranks[piece[i:stop]] for i, stop in enumerate(end) if stop)

    def _fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        return self.merged(self.bytes_of[left] + self.bytes_of[right]) == (left, right)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring pieces from theirs."""
        if self.fits(left[-1], right[0]):
            return left + right
        reach = 1
        while True:
            window = self.window(b"".join(map(self.bytes_of.__getitem__, left[-reach:] + right[:reach])))
            before, after = left[:-reach], right[reach:]
            if (not before or self.fits(before[-1], window[0])) and (not after or self.fits(window[-1], after[0])):
                return before + window + after
            reach *= 2

    def _encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        if len(piece) <= LEAF:
            return self.merged(piece)
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def encode(self, text: str) -> array:
        """Token ids of a whole text; special tokens are ordinary text."""
        pieces = map(str.encode, self.cut.findall(text))
        return array("I", chain.from_iterable(map(self.encode_piece, pieces)))

    def decode(self, ids: array) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@cache
def _encoder(path: str) -> BytePairs:
    return BytePairs.load(path)


def encode_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """The columns ``keep`` and the token ids of each whole text, as ``ids``.

    ``folder`` holds the rank file on every executor; without it, the
    environment variable TOKENIZER_DIR names it. A null or empty text has no ids.
    """
    def load():
        encoder = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        return lambda value: (encoder.encode(value),)
    return map_texts(docs, text, keep, load, "ids array<int>")


def round_trip(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
               file: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again, and return both as digests.

    Gives ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes), so two
    corpora can be compared without shipping their ids.
    """
    def load():
        encoder = _encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))

        def digest(value: str) -> tuple[int, str, str]:
            ids = encoder.encode(value)
            decoded = encoder.decode(ids)
            if sys.byteorder == "big":
                ids.byteswap()
            return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
        return digest
    return map_texts(docs, text, keep, load, "n_tokens long, ids_sha256 string, decoded_sha256 string")
