"""Byte-level BPE: texts to token ids and back, exactly as the merge rules give them.

A text is cut into pre-tokens and each is encoded by itself. Within one, an
Aho-Corasick pass over its bytes (as Latin-1 characters) finds the longest
token at every place. The encoder takes the longest, and steps back to a
shorter one where two neighbours could not stand side by side after merging.
That question depends on the two tokens alone, so its answers are remembered;
no place is tried twice, and time grows in proportion to the length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.llm.arrow_text import hand_back_memory, small_batches

# Pre-tokens: contractions, words, numbers and symbols with the space before them, then other white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pre-token always starts here, so a long text can be cut at such a place.
BREAK = regex.compile(r"(?<=\p{L}) (?=\p{L})")
RUN = 1 << 20
# Pre-tokens and token pairs that a task remembers before it starts afresh; this bounds memory, not the result.
REMEMBERED = 500_000


def load_ranks(path: str) -> dict[str, int]:
    """Token ids by their bytes, as Latin-1 text, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, lines)}


def merge(ranks: dict[str, int], text: str, parts_left: int = 1) -> list[str]:
    """The merge rules themselves: join the neighbours of lowest rank, leftmost first, while any can be joined."""
    def rank(i: int) -> int:
        return ranks.get(parts[i] + parts[i + 1], len(ranks))

    parts = list(text)
    joined = [rank(i) for i in range(len(parts) - 1)]
    while len(parts) > parts_left and (lowest := min(joined)) < len(ranks):
        i = joined.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del joined[i]
        for j in range(max(i - 1, 0), min(i + 1, len(joined))):
            joined[j] = rank(j)
    return parts


def token_halves(ranks: dict[str, int]) -> dict[str, tuple[str, str]]:
    """The two parts that merging joins last, for every token that it reaches.

    Other tokens stand for a whole pre-token only.
    """
    last = {t: merge(ranks, t, 2) for t in ranks if len(t) > 1}
    if any(len(parts) == 2 and max(ranks[p] for p in parts) > ranks[t] for t, parts in last.items()):
        raise ValueError("a token must rank after the tokens it is merged from")
    return {t: tuple(parts) for t, parts in last.items() if len(parts) == 2}


class _Remembered(dict):
    """Results of a function by its argument, emptied when there are too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.function(key)
        return value


class Encoder:
    """Encodes pre-tokens by backtracking from the longest matches."""

    def __init__(self, ranks: dict[str, int], halves: dict[str, tuple[str, str]], pattern: str = SPLIT):
        self.ranks, self.halves, self.split = ranks, halves, regex.compile(pattern)
        merged = halves.keys() | {t for t in ranks if len(t) == 1}
        self.automaton = ahocorasick.Automaton()
        for token in merged:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in merged), "") for t in merged}
        self.edges = _Remembered(self._edge), _Remembered(lambda token: self._edge(token, 0))
        self.compatible = _Remembered(self._compatible)
        self.packed = _Remembered(self._pack)

    def _edge(self, token: str, side: int = 1) -> list[tuple[str, int]]:
        """Parts at one end of the token as merging goes on, each with the rank of the merge that ends it."""
        out, end = [], len(self.ranks)
        while token:
            out.append((token, end))
            end, token = self.ranks[token], self.halves[token][side] if token in self.halves else ""
        return out[::-1]

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those inside them."""
        left, right = self.edges[0][pair[0]], self.edges[1][pair[1]]
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = left[i], right[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_end and across <= b_end:
                return False
            if a_end <= b_end and i + 1 < len(left):
                i += 1
            elif j + 1 < len(right):
                j += 1
            else:
                return True

    def tokens(self, text: str) -> list[str]:
        """Tokens of one pre-token, given and returned as Latin-1 text."""
        if text in self.ids:
            return [text]
        dead, out, at, token = set(), [], 0, ""
        while at < len(text):
            token = token or next(self.automaton.iter_long(text, at))[1]
            while token and ((out and not self.compatible[out[-1], token]) or at + len(token) in dead):
                token = self.shorter[token]
            if token:
                out.append(token)
                at, token = at + len(token), ""
            else:  # nothing fits after the last token, so no encoding has an end here
                dead.add(at)
                token = out.pop()
                at -= len(token)
        return out

    def _pack(self, piece: str) -> bytes:
        return b"".join([self.ids[t] for t in self.tokens(piece.encode().decode("latin-1"))])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, each as a little-endian unsigned 32-bit integer."""
        out, start = [], 0
        while start < len(text):
            cut = BREAK.search(text, start + RUN)
            stop = cut.start() if cut else len(text)
            out.append(b"".join(map(self.packed.__getitem__, self.split.findall(text, start, stop))))
            start = stop
        return b"".join(out)


def token_ids(ranks_path: str, text: str | Column = "text", pattern: str = SPLIT) -> Column:
    """Token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Special tokens are plain text. A null or empty text has no ids. ``pattern``
    must start a new pre-token at a space between two letters.
    """
    ranks = load_ranks(ranks_path)
    halves = token_halves(ranks)

    @F.arrow_udf("binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, halves, pattern)
        for texts in parts:
            yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())
        del encoder
        hand_back_memory()

    small_batches()
    return encode(F.col(text) if isinstance(text, str) else text)


def token_bytes(ranks_path: str, ids: str | Column) -> Column:
    """The bytes that packed token ids stand for; none for null. An id outside the vocabulary is an error."""
    ranks = load_ranks(ranks_path)

    @F.arrow_udf("binary")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: text.encode("latin-1") for text, rank in ranks.items()}.__getitem__
        for packed in parts:
            yield pa.array([b"".join(map(token, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed], pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
