"""Aligning the tokens of two tokenizers over the same bytes.

Where a token of each ends at the same byte, a group closes; tokens of one group
cover the same bytes. A byte range of a document gives a fragment: the tokens
before its first common end (open, since their group may have begun earlier),
closed groups, and the tokens after its last common end. Fragments join
associatively, so a long document's ranges are aligned in separate tasks and
put together in a tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cairn.llm.arrow_text import hand_back_memory, slices, small_batches
from cairn.session import cut_lineage

# No token of either tokenizer reaches across a single space between two other characters.
BORDER = re.compile(r"(?<=\S) (?=\S)")
RANGE_BYTES = 1 << 16
FAN_IN = 16
ENCODED = 1 << 16
LISTS = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
NAMES = ["a_ids", "b_ids", "a_sizes", "b_sizes"]


class Fragment(NamedTuple):
    """Token ids of a byte range and how many of them each group holds.

    The first and last sizes are those of the open ends. A range without a
    common end has one size only.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


EMPTY = Fragment(*(np.array(x, np.int32) for x in ([], [], [0], [0])))


def fragment(a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a range from its tokens and the bytes where they end."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    sizes = (np.diff(np.searchsorted(ends, common, "right"), prepend=0, append=len(ends)).astype(np.int32) for ends in (a_ends, b_ends))
    return Fragment(a_ids, b_ids, *sizes)


def join(left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """The fragment of two neighbouring ranges; none if either could not be aligned."""
    if left is None or right is None:
        return None
    sizes = (np.concatenate([x[:-1], x[-1:] + y[:1], y[1:]]) for x, y in ((left.a_sizes, right.a_sizes), (left.b_sizes, right.b_sizes)))
    return Fragment(np.concatenate([left.a_ids, right.a_ids]), np.concatenate([left.b_ids, right.b_ids]), *sizes)


def byte_ranges(text: str, width: int) -> Iterator[tuple[int, int, str]]:
    """``(start, stop, part)`` for every byte range of the text with a space before it.

    ``part`` is the range widened to whole words; start and stop count from its own beginning.
    """
    words = BORDER.split(text)
    ends = np.cumsum([1 + len(w.encode()) for w in words])
    borders = np.arange(width, ends[-1], width)
    # A word that reaches across several borders keeps the first, so that none is encoded more than twice.
    borders = borders[np.unique(np.searchsorted(ends, borders, "right"), return_index=True)[1]]
    for start, stop in zip([0, *borders], [*borders, ends[-1]]):
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        before = ends[first - 1] if first else 0
        yield int(start - before), int(stop - before), " ".join(words[first:last + 1])


def _gather(offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the items of each coded list, one list after the other, and where each list ends."""
    sizes = np.diff(offsets)[codes]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[codes] - ends + sizes, sizes), ends


class Aligner:
    """Both tokenizers, applied to distinct words."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        # Byte-level BPE writes bytes as characters: printable ones stand for themselves, the others follow from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.a_bytes = [bytes(byte_of.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.lengths = [np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes)]

    def _encode(self, words: list[str]) -> list[tuple[list[int], list[int], int, bool]]:
        """``(a_ids, b_ids, words, same bytes)`` for runs of the words; one that a tokenizer changes stands alone."""
        text = " ".join(words)
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text, num_threads=1)
        whole = b" " + text.encode()
        if whole == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]):
            return [(a, b, len(words), True)]
        if len(words) == 1:
            return [([], [], 1, False)]
        half = len(words) // 2
        return self._encode(words[:half]) + self._encode(words[half:])

    def words(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both tokenizers for each word in turn, the places where words begin in them, and which words have any."""
        sizes = np.array([1 + len(w.encode()) for w in words])
        # White space at the end of a text would meet the space before the next word, so such a word stands alone.
        spaced = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words])
        borders = np.diff(np.cumsum(sizes) // ENCODED) > 0
        borders |= spaced[1:] | spaced[:-1]
        runs, at = [], 0
        for stop in [*(np.flatnonzero(borders) + 1).tolist(), len(words)]:
            runs += self._encode(words[at:stop])
            at = stop
        good = np.repeat([r[3] for r in runs], [r[2] for r in runs])
        ends = np.cumsum(np.where(good, sizes, 0))
        ids = [np.array([i for r in runs for i in r[side]], np.int32) for side in (0, 1)]
        starts = [np.concatenate([[0], np.searchsorted(np.cumsum(length[x]), ends, "right")]) for length, x in zip(self.lengths, ids)]
        return ids, starts, good

    def fragments(self, texts: list[str], ranges: list[tuple[int, int | None]]) -> Iterator[Fragment | None]:
        """The fragment of each text's byte range; none for a text whose bytes a tokenizer changes, nor for an empty one."""
        split = [BORDER.split(t) if t else [] for t in texts]
        coded = pa.array([w for words in split for w in words], pa.large_string()).dictionary_encode()
        if not len(coded):
            yield from [None] * len(texts)
            return
        codes, last = coded.indices.to_numpy(), np.cumsum([len(words) for words in split])
        ids, starts, good = self.words(coded.dictionary.to_pylist())
        sides = []
        for side in (0, 1):
            places, ends = _gather(starts[side], codes)
            taken = ids[side][places]
            sides.append((taken, np.cumsum(self.lengths[side][taken]), np.concatenate([[0], ends])))
        wrong = np.concatenate([[0], np.cumsum(~good[codes])])
        for first, stop, (low, high) in zip([0, *last[:-1]], last, ranges):
            if first == stop or wrong[stop] > wrong[first]:
                yield None
                continue
            parts = []
            for taken, ends, offsets in sides:
                i, j = offsets[first], offsets[stop]
                own = ends[i:j] - (ends[i - 1] if i else 0)
                inside = slice(np.searchsorted(own, low, "right"), None if high is None else np.searchsorted(own, high, "right"))
                parts += [taken[i:j][inside], own[inside]]
            yield fragment(*parts)


def _lists(fragments: list[Fragment | None]) -> list[pa.Array]:
    return [pa.array([None if f is None else f[i] for f in fragments], pa.list_(pa.int32())) for i in range(4)]


def _closed(f: Fragment | None) -> Fragment:
    """A whole document's fragment, whose first group begins and whose last group ends with it."""
    return EMPTY._replace(a_sizes=EMPTY.a_ids, b_sizes=EMPTY.b_ids) if f is None else f._replace(a_sizes=f.a_sizes[:-1], b_sizes=f.b_sizes[:-1])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(id_col, a_ids, b_ids, a_sizes, b_sizes)`` for every row of ``docs``.

    ``a`` is a byte-level BPE tokenizer's JSON file applied to a space and the
    text; ``b`` is a SentencePiece model, which adds that space itself. Group i
    holds the next ``a_sizes[i]`` of ``a_ids`` and ``b_sizes[i]`` of ``b_ids``.
    Special tokens inside texts are plain text. Null and empty texts, and those
    whose bytes a tokenizer changes, have empty lists. Other columns are ignored.
    """
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        a_json, b_model = a_file.read(), b_file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_json, b_model)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], 2 << 20):
                own = batch.slice(at, len(texts))
                at += len(texts)
                whole = "start" not in batch.schema.names
                ranges = [(0, None)] * len(texts) if whole else list(zip(own["start"].to_pylist(), own["stop"].to_pylist()))
                found = list(aligner.fragments(texts.to_pylist(), ranges))
                kept = own.select([n for n in own.schema.names if n not in ("text", "start", "stop")])
                yield pa.RecordBatch.from_arrays([*kept.columns, *_lists([_closed(f) for f in found] if whole else found)], [*kept.schema.names, *NAMES])
        del aligner
        hand_back_memory()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                for no, (start, stop, part) in enumerate(byte_ranges(text.as_py(), range_bytes)):
                    yield pa.RecordBatch.from_pydict({"key": [key], "no": [no], "start": [start], "stop": [stop], "text": [part]})

    def join_all(table: pa.Table) -> pa.Table:
        table = table.sort_by("no")
        rows = zip(*(table[n].to_pylist() for n in NAMES))
        joined = reduce(join, (None if r[0] is None else Fragment(*(np.array(x, np.int32) for x in r)) for r in rows))
        return pa.table([table["key"][:1], pc.divide(table["no"][:1], FAN_IN), *_lists([joined])], ["key", "no", *NAMES])

    small_batches()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    short = rows.where(~is_long).mapInArrow(align, f"id {id_type}, {LISTS}")
    long = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    parts = long.select("key", "text").dropDuplicates(["key"]).mapInArrow(cut, "key string, no long, start long, stop long, text string")
    joined = cut_lineage(parts.repartition("key", "no").mapInArrow(align, f"key string, no long, {LISTS}"), "fragments")
    most = joined.agg(F.max("no")).first()[0] or 0
    while most:
        joined = joined.groupBy("key", F.floor(F.col("no") / FAN_IN).alias("up")).applyInArrow(join_all, f"key string, no long, {LISTS}")
        most //= FAN_IN
    # A whole document ends at a common end, so its last open part is empty.
    whole = joined.select("key", *(F.coalesce(n, F.array().cast("array<int>")).alias(n) for n in NAMES[:2]),
                          *(F.coalesce(F.slice(n, 1, F.size(n) - 1), F.array().cast("array<int>")).alias(n) for n in NAMES[2:]))
    return short.unionByName(long.select("id", "key").join(whole, "key").select("id", *NAMES)).withColumnRenamed("id", id_col)
