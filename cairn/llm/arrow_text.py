"""Whole-text word handling on Arrow arrays, without a Python loop over words.

Texts are cut into runs of whole rows that hold about a megabyte, so a task's
memory follows the longest single text and not the size of a batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
ROW_GROUP_BYTES = 32 << 20

# Byte tables for UTF-8 text. Only ASCII bytes change, so other characters stay whole.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ALNUM_OR_SPACE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER_ASCII)


def small_batches() -> None:
    """Let the session hand texts to Python in small batches and write them in small row groups.

    Ten thousand long rows at once would crowd a worker, and every task that
    writes texts holds a whole row group in the executor's heap.
    """
    conf = SparkSession.active().conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    conf.set("parquet.block.size", str(ROW_GROUP_BYTES))


def hand_back_memory() -> None:
    """Return freed memory to the system at the end of a task; its worker lives on and would keep the task's peak."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The array in order, in runs of at least one row and about ``max_bytes``; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts (large strings without nulls) with every byte replaced by its entry in ``table``."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(data)[at[0]:at[-1]] if data is not None else b""
    moved = pa.py_buffer(np.ascontiguousarray(at - at[0]))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, moved, pa.py_buffer(bytes(raw).translate(table))])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, as ``(ends, codes, vocabulary)``.

    Row i has the words ``vocabulary[codes[ends[i]:ends[i + 1]]]``.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return before[offsets - offsets[0]], coded.indices.to_numpy(), coded.dictionary


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
