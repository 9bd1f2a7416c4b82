"""How firmly the tokens of two tokenizers belong together, over a whole corpus.

Every token of a group is linked with every token that the other tokenizer has
in the group. A pair of ids counts once for each document that links it.
Blocks of documents keep their links and send only their distinct pairs through
the shuffles, so the common pairs of a corpus do not travel once for each document.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow_text import hand_back_memory
from cairn.session import cut_lineage

BLOCK_TOKENS = 1_000_000
LISTS = "a_ids", "b_ids", "a_sizes", "b_sizes"


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items of a list column, and the row of each."""
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())


def _groups_text(a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Array:
    ids, places, marks = [], [], []
    (a_size, row), (b_size, _) = _flat(a_sizes), _flat(b_sizes)
    start = np.cumsum(a_size + b_size) - a_size - b_size
    opens = np.diff(row, prepend=-1) > 0
    for column, size, first, mark in ((a_ids, a_size, start, np.where(opens, 0, 2)), (b_ids, b_size, start + a_size, np.full(len(row), 3))):
        values = column.flatten().to_numpy(zero_copy_only=False)
        at = np.cumsum(size) - size
        own = np.ones(len(values), np.int64)
        own[at] = mark
        ids.append(values)
        marks.append(own)
        places.append(np.arange(len(values)) + np.repeat(first - at, size))
    order = np.empty(sum(map(len, ids)), np.int64)
    order[np.concatenate(places)] = np.arange(len(order))
    ids, marks = np.concatenate(ids)[order].astype(np.int64), np.concatenate(marks)[order]
    distinct, codes = np.unique(ids * 4 + marks, return_inverse=True)
    written = pa.array([("", ",", ";", "|")[c % 4] + str(c // 4) for c in distinct.tolist()], pa.large_string()).take(pa.array(codes))
    tokens = np.cumsum([0, *(a_ids.value_lengths().to_numpy() + b_ids.value_lengths().to_numpy())])
    _, offsets, data = written.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(written) + 1][tokens] if len(written) else np.zeros(len(tokens), np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(a_ids), [None, pa.py_buffer(ends.copy()), data or pa.py_buffer(b"")]).cast(pa.string())


def groups_text() -> Column:
    """The groups of aligned tokens as text, like ``a1,a2|b1;a3|b2,b3``."""
    return F.arrow_udf(_groups_text, "string")(*LISTS)


def _tallied(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    weights = np.ones(len(keys), np.int64) if weights is None else weights[order]
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, pair, times)``: how often each row links each pair of ids; a pair is ``a << 32 | b``."""
    sides = []
    for side in "ab":
        sizes, rows = _flat(batch[f"{side}_sizes"])
        group = np.repeat(np.arange(len(sizes)), sizes)
        keys, times = _tallied(group << 32 | batch[f"{side}_ids"].flatten().to_numpy(zero_copy_only=False))
        sides.append((keys >> 32, keys & 0xFFFFFFFF, times, np.searchsorted(keys >> 32, np.arange(len(sizes) + 1)), rows))
    (group, a, a_times, _, rows), (_, b, b_times, b_start, _) = sides
    partners = np.diff(b_start)[group]
    at = np.repeat(np.arange(len(a)), partners)
    other = np.arange(len(at)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(b_start[group], partners)
    return rows[group[at]], a[at] << 32 | b[other], a_times[at] * b_times[other]


def _lists(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def _blocks(carried: list[str]):
    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        row, pair, times = _links(whole)
        pairs, code = np.unique(pair, return_inverse=True)
        keys, times = _tallied(row * max(len(pairs), 1) + code, times)
        row, code = keys // max(len(pairs), 1), keys % max(len(pairs), 1)
        texts = _groups_text(*(whole[c] for c in LISTS))
        prints = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() if len(t.as_buffer()) else "" for t in texts], pa.string())
        rows = pa.StructArray.from_arrays([*(whole[c] for c in carried), prints], [*carried, "groups_sha256"])
        per_row = np.bincount(row, minlength=len(whole))
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
             *(_lists(v, [len(v)]) for v in (per_row, code.astype(np.int32), times, pairs, np.bincount(code, minlength=len(pairs))))],
            ["block", "rows", "sizes", "code", "times", "pairs", "docs"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            held.append(batch)
            tokens += len(batch["a_ids"].flatten()) + len(batch["b_ids"].flatten())
            if tokens >= BLOCK_TOKENS:
                yield block(held)
                held, tokens = [], 0
        if sum(map(len, held)):
            yield block(held)
        del held
        hand_back_memory()
    return blocks


def link_strength(aligned: DataFrame) -> DataFrame:
    """Columns of ``aligned`` other than the token lists, with ``groups_sha256``, ``n_links``, ``n_best`` and ``count_sum``.

    ``groups_sha256`` is the digest of ``groups_text``, or empty without tokens.
    ``n_links`` counts all linked occurrences of a row. ``n_best`` counts those
    whose pair has the highest count that its ``a`` id has with any partner, and
    ``count_sum`` adds up the counts. Each row counts as a document of its own.
    """
    carried = [f for f in aligned.schema if f.name not in LISTS]
    names, types = [f.name for f in carried], {**{f.name: f.dataType.simpleString() for f in carried}, "groups_sha256": "string"}
    kinds, struct = (", ".join(f"`{name}`{mark} {kind}" for name, kind in types.items()) for mark in ("", ":"))
    blocks = cut_lineage(aligned.mapInArrow(_blocks(names), f"block long, rows array<struct<{struct}>>, sizes array<long>, code array<int>, "
                                            "times array<long>, pairs array<long>, docs array<long>"), "link_blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("pos", "p")).select("block", "pos", "p.*")
    counts = pairs.groupBy(F.col("pairs")).agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    judged = counts.join(best, "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    known = pairs.select(F.col("block").alias("home"), "pos", "pairs").join(judged, "pairs").select("home", "pos", "count", "best")

    def strength(links: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pos")
        count, best = (known[c].to_numpy().astype(np.int64) for c in ("count", "best"))
        own = {c: links[c].combine_chunks().flatten() for c in ("rows", "sizes", "code", "times")}
        times, code = own["times"].to_numpy(), own["code"].to_numpy()
        row = np.repeat(np.arange(len(own["rows"])), own["sizes"].to_numpy())
        sums = []
        for value in (times, times * best[code], times * count[code]):
            total = np.concatenate([[0], np.cumsum(value)])
            ends = np.searchsorted(row, np.arange(len(own["rows"]) + 1))
            sums.append(pa.array(np.diff(total[ends]), pa.int64()))
        return pa.table([*own["rows"].flatten(), *sums], [*types, "n_links", "n_best", "count_sum"])

    return blocks.drop("pairs", "docs").groupBy("block").cogroup(known.groupBy("home")).applyInArrow(
        strength, f"{kinds}, n_links long, n_best long, count_sum long")
