"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is the set of its distinct five-word shingles. Each shingle gives
every signature slot one rank, and its ranks form a random permutation plus a
random fraction; a slot keeps the smallest. As ranks of one shingle never
repeat, estimates vary less than with independent hashes, and once all slots
are filled no later rank can win, so long texts stop after one or two ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.arrow_text import LOWER_ASCII, hand_back_memory, hash_strings, mix, slices, small_batches, split_words, translate
from cairn.llm.components import connected_components
from cairn.llm.sieve import sift
from cairn.session import cut_lineage

WORDS = 5
SLOTS_PER_BAND = 6
# Short texts need many passes over all their slots, so fewer of them are signed at a time.
SIGNED_BYTES = 1 << 18
# Highest share of linked pairs that may agree in no band.
MISSED = 1e-5
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a shorter text is one shingle."""
    ends, codes, vocabulary = split_words(translate(texts, LOWER_ASCII))
    hashed = hash_strings(vocabulary)[codes]
    windows = np.zeros(max(len(hashed) - words + 1, 0), np.uint64)
    for j in range(words):
        windows = windows * STEP + hashed[j:j + len(windows)]
    windows = mix(windows)
    out = []
    for a, b in zip(ends, ends[1:]):
        if b - a >= words:
            out.append(np.unique(windows[a:b - words + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashed[a:b]:
                whole = mix(whole * STEP + h)
            out.append(whole)
    return out


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash: one row of ``slots`` smallest ranks for each set; an empty set's row is infinite."""
    sizes = np.array([len(s) for s in sets])
    out = np.full((len(sets), slots), np.inf)
    items = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = None
    for j in range(slots):
        draw = mix(items + np.uint64((j + 1) * int(STEP) % 2**64))
        swap = j + ((draw & np.uint64(0xFFFFFF)) * np.uint64(slots - j) >> np.uint64(24)).astype(np.int64)
        if order is None:
            slot = swap
        else:
            rows = np.arange(len(items))
            slot = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, j]
        np.minimum.at(out.reshape(-1), owner * slots + slot, j + (draw >> np.uint64(24)) / 2.0**40)
        left = np.isinf(out).any(axis=1)[owner]
        if not left.any():
            break
        items, owner = items[left], owner[left]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(items), 1))
            order[np.arange(len(items)), slot[left]] = 0
        else:
            order = order[left]
    return out


def bands_for(threshold: float) -> int:
    """Bands that leave at most ``MISSED`` of the pairs at the threshold without a common band."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**SLOTS_PER_BAND))


def _band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    ranks = signatures(sets, bands * SLOTS_PER_BAND).view(np.uint64).reshape(len(sets), bands, SLOTS_PER_BAND)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), ranks.shape[:2])
    for j in range(SLOTS_PER_BAND):
        keys = mix(keys * STEP + ranks[:, :, j])
    return keys.view(np.int64)


def _lists(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(rows) if len(rows) else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), flat.view(np.int64))


def _signed(bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], SIGNED_BYTES):
                sets = shingle_sets(texts)
                prints = [[int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(p, pa.int64()) for p in prints), _lists(_band_keys(sets, bands))],
                    ["id", "n_shingles", "f1", "f2", "bands"])
                at += len(sets)
        hand_back_memory()
    return sign


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(sets)), _lists(sets)], ["id", "shingles"])
            at += len(sets)
    hand_back_memory()


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough, in whole numbers."""
    t = Fraction(str(threshold))
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("c"), (F.size("sa") + F.size("sb") - common).alias("u")).where(
        F.col("c") * t.denominator >= F.col("u") * t.numerator).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.8) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``threshold``; ``component_id`` is the smallest id reachable by links.

    Equal sets become one class first. In each band, every class is compared
    with the bucket's most central member, so a group of thousands costs one
    comparison for each member. Buckets that still hold several components get
    new centres until a pass links nothing more. Whatever pair of their classes
    could still be similar enough then shares one of its rarest shingles, and
    is found by these. Null and blank texts have
    no shingles and link with nothing. Rows that share an id count as one
    document; a null id gets a null component. Other columns are ignored.
    """
    small_batches()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(rows.mapInArrow(
        _signed(bands_for(threshold)), "id long, n_shingles long, f1 long, f2 long, bands array<long>"), "signatures")
    known = signed.where("id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("f1", "f2", "n_shingles").agg(F.min("id").alias("a"), F.min_by("bands", "id").alias("bands"))
    spread = classes.select("a", F.explode("bands").alias("key"))
    members = cut_lineage(spread.join(spread.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key"), "buckets")
    candidates = members.select(F.col("a").alias("id")).distinct()
    near = sift(rows, candidates, "id").where("maybe").drop("maybe")
    sets = cut_lineage(near.join(candidates, "id", "left_semi").mapInArrow(_shingled, "id long, shingles array<long>")
                       .dropDuplicates(["id"]), "shingles")

    central = members.groupBy("a").agg(F.sum("size").alias("weight"))
    left = members.select("key", "a", F.col("a").alias("component"))
    links, passes = None, 0
    while True:
        centre = left.join(central, "a").groupBy("key").agg(
            F.max_by(F.struct("a", "component"), F.struct("weight", F.xxhash64("a", F.lit(passes)))).alias("centre"))
        pairs = left.join(centre, "key").where("component <> centre.component").select(
            F.greatest("a", "centre.a").alias("a"), F.least("a", "centre.a").alias("b")).distinct()
        found = cut_lineage(_verified(pairs, sets, threshold), "verified")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        components = connected_components(links)
        left = _unsettled(members, components)
        central, passes = left.select("a", F.lit(0).alias("weight")).distinct(), passes + 1
    found = cut_lineage(_verified(_rarest_shared(left, sets, threshold), sets, threshold), "verified")
    if not found.isEmpty():
        components = connected_components(found if links is None else links.union(found))
    elif links is None:
        components = found.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = classes.select("f1", "f2", "n_shingles", "a").join(components, F.col("a") == F.col("node"), "left").select(
        "f1", "f2", "n_shingles", F.coalesce("component", "a").alias("component"))
    return signed.join(named, ["f1", "f2", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components and pairs that no centre was part of."""
    now = cut_lineage(members.join(components, F.col("a") == F.col("node"), "left").select(
        "key", "a", F.coalesce("component", "a").alias("component")), "components")
    open_ = now.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                   F.count("*").alias("size")).where("lo < hi AND size > 2").select("key")
    return now.join(open_, "key")


def _rarest_shared(left: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs from different components that share one of both sets' rarest shingles.

    With all shingles ordered by rarity, sets of m <= n shingles that reach
    the threshold t meet among the first n - ceil(t * n) + 1 of the larger and
    the first m - ceil(2t / (1 + t) * m) + 1 of the smaller. Shingles that only
    one set has come first and match nothing, so texts that have little more in
    common than a passage leave no row here, however many they are.
    """
    t = Fraction(str(threshold))
    classes = left.select(F.col("a").alias("id"), "component").distinct()
    items = sets.join(classes, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = items.join(items.groupBy("shingle").agg(F.count("*").alias("freq")).where("freq > 1"), "shingle")
    own = Window.partitionBy("id")

    def first(part: Fraction):
        return F.col("n") - F.ceil(F.col("n") * F.lit(float(part)) - F.lit(1e-6)) + 1

    rare = cut_lineage(
        shared.withColumn("common", F.count("*").over(own))
        .withColumn("place", F.col("n") - F.col("common") + F.row_number().over(own.orderBy("freq", "shingle")))
        .where(F.col("place") <= first(t))
        .withColumn("short", F.col("place") <= first(2 * t / (1 + t))).drop("freq"), "rare")
    other = rare.select("shingle", *(F.col(c).alias(f"{c}2") for c in ("id", "component", "n", "common", "place")))
    # No more than this can be common if the two sets first meet in this shingle.
    most = F.least("common", "common2", F.col("n") - F.col("place") + 1, F.col("n2") - F.col("place2") + 1)
    enough = most * (t.denominator + t.numerator) >= (F.col("n") + F.col("n2")) * t.numerator
    return rare.where("short").join(other, "shingle").where("component <> component2 AND n <= n2").where(enough).select(
        F.greatest("id", "id2").alias("a"), F.least("id", "id2").alias("b")).distinct()
