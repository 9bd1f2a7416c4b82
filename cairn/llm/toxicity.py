"""Convolutional toxicity classifier over hashed word embeddings.

A word's vector is the sum of the hashed vectors of the word and of its first
four and five letters, so inflected or compounded forms of an insult share
what was learned. Filters of several widths slide over the whole text, each
keeps its largest response, and a logistic layer turns these into a score.
Training runs in numpy on a bounded, balanced sample of labelled texts; scoring
runs inside Spark tasks. As a convolution is linear, each filter's product with
each distinct word is computed once per batch and then only looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow_text import ALNUM_OR_SPACE, hand_back_memory, hash_strings, slices, small_batches, split_words, translate
from cairn.llm.sieve import sift

BUCKETS = 1 << 16
DIMENSION = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIXES = (4, 5)
PAD = 2 * (max(WIDTHS) - 1)


@dataclass
class ToxicityModel:
    """Trained weights, the logistic calibration and one threshold per language."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    output: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5


def _features(vocabulary: pa.Array) -> np.ndarray:
    """Embedding rows of each word, one column for the word and one for each prefix."""
    parts = [vocabulary, *(pc.utf8_slice_codeunits(vocabulary, 0, n) for n in PREFIXES)]
    salted = [hash_strings(p) + np.uint64(i * 0x9E3779B97F4A7C15 % 2**64) for i, p in enumerate(parts)]
    return np.stack([(h >> np.uint64(17)) % np.uint64(BUCKETS) for h in salted], axis=1).astype(np.int32)


def _padded(ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes from 1 with zeros after each text, and each text's first and last window, interleaved."""
    lengths, rows = np.diff(ends), np.arange(len(ends) - 1)
    out = np.zeros(len(codes) + PAD * len(lengths), np.int64)
    out[np.arange(len(codes)) + PAD * np.repeat(rows, lengths)] = codes + 1
    first = ends[:-1] + PAD * rows
    return out, np.stack([first, first + np.maximum(lengths, 1)], axis=1).ravel()


def _responses(vectors: np.ndarray, words: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Each filter's response at every window of ``len(kernel)`` words."""
    n = len(words) - len(kernel) + 1
    total = (vectors @ kernel[0])[words[:n]]
    for j in range(1, len(kernel)):
        total += (vectors @ kernel[j])[words[j:j + n]]
    return total


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    return split_words(translate(pc.utf8_lower(texts), ALNUM_OR_SPACE))


def raw_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Calibrated probability for every text."""
    out = []
    for part in slices(texts):
        ends, codes, vocabulary = _words(part)
        words, spans = _padded(ends, codes)
        rows = _features(vocabulary)
        vectors = np.zeros((len(rows) + 1, DIMENSION), np.float32)
        for k in range(rows.shape[1]):
            vectors[1:] += model.embedding[rows[:, k]]
        pooled = [np.maximum.reduceat(_responses(vectors, words, k), spans, axis=0)[::2] + model.bias[w]
                  for w, k in model.filters.items()]
        logit = np.maximum(np.concatenate(pooled, axis=1), 0) @ model.output + model.offset
        out.append(1 / (1 + np.exp(-np.clip(model.slope * logit + model.shift, -30, 30))))
    return np.concatenate(out).astype(np.float64) if out else np.empty(0)


def _initial(rows: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Random weights, with each bucket's smoothed log-odds of toxicity as its first coordinate."""
    seen = np.zeros((2, BUCKETS))
    for r, y in zip(rows, toxic):
        seen[int(y), np.unique(r)] += 1
    share = (seen + 1) / (np.bincount(toxic, minlength=2)[:, None] + 2)
    embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSION)).astype(np.float32)
    embedding[:, 0] = np.clip(np.log(share[1] / share[0]), -1, 4) / 4
    filters = {w: rng.normal(0, 0.1, (w, DIMENSION, FILTERS)).astype(np.float32) for w in WIDTHS}
    for kernel in filters.values():
        kernel[:, 0] = np.abs(kernel[:, 0]) + 1 / len(kernel)
    bias = {w: np.full(FILTERS, -0.5, np.float32) for w in WIDTHS}
    return ToxicityModel(embedding, filters, bias, np.full(FILTERS * len(WIDTHS), 0.2, np.float32), -1.0)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, rate: float = 0.03, batch: int = 32,
          seed: int = 7) -> ToxicityModel:
    """Fit embeddings, filters and output weights by gradient descent on the log loss."""
    rng = np.random.default_rng(seed)
    docs = []
    for part in slices(texts):
        ends, codes, vocabulary = _words(part)
        docs += np.split(_features(vocabulary)[codes], ends[1:-1])
    model = _initial(docs, toxic, rng)
    weight = len(toxic) / (2 * np.maximum(np.bincount(toxic, minlength=2), 1))
    squares = np.full(BUCKETS, 1e-2, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for chosen in np.split(order, range(batch, len(order), batch)):
            _step(model, [docs[i] for i in chosen], toxic[chosen], weight, rate, squares)
    return model


def _step(model: ToxicityModel, docs: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, rate: float,
          squares: np.ndarray) -> None:
    """One mini-batch: only the window that won each filter's maximum receives a gradient."""
    features = np.concatenate([np.concatenate([d, np.full((PAD, d.shape[1]), -1, np.int32)]) if len(d) else
                               np.full((PAD + 1, len(PREFIXES) + 1), -1, np.int32) for d in docs])
    real = features[:, :1] >= 0
    vectors = model.embedding[features].sum(axis=1) * real
    lengths = np.array([max(len(d), 1) for d in docs])
    first = np.concatenate([[0], np.cumsum(lengths + PAD)[:-1]])
    won, pooled = {}, []
    for w, kernel in model.filters.items():
        z = _responses(vectors, np.arange(len(vectors)), kernel)
        won[w] = np.stack([s + z[s:s + n].argmax(axis=0) for s, n in zip(first, lengths)])
        pooled.append(np.take_along_axis(z, won[w], axis=0) + model.bias[w])
    hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
    p = 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.offset, -30, 30)))
    error = ((p - toxic) * weight[toxic] / len(docs)).astype(np.float32)
    back = error[:, None] * model.output * (hidden > 0)
    model.output -= rate * (error @ hidden)
    model.offset -= rate * float(error.sum())
    for i, (w, kernel) in enumerate(model.filters.items()):
        g = back[:, i * FILTERS:(i + 1) * FILTERS]
        model.bias[w] -= rate * g.sum(axis=0)
        for j in range(w):
            at = won[w] + j
            to_word = (g[:, :, None] * kernel[j].T[None]).reshape(-1, DIMENSION)
            kernel[j] -= rate * np.einsum("bf,bfd->df", g, vectors[at])
            rows = features[at.ravel()]
            used = (rows[:, 0] >= 0) & (np.abs(g.ravel()) > 0)
            for k in range(rows.shape[1]):
                np.add.at(squares, rows[used, k], (to_word[used] ** 2).sum(axis=1))
                step = to_word[used] / np.sqrt(squares[rows[used, k]])[:, None]
                np.subtract.at(model.embedding, rows[used, k], rate * step)


def _calibrate(model: ToxicityModel, logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Fit the logistic slope and shift (Platt scaling) by Newton steps; smoothed targets keep them finite."""
    n1, n0 = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    target = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, beta = np.stack([logits, np.ones_like(logits)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta -= np.clip(np.linalg.solve(hessian, x.T @ (weight * (p - target)) + 1e-3 * (beta - [1, 0])), -1, 1)
    model.slope, model.shift = max(float(beta[0]), 1e-3), float(beta[1])


def _best_threshold(counts: np.ndarray) -> float:
    """The middle of the widest run of cut points with the highest F1, from rows by class and hundredth of the score."""
    flagged = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    f1 = (2 * flagged[1] / np.maximum(flagged.sum(axis=0) + counts[1].sum(), 1e-12))[2:99]
    best = np.flatnonzero(f1 >= f1.max() - 1e-12) + 2
    runs = np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)
    return float(max(runs, key=len).mean() / 100)


def _unlearned(counts: np.ndarray, least: int) -> np.ndarray:
    """Rows by class and score from ``counts[learned, class, score]``, without the learned ones if enough others remain.

    The others are scaled so that both classes keep their numbers."""
    other = counts[0].sum(axis=1)
    if other[1] < least or other[0] == 0:
        return counts.sum(axis=0)
    return counts[0] * (counts.sum(axis=(0, 2)) / other)[:, None]


def _set_thresholds(model: ToxicityModel, texts: DataFrame, known: DataFrame, key: str, least_per_lang: int) -> None:
    """Choose thresholds on all labelled texts, ``known`` being ``(key, toxic, learned)``.

    Only keys, languages and scores are shuffled, and only counts are collected."""
    hundredth = F.least(F.floor(toxicity_score(model) * 100), F.lit(99)).cast("int")
    scored = sift(texts, known, key).where("maybe").select(key, "lang", hundredth.alias("score"))
    counts: dict[str | None, np.ndarray] = {}
    for r in scored.join(known, key).groupBy("lang", "learned", "toxic", "score").count().collect():
        counts.setdefault(r["lang"], np.zeros((2, 2, 100)))[int(r["learned"]), r["toxic"], r["score"]] = r["count"]
    model.default_threshold = _best_threshold(_unlearned(sum(counts.values()), least_per_lang))
    model.thresholds = {name: _best_threshold(_unlearned(own, least_per_lang)) for name, own in counts.items()
                        if name is not None and own[:, 1].sum() >= least_per_lang}


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 lang: str = "lang", max_per_class: int = 2500, least_per_lang: int = 20, seed: int = 7) -> ToxicityModel:
    """Train on at most ``max_per_class`` labelled documents of each class, chosen by a hash of their key.

    Only the chosen documents' texts leave the scan. Three quarters of them
    train the network, and the rest calibrates its probabilities. All labelled
    documents are then scored to set a threshold for each language that has at
    least ``least_per_lang`` toxic ones; other languages share one. Rows without
    text, key or label are not learned from. If a class is missing, the model
    scores every text 0.
    """
    known = docs.select(key).join(labels.select(key, F.col(toxic).cast("int").alias("toxic")).where("toxic IN (0, 1)"), key)
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    mixed = known.withColumn("h", F.xxhash64(F.lit(seed), key))
    readable = docs.select(key, F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL")
    drawn = [readable.join(F.broadcast(mixed.where(F.col("toxic") == y).orderBy("h", key).limit(max_per_class)), key)
             .select("h", "toxic", "text").toArrow().sort_by([("h", "ascending"), ("text", "ascending")]) for y in (0, 1)]
    sample = pa.concat_tables(drawn).combine_chunks()
    if min(d.num_rows for d in drawn) == 0:
        return ToxicityModel(np.zeros((BUCKETS, DIMENSION), np.float32),
                             {w: np.zeros((w, DIMENSION, FILTERS), np.float32) for w in WIDTHS},
                             {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
                             np.zeros(FILTERS * len(WIDTHS), np.float32), 0.0, shift=-30.0)
    labels = sample["toxic"].to_numpy().astype(np.int64)
    texts, last = sample["text"].combine_chunks(), [d["h"][-1].as_py() for d in drawn]
    held = (sample["h"].to_numpy() % 4) == 0
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        held = np.zeros(len(labels), bool)
    model = train(texts.filter(pa.array(~held)), labels[~held], seed=seed)
    check = held if held.any() else ~held
    p = np.clip(raw_scores(model, texts.filter(pa.array(check))), 1e-12, 1 - 1e-12)
    y = labels[check]
    weight = np.array([counts[c] / max((y == c).sum(), 1) for c in (0, 1)])[y]
    _calibrate(model, np.log(p / (1 - p)), y, weight * len(y) / weight.sum())
    del drawn, sample, texts
    pa.default_memory_pool().release_unused()  # else the process keeps the sample's memory for the whole job
    learned = F.col("h") <= F.when(F.col("toxic") == 1, F.lit(last[1])).otherwise(F.lit(last[0]))
    if held.any():
        learned &= F.col("h") % 4 != 0
    _set_thresholds(model, readable, mixed.select(key, "toxic", learned.alias("learned")), key, least_per_lang)
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Score column from 0 to 1 over whole texts; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(raw_scores(model, texts), pa.float64())
        hand_back_memory()

    small_batches()
    return score(F.col(text))


def toxicity_threshold(model: ToxicityModel, lang: str = "lang") -> Column:
    """The score from which a text of the row's language counts as toxic."""
    out = F.lit(model.default_threshold)
    for name, cut in sorted(model.thresholds.items()):
        out = F.when(F.col(lang) == name, F.lit(cut)).otherwise(out)
    return out
