"""License notices in whole texts: exact phrases by words, and notices with a few wrong letters.

A notice with at most k edits still holds one of k + 1 equal cuts of it
unchanged. One pass over the text finds these cuts, and only around them the
regex library looks for the notice with a bounded number of errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.llm.arrow_text import ALNUM_OR_SPACE, slices, small_batches, translate

# Phrases of whole words and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Notices and the edits they may have; few enough that no other license's notice is as near.
NOTICES = {
    "under the mit license": ("mit", 1),
    "permission is hereby granted free of charge to any person": ("mit", 5),
    "licensed under the apache license": ("apache", 2),
    "gnu general public license": ("gpl", 2),
    "gnu lesser general public license": ("lgpl", 2),
    "mozilla public license": ("mpl", 2),
    "redistribution and use in source and binary forms": ("bsd", 4),
    "creative commons attribution noncommercial": ("cc-by-nc", 3),
}
FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
         "spans array<struct<label string, start_word long, text string, edits int>>")


def _spaced(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each text as its words with one space before, between and after them, and its number of words."""
    marked = translate(texts, ALNUM_OR_SPACE)
    _, offsets, data = marked.buffers()
    ends = np.frombuffer(offsets, np.int64)[:len(marked) + 1]
    letters = np.frombuffer(data, np.uint8)[:ends[-1]]
    full = letters != 32
    first = full.copy()
    first[1:] &= ~full[:-1]
    starts = ends[:-1][ends[:-1] < len(letters)]
    first[starts] = full[starts]
    words = np.concatenate([[0], np.cumsum(first)])
    keep = full.copy()
    keep[1:] |= full[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    packed = letters[keep].tobytes()
    return [f" {packed[a:b].decode('utf-8', 'replace').strip(' ')} " for a, b in zip(kept, kept[1:])], np.diff(words[ends])


class _WordNumbers:
    """Numbers of the words in a spaced text; its spaces are listed once, when first asked for."""

    def __init__(self, text: str):
        self.text, self.spaces = text, None

    def before(self, place: int) -> int:
        """Spaces before a place in the text."""
        if self.spaces is None:
            self.spaces = np.flatnonzero(np.frombuffer(self.text.encode("utf-32-le"), np.uint32) == 32)
        return int(np.searchsorted(self.spaces, place))


class NoticeFinder:
    """Finds phrases and notices in spaced text."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, tuple[str, int]]):
        self.phrases, self.notices = phrases, notices
        self.fuzzy = {n: regex.compile(f"(?e)(?:{regex.escape(n, special_only=True)}){{e<={k}}}") for n, (_, k) in notices.items()}
        seeds: dict[str, list[tuple[str, int]]] = {}
        for phrase in phrases:
            seeds.setdefault(f" {phrase} ", []).append((phrase, -1))
        for notice, (_, edits) in notices.items():
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((notice, a))
        self.seeds = ahocorasick.Automaton()
        for seed, found in seeds.items():
            self.seeds.add_word(seed, (len(seed), found))
        self.seeds.make_automaton()

    def __call__(self, text: str) -> tuple[list[tuple[int, str]], list[tuple[str, int, str, int]]]:
        """Exact places ``(word, label)`` and fuzzy spans ``(label, word, text, edits)``."""
        places, windows, word = [], {}, _WordNumbers(text)
        for end, (length, found) in self.seeds.iter(text):
            start = end + 1 - length
            for what, cut in found:
                if cut < 0:
                    places.append((word.before(start), self.phrases[what]))
                else:
                    edits = self.notices[what][1]
                    low, high = max(start - cut - edits, 0), start - cut + len(what) + edits
                    near = windows.setdefault(what, [])
                    if near and low <= near[-1][1]:
                        near[-1] = (min(low, near[-1][0]), max(high, near[-1][1]))
                    else:
                        near.append((low, high))
        spans = set()
        for notice, near in windows.items():
            for low, high in near:
                for m in self.fuzzy[notice].finditer(text, low, min(high, len(text))):
                    spans.add((self.notices[notice][0], word.before(m.start() + 1) - 1, m.group().strip(), sum(m.fuzzy_counts)))
        return places, sorted(spans, key=lambda s: (s[1], s[0]))


def _row(n_words: int, places: list, spans: list) -> dict:
    base, words = sorted({x for _, x in places}), [w for w, _ in places]
    nearest = max((1 - e / max(len(t), 1) for _, _, t, e in spans), default=0.0)
    return {"n_words": n_words, "n_base": len(places), "first_word": min(words, default=None), "last_word": max(words, default=None),
            "base_labels": ",".join(base), "labels": ",".join(sorted({*base, *(s[0] for s in spans)})),
            "score": 1.0 if places else max(nearest, 0.0),
            "spans": [dict(zip(("label", "start_word", "text", "edits"), s)) for s in spans]}


def license_notices(text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, int]] = NOTICES) -> Column:
    """Struct column with what a whole text says about its license.

    ``n_base`` counts every place of a phrase, from ``first_word`` to
    ``last_word`` (words from 0, null without one). ``labels`` adds those of the
    notices in ``spans`` to the phrases' ``base_labels``. ``score`` is 1 for a
    phrase, else the share of the nearest notice that is unchanged, else 0.
    Null and empty texts have no words and empty labels.
    """
    @F.arrow_udf(FOUND)
    def scan(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(phrases, notices)
        span = pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("text", pa.string()), ("edits", pa.int32())])
        kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                          ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
        for texts in parts:
            rows = []
            for part in slices(texts):
                spaced, counts = _spaced(part)
                rows += [_row(int(n), *finder(t)) for t, n in zip(spaced, counts)]
            yield pa.array(rows, kind)

    small_batches()
    return scan(F.col(text))
