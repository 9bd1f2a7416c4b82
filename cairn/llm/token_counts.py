"""Exact token counts with a shortcut for words that are one token.

For a tokenizer that drops white space, a text's tokens are those of its words.
Before the job starts, every vocabulary entry that ends a word is encoded alone;
the ones that come back as a single token need no merging later. In the tasks
each distinct word is split the tokenizer's way, proven pieces count as one,
and only the rest runs through the merge rules, once for each distinct piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm.arrow_text import hand_back_memory, slices, small_batches, split_words

# Words and merged pieces that a task remembers before it starts afresh; this bounds memory, not the counts.
REMEMBERED = 200_000


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer from its JSON file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Strings that the tokenizer turns into exactly one token when they stand alone."""
    words = [tokenizer.decode([i]).strip() for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    words = sorted({w for w in words if w and w.isprintable()})
    proven = set()
    for at in range(0, len(words), 1000):
        some = words[at:at + 1000]
        proven.update(w for w, e in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)) if len(e.ids) == 1)
    return frozenset(proven)


def _split_pattern(tokenizer: Tokenizer) -> str:
    """The pattern whose matches are the tokenizer's pre-tokens."""
    def same(text: str) -> bool:
        parts = [i for w in text.split() for i in tokenizer.encode(w, add_special_tokens=False).ids]
        return tokenizer.encode(text, add_special_tokens=False).ids == parts

    # A part of a tokenizer is pickled as its JSON; that of the whole would include the vocabulary.
    steps = json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers", []) if tokenizer.pre_tokenizer else []
    patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]]
    if len(patterns) != 1 or not same("a  word, and\nanother 12 "):
        raise ValueError("the tokenizer must drop white space and split words by one pattern")
    return patterns[0]


class _Counter:
    """Token counts of single words, as the tokenizer gives them."""

    def __init__(self, tokenizer: Tokenizer, single: frozenset[str], pattern: str):
        self.tokenizer, self.single, self.pieces = tokenizer, single, regex.compile(pattern).findall
        suffix = tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.merged, self.known = dict.fromkeys(single, 1), dict.fromkeys(single, 1)

    def _pieces(self, word: str) -> list[str] | None:
        """Pre-tokens of the word; none if normalisation or special tokens could change them."""
        plain = word.isascii() or (is_normalized("NFC", word) and not any(c in word for c in "\u03a3\u0130"))
        return self.pieces(word.lower()) if plain and word.isprintable() and "<|" not in word else None

    def _merge(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece from one pass over all of them, told apart by the tokens that end a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.int64)
        last = np.flatnonzero(self.ends[ids])
        if len(last) == len(pieces):
            return np.diff(last, prepend=-1)
        return np.array([len(self.tokenizer.encode(p, add_special_tokens=False)) for p in pieces])

    def __call__(self, words: list[str]) -> np.ndarray:
        for memory in (self.merged, self.known):
            if len(memory) > REMEMBERED:
                memory.clear()
                memory.update(dict.fromkeys(self.single, 1))
        fresh = [w for w in words if w not in self.known]
        split = [self._pieces(w) for w in fresh]
        new = list({p for parts in split if parts for p in parts if p not in self.merged})
        for at in range(0, len(new), 500):
            self.merged.update(zip(new[at:at + 500], self._merge(new[at:at + 500]).tolist()))
        merged = self.merged
        for word, parts in zip(fresh, split):
            if parts is None:
                self.known[word] = len(self.tokenizer.encode(word, add_special_tokens=False))
            else:
                self.known[word] = merged[parts[0]] if len(parts) == 1 else sum([merged[p] for p in parts])
        return np.array([self.known[w] for w in words], np.int64)


def token_count(tokenizer_path: str, text: str = "text") -> Column:
    """Tokens of every whole text, without added special tokens; a null text has none.

    Special strings inside a text count as the tokenizer treats them by default.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    stored, single, pattern = tokenizer.to_str(), single_token_words(tokenizer), _split_pattern(tokenizer)

    @F.arrow_udf("long")
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        counter = _Counter(Tokenizer.from_str(stored), single, pattern)
        for texts in parts:
            out = [np.empty(0, np.int64)]
            for part in slices(texts, 4 << 20):
                ends, codes, vocabulary = split_words(part)
                total = np.concatenate([[0], np.cumsum(counter(vocabulary.to_pylist())[codes])]) if len(codes) else np.zeros(1, np.int64)
                out.append(np.diff(total[ends]))
            yield pa.array(np.concatenate(out), pa.int64())
        del counter
        hand_back_memory()

    small_batches()
    return count(F.col(text))
