"""Token ids of whole texts, with each distinct word given to the tokenizer once in a worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import tokenizers

from .keytable import KeyTable
from .words import Words

#: Words remembered by a worker; beyond it the memory starts anew.
MOST_WORDS = 1 << 20


class WordIds:
    """Ids of a tokenizer that splits texts at white space and drops it.

    So the ids of a text are those of its words in a row.
    """

    def __init__(self, tokenizer_file: str):
        # each core has a task of its own; more threads would only hold more memory
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        whole, parts = (self.tokenizer.encode_batch(x, add_special_tokens=False) for x in (["It's  1,5\nm\t of Tea"], ["It's", "1,5", "m", "of", "Tea"]))
        if whole[0].ids != [i for part in parts for i in part.ids]:
            raise ValueError(f"{tokenizer_file} does not treat words apart from each other")
        self._forget()

    def _forget(self) -> None:
        self.known, self.starts, self.lengths = KeyTable(), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, words: Words, keys: np.ndarray, at: np.ndarray) -> None:
        text = words.data.tobytes()
        new = [text[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        lengths = np.array([len(x) for x in ids], np.int32)
        flat = np.array([i for x in ids for i in x], np.uint32)
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(flat)] = flat
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += len(flat)
        self.known.add(keys)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of texts in a row, and where those of each text begin and end."""
        if self.known.size > MOST_WORDS:
            self._forget()
        keys = words.hashes.view(np.int64)
        rows = self.known.find(keys)
        if rows.min(initial=0) < 0:
            missing = np.flatnonzero(rows < 0)
            new, first = np.unique(keys[missing], return_index=True)
            self._learn(words, new, missing[first])
            rows = self.known.find(keys)
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        ids = self.pool[np.repeat(self.starts[rows] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[words.first]


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One for each Python worker, which keeps its words from task to task."""
    return WordIds(tokenizer_file)
