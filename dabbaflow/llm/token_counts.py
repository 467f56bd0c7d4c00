"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .token_transducer import TokenTransducer
from .words import text_bytes


@lru_cache(maxsize=1)
def _transducer(model_file: str) -> TokenTransducer:
    """One for each Python worker, which keeps what it has compiled from task to task."""
    return TokenTransducer(model_file)


def token_counts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, n_bytes, n_tokens) for each row of docs, repeated ones too.

    model_file: a sentencepiece BPE model with byte fallback, at the same path
    on every executor.  Counts are those of the library, without begin, end or
    other added tokens; strings of special tokens count as ordinary text.  A
    null or empty text has 0 bytes and 0 tokens; a null key stays null.
    """
    chosen = docs.select(docs[key], docs[text])
    kind = dict(chosen.dtypes)[key]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            tokens = _transducer(model_file).count([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(tokens)], [key, "n_bytes", "n_tokens"])

    return chosen.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
