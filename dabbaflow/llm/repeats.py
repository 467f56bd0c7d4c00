"""Passages that earlier documents already hold, found by factoring texts against blocks of the corpus.

Documents are laid in blocks by ascending key.  Each block indexes the
fingerprints of its runs of `length` words.  A document is then parsed greedily
from left to right: a factor starts at a run that an earlier document holds in
any block, and takes in word after word as long as the run that ends there is
held too.  A factor may pass from one reference block to the next: the runs
across that boundary are looked up like all others.  Every factor has at least
`length` words; its words are a repeated span.

Fingerprints have 64 bits.  Two blocks meet only through sorted lists of
distinct fingerprints, dealt out by their value, so a passage that a third of
all documents share costs one entry for each block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import key_cells
from .words import run_hashes, slices

#: Bytes of text in a block, and the share of the fingerprints' range that one task compares, in bytes of text.
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 32 << 20


def _runs(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a column of texts: fingerprints of the runs, their rows and first words there, and the words of each row."""
    hashes, rows, firsts, counts = [], [], [], []
    for words in slices(column):
        found, at = run_hashes(words, length)
        row = words.rows()[at]
        hashes.append(found)
        rows.append(row + words.first_row)
        firsts.append(at - words.first[row])
        counts.append(np.diff(words.first))
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(rows or empty), np.concatenate(firsts or empty), np.concatenate(counts or empty)


def repeated_spans(docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: (key, n_words, spans, n_removed, kept_sha256).

    spans: [start, end) word ranges whose runs of `length` words also start in a
    document of a smaller key.  kept_sha256: of the other words, unchanged and
    joined by one space.  Runs are judged on the input, so a chain of copies
    keeps its first document whole.  Rows of one key are one document: they
    don't repeat each other.  Null and empty texts have no words.  Keys are
    integers; rows with a null key count as the earliest document.
    """
    docs = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = docs.agg(F.sum(size)).first()[0] or 0
    ranges = max(1, math.ceil(total / RANGE_BYTES))
    tasks = max(1, math.ceil(total / (2 * BLOCK_BYTES)))
    shift = np.uint64(32)
    blocks = docs.select(key_cells(docs, "key", size, BLOCK_BYTES).alias("block"), "key", "text").repartition(tasks, "block")

    def index(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.unique(np.concatenate([np.unique(_runs(b.column("text"), length)[0]) for b in batches]))
        edges = np.searchsorted((found >> shift) * np.uint64(ranges) >> shift, np.arange(ranges + 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), pa.array([key[0].as_py()] * ranges, pa.int64()),
                                          pa.array([found[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["range", "block", "runs"])

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(k, np.frombuffer(r, np.uint64)) for b in batches for k, r in zip(b.column("block").to_pylist(), b.column("runs").to_pylist())]
        parts.sort(key=lambda x: x[0])
        runs = np.concatenate([r for _, r in parts])
        order = np.argsort(runs, kind="stable")  # of equal runs the earliest block comes first
        seen = np.zeros(len(runs), bool)
        seen[order[1:]] = runs[order[1:]] == runs[order[:-1]]
        edges = np.cumsum([0] + [len(r) for _, r in parts])
        rows = [(k, r[seen[a:b]].tobytes()) for (k, r), a, b in zip(parts, edges, edges[1:]) if seen[a:b].any()]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int64()), pa.array([r for _, r in rows], pa.binary())], ["block", "seen"])

    def parse(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        seen = [np.frombuffer(r, np.uint64) for r in earlier.column("seen").to_pylist()]
        seen = np.sort(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
        batches = texts.to_batches()
        keys = np.concatenate([b.column("key").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False) for b in batches])
        parts = [_runs(b.column("text"), length) for b in batches]
        runs = np.concatenate([p[0] for p in parts])
        owner = np.concatenate([keys[n + p[1]] for n, p in zip(np.cumsum([0] + [len(b) for b in batches]), parts)])
        distinct, number = np.unique(runs, return_inverse=True)
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, number, owner)
        if len(seen):
            at = np.minimum(np.searchsorted(seen, distinct), len(seen) - 1)
            first[seen[at] == distinct] = np.iinfo(np.int64).min
        held, done, result = first[number] < owner, 0, []
        for batch, (_, rows, firsts, counts) in zip(batches, parts):
            repeated = held[done : done + len(rows)]
            done += len(rows)
            result.append(_spans(batch, rows[repeated], firsts[repeated], counts, length))
        return pa.Table.from_batches(result)

    indexed = blocks.groupBy("block").applyInArrow(index, "range int, block long, runs binary")
    seen = indexed.repartition(ranges, "range").groupBy("range").applyInArrow(compare, "block long, seen binary")
    result = blocks.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(
        parse, "key long, n_words long, spans array<struct<start:long,end:long>>, n_removed long, kept_sha256 string")
    return result.withColumnRenamed("key", key)


def _spans(batch: pa.RecordBatch, rows: np.ndarray, firsts: np.ndarray, counts: np.ndarray, length: int) -> pa.RecordBatch:
    """Joins repeated runs to factors and drops their words."""
    opens = np.ones(len(rows), bool)
    opens[1:] = (rows[1:] != rows[:-1]) | (firsts[1:] > firsts[:-1] + length)
    at = np.flatnonzero(opens)
    starts, ends = firsts[at], firsts[np.append(at[1:], len(rows)) - 1] + length if len(rows) else firsts[at]
    edges = np.searchsorted(rows[at], np.arange(len(counts) + 1))
    digests, removed = [], np.zeros(len(counts), np.int64)
    for n, text in enumerate(batch.column("text").to_pylist()):
        words = (text or "").encode().split()
        for a, b in zip(starts[edges[n] : edges[n + 1]][::-1], ends[edges[n] : edges[n + 1]][::-1]):
            del words[a:b]
        removed[n] = counts[n] - len(words)
        digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
    spans = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]))
    return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.int64()), spans, pa.array(removed), pa.array(digests)],
                                      ["key", "n_words", "spans", "n_removed", "kept_sha256"])
