"""Documents packed into as few sequences of a fixed length as can be found.

What has to be packed is a histogram of piece lengths, with at most one entry
for each length up to that of a sequence.  A configuration says how many pieces
of each length share a sequence.  The linear program that covers the histogram
by the fewest configurations is solved by multiplicative weights: lengths that
lag behind grow dear, and a knapsack by dynamic programming finds, for every
length, the dearest configuration that holds it.  Those worth as much as the best
of all are used whole times, as long as their pieces last.  What is left in the
end goes where it fits best.  Only the histogram and the configurations leave the
cluster, and both are bounded by the sequence length.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import numbered
from .tables import written
from .word_ids import word_ids
from .words import slices

#: The program ends when at most this share of the pieces is left, or after so many turns.
REST, TURNS = 0.1, 300
#: Turns in a row without any new sequence after which it ends, too.
MOST_IDLE = 20
#: How fast lengths that lag behind grow dear, and the share of its pieces that a length may place in a turn.
STEP, PER_TURN = 0.1, 0.2
#: How much less than the dearest configuration one may be worth.
NEARLY = 0.05


def knapsack(lengths: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The worth of the dearest pieces that fit in each room up to the given one, and the last of them (-1: leave one token free)."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for size in range(int(lengths[0]), room + 1):
        fit = int(np.searchsorted(lengths, size, "right"))
        values = worth[size - lengths[:fit]] + prices[:fit]
        best = int(values.argmax())
        worth[size], last[size] = (values[best], best) if values[best] > worth[size - 1] else (worth[size - 1], -1)
    return worth, last


def configurations(histogram: dict[int, int], room: int, turns: int = TURNS) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) of sequences that hold every piece of the histogram exactly once."""
    planned, left = program(histogram, room, turns)
    # the program's last sequences may have free tokens; they are kept or packed again, whichever takes fewer sequences
    full, again = [], Counter(left)
    for times, counts in planned:
        if sum(n * c for n, c in counts.items()) == room:
            full.append((times, counts))
        else:
            again.update({n: times * c for n, c in counts.items()})
    return min(planned + best_fit(left, room), full + best_fit(again, room), key=lambda plan: sum(times for times, _ in plan))


def program(histogram: dict[int, int], room: int, turns: int = TURNS) -> tuple[list[tuple[int, dict[int, int]]], dict[int, int]]:
    """The configurations that the linear program uses, and the pieces that it leaves."""
    left, dear, result = {n: c for n, c in histogram.items() if c}, dict.fromkeys(histogram, 0.0), []
    total, idle = sum(left.values()), 0
    for _ in range(turns):
        if sum(left.values()) <= REST * total or idle == MOST_IDLE:
            break
        own = sorted(left)
        lengths, behind = np.array(own), np.array([left[n] / histogram[n] for n in own])
        for n, change in zip(own, (STEP * (behind - behind.mean())).tolist()):
            dear[n] += change
        prices = lengths * np.exp([dear[n] for n in own])
        worth, last = knapsack(lengths, prices, room)
        goal, last = {n: math.ceil(left[n] * PER_TURN) for n in own}, last.tolist()
        unused = [0] * (room + 1)  # tokens that stay free in each room
        for size in range(1, room + 1):
            unused[size] = unused[size - 1] + 1 if last[size] < 0 else unused[size - own[last[size]]]
        good = prices + worth[room - lengths] >= (1 - NEARLY) * worth[room]
        placed = 0
        for n in lengths[good][::-1].tolist():
            counts, free = Counter([n]), room - n
            if unused[free] > unused[room]:
                continue
            while free > 0 and counts[n] <= left[n]:
                if last[free] < 0:
                    free -= 1
                else:
                    n = own[last[free]]
                    counts[n] += 1
                    free -= n
            if counts[n] > left[n]:
                continue  # too few pieces are left
            first = next(iter(counts))
            times = min(-(-goal[first] // counts[first]), *(left[k] // c for k, c in counts.items()))
            if times > 0:
                placed += times
                result.append((times, dict(counts)))
                for k, c in counts.items():
                    left[k] -= times * c
                    goal[k] -= times * c
        idle = 0 if placed else idle + 1
        left = {n: c for n, c in left.items() if c}
    return result, left


def best_fit(histogram: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Fills one sequence after another, each time with the longest piece that fits; equal sequences are made at once."""
    left = {n: c for n, c in histogram.items() if c}
    lengths, result = sorted(left), []
    while lengths:
        free, counts = room, {}
        at = len(lengths)
        while at:
            n = lengths[at - 1]
            take = min(left[n], free // n)
            if take:
                counts[n] = take
                free -= take * n
            at = min(at - 1, bisect_left(lengths, free + 1))
        times = min(left[n] // c for n, c in counts.items())
        for n, c in counts.items():
            left[n] -= times * c
            if not left[n]:
                lengths.pop(bisect_left(lengths, n))
        result.append((times, counts))
    return result


def pieces(docs: DataFrame, tokenizer_file: str, room: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces (key, piece, start, length, ids_crc32) of the token ids of docs, an end id after each document.

    Only documents longer than a sequence are cut.  A null text is empty and has only the end id.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_file), np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for words in slices(batch.column(1)):
                ids, edges = encoder.encode(words)
                for n, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist()), words.first_row):
                    own = np.concatenate([ids[a:b], end]).astype("<u4")
                    rows += [(n, start // room, start, min(room, len(own) - start), zlib.crc32(own[start : start + room])) for start in range(0, len(own), room)]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                                             ["key", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(docs[key].alias("key"), docs[text])
    return chosen.mapInArrow(read, f"key {dict(chosen.dtypes)['key']}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer_file: str, room: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of docs: (key, piece, start, length, ids_crc32, sequence_id, offset).

    The pieces of a sequence fill it from offset 0 without a gap.  Repeated rows are packed each.
    """
    found = written(pieces(docs, tokenizer_file, room, end_id, key, text), "pack-pieces")
    histogram = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}  # at most `room` rows
    places, sequence = [], 0
    taken = dict.fromkeys(histogram, 0)
    for times, counts in configurations(histogram, room):
        offset = 0
        for length, count in counts.items():
            places.append((length, taken[length], count, sequence, offset))
            taken[length] += times * count
            offset += count * length
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    edges = {n: np.searchsorted(table[:, 0], [n, n + 1]) for n in histogram}

    def put(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence_id, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            number = frame.pop("number").to_numpy()
            for length, at in frame.groupby("length").indices.items():
                own = table[slice(*edges[length])]
                _, start, count, first, begin = own[np.searchsorted(own[:, 1], number[at], "right") - 1].T
                sequence_id[at] = first + (number[at] - start) // count
                offset[at] = begin + (number[at] - start) % count * length
            yield frame.assign(sequence_id=sequence_id, offset=offset)

    rows = numbered(found, "length", F.xxhash64("key", "piece", "ids_crc32"), "number", ("key", "piece", "ids_crc32"))
    kind = dict(found.dtypes)["key"]
    return rows.mapInPandas(put, f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumnRenamed("key", key)
