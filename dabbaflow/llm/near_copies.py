"""Groups of nearly equal documents, by similarity sketches, bands and exact comparison.

A document is its set of word shingles.  Its sketch has one value for each of
BANDS * ROWS bins.  In every round each shingle is hashed to a bin and the
least hash stays; a bin that an early round filled keeps its value, and after
as many rounds as there are bins each further round is tied to one bin, so all
of them fill.  Most texts need only a few rounds, and the share of equal values
of two sketches lies close around the similarity of the sets.

Documents that agree in all values of a band are candidates.  At a similarity
of 0.8 two documents miss each other in all bands once in about 100,000 pairs.
Candidates are compared on their full sets.  Equal sets count as one node, and
within a bucket documents are first held against one pivot, then against
another; only those still apart after that are compared pair by pair.  So a
large group of copies costs one comparison for each member, and no link
between groups is lost.  Most pairs that are a little too different are told by
their parity maps: a bit says whether an odd number of shingles falls on it, so
two sets differ in at least as many shingles as their maps differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import with_small, written
from .words import Words, mixed, run_hashes, slices

BANDS, ROWS = 64, 8
#: 64-bit words of a parity map.
PARITY_WORDS = 16


def _shingles(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; a row with fewer words has all of them as one."""
    runs, firsts = run_hashes(words, length)
    edges = np.searchsorted(firsts, words.first)
    for n in range(len(words.first) - 1):
        if edges[n] < edges[n + 1]:
            yield np.unique(runs[edges[n] : edges[n + 1]])
        else:
            own = words.hashes[words.first[n] : words.first[n + 1]]
            yield np.array([_sequence(own)]) if len(own) else own


def _sequence(hashes: np.ndarray) -> np.uint64:
    """One hash for a short sequence of words."""
    value = np.zeros(1, np.uint64)
    for h in hashes:
        value = mixed(value * np.uint64(31) + h)
    return value[0]


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """A value for each bin; sets that share most shingles share most values.

    Several rounds are made at once: a value begins with its round, so an earlier one always stays.
    """
    empty = np.iinfo(np.uint64).max
    values = np.full(bins, empty)

    def turned(turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turns = turns.astype(np.uint64)[:, None]
        hashes = mixed(shingles + (turns + np.uint64(1)) * np.uint64(0x632BE59BD9B4E019))
        return hashes, (hashes >> np.uint64(10)) | (turns << np.uint64(54))

    at_once = 1 + 4 * bins // len(shingles)
    for turn in range(0, bins, at_once):
        hashes, value = turned(np.arange(turn, min(turn + at_once, bins)))
        np.minimum.at(values, ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64).ravel(), value.ravel())
        if values.max() < empty:
            return values
    rest = np.flatnonzero(values == empty)
    values[rest] = turned(bins + rest)[1].min(axis=1)
    return values


def parity(shingles: np.ndarray) -> np.ndarray:
    """The parity map of a set, as 64-bit integers."""
    odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_link(percent: int) -> Column:
    """False for pairs whose set sizes (size_a, size_b) or parity maps (parity_a, parity_b) rule out a link."""
    least_apart = sum(F.bit_count(F.get("parity_a", F.lit(n)).bitwiseXOR(F.get("parity_b", F.lit(n)))) for n in range(PARITY_WORDS))
    sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return sizes & (least_apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))


def _nodes(docs: DataFrame, length: int) -> DataFrame:
    """For each row: the size of its set, a hash of the whole set, and a hash of each band."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for words in slices(batch.column(1), lower=True):
                for found in _shingles(words, length):
                    sizes.append(len(found))
                    nodes.append(int(mixed(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else None)
                    if len(found):
                        key = places
                        for column in sketch(found, BANDS * ROWS).reshape(BANDS, ROWS).T:
                            key = mixed(key * np.uint64(31) + column)
                        bands.append(key.view(np.int64))
                    else:
                        bands.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["key", "n_shingles", "node", "bands"])

    return docs.mapInArrow(read, "key long, n_shingles long, node long, bands array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The full sets of the wanted nodes (node, key): one row (node, shingles, parity) each, or some equal ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for words in slices(batch.column(1), lower=True) for s in _shingles(words, length)]
            kept = [(n, s.view(np.int64)) for n, s in zip(batch.column(0).to_pylist(), found) if len(s) and int(mixed(s).sum(dtype=np.uint64).view(np.int64)) == n]
            maps = [parity(s.view(np.uint64)) for _, s in kept]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in kept], pa.int64()), pa.array([s for _, s in kept], pa.list_(pa.int64())), pa.array(maps, pa.list_(pa.int64()))],
                                             ["node", "shingles", "parity"])

    joined = docs.join(wanted, docs["key"].eqNullSafe(wanted["key"])).select("node", "text")
    return written(joined.mapInArrow(read, "node long, shingles array<long>, parity array<long>"), "near-sets")


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of the links (a, b) can reach: rows (node, root)."""
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    last = None
    while True:
        # each node points its larger neighbours, then its smaller ones, to the least that it knows
        for larger in (True, False):
            both = edges.union(edges.select("b", "a")) if larger else edges
            least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
            moved = both.join(least, "a")
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else moved.select("b", "least").union(least).toDF("a", "b")
            edges = moved.where("a != b").distinct()
        edges = written(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == last:
            return edges.toDF("node", "root")
        last = state


def _between(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Links between groups, each once: those of their roots."""
    for end in ("a", "b"):
        links = links.join(roots.toDF(end, "_root"), end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    return links.select("a", "b").where("a != b").distinct()


def near_groups(docs: DataFrame, percent: int = 80, length: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: (key, n_shingles, component_id, kept).

    Two documents are linked if their sets of shingles of `length` words, A to Z
    in lower case, share percent / 100 of their union or more.  component_id is
    the smallest key that links reach, kept marks its document.  Null and empty
    texts have no shingles and are linked with nothing; repeated rows are equal
    documents.  Keys are integers; a null key counts as the smallest and stays null.
    """
    docs = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    rows = written(_nodes(docs, length), "near-nodes")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min(F.struct("key", "n_shingles", "bands")).alias("one")).select("node", "one.*")
    spread = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    member = F.struct("node", "n_shingles")
    buckets = (spread.groupBy("bucket").agg(F.count("*").alias("members"), F.min(member).alias("first"), F.min_by(member, F.hash("node", "bucket")).alias("second"))
               .where("members > 1"))
    entries = written(spread.join(buckets, "bucket"), "near-buckets")
    wanted = entries.select("node").distinct().join(nodes.select("node", "key"), "node")
    sets = _sets(docs, wanted, length)

    def linked(pairs: DataFrame) -> DataFrame:
        """Of pairs (a, b) with set sizes (size_a, size_b), those that are alike enough."""
        close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
        pairs = pairs.where((F.col("a") != F.col("b")) & close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        both = pairs.join(sets.toDF("a", "set_a", "parity_a"), "a").join(sets.toDF("b", "set_b", "parity_b"), "b")
        both = both.withColumns({"size_a": F.size("set_a"), "size_b": F.size("set_b")}).where(_may_link(percent))
        shared = F.size(F.array_intersect("set_a", "set_b"))
        return written(both.where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * percent).select("a", "b"), "near-links")

    def against(pivot: str) -> list:
        return [F.col("node").alias("a"), F.col(f"{pivot}.node").alias("b"), F.col("n_shingles").alias("size_a"), F.col(f"{pivot}.n_shingles").alias("size_b")]

    # one pivot for each document, the least of all its buckets
    first = entries.groupBy("node", "n_shingles").agg(F.min("first").alias("first"))
    links = linked(first.select(*against("first")))
    root = F.coalesce("root", "node")
    roots = written(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "near-roots")
    apart = entries.join(roots, "node", "left").withColumn("own", root)
    other = roots.select(F.col("node").alias("second_node"), F.col("root").alias("second_root"))
    apart = apart.withColumn("second_node", F.col("second.node")).join(other, "second_node", "left").where(F.col("own") != F.coalesce("second_root", "second_node"))
    # links between groups count once, between their roots
    ends = linked(apart.select(*against("second")))
    groups = components(links.union(_between(ends, roots)))
    # what is still apart within a bucket is compared pair by pair
    placed = entries.select("bucket", "node", "n_shingles").join(groups, "node", "left").select("bucket", "node", "n_shingles", root.alias("root"))
    mixed_buckets = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    shared = placed.join(mixed_buckets, "bucket").groupBy("node", "n_shingles", "root").agg(F.collect_set("bucket").alias("buckets"))  # BANDS at most
    shared = shared.join(sets.select("node", "parity").dropDuplicates(["node"]), "node")
    placed = written(shared.select(F.explode("buckets").alias("bucket"), "*"), "near-apart")
    left, right = (placed.toDF("bucket", end, *(f"{name}_{end}" for name in ("size", "root", "buckets", "parity"))) for end in "ab")
    # a pair that shares several buckets is made in the least of them only
    once = F.array_min(F.array_intersect("buckets_a", "buckets_b")) == F.col("bucket")
    more = linked(left.join(right, "bucket").where((F.col("root_a") < F.col("root_b")) & _may_link(percent) & once))
    if not more.isEmpty():
        merged = components(_between(more, groups))
        moved = groups.join(merged.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        groups = moved.union(merged)  # a root is no node of its own group
    placed = nodes.select("node", "key").join(groups, "node", "left").select("node", "key", root.alias("root"))
    least = placed.groupBy("root").agg(F.min(F.struct("key")).alias("least"))
    placed = written(placed.join(least, "root").select("node", F.col("least.key").alias("component")), "near-groups")
    result = rows.drop("bands").join(placed, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component"))
    return result.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 80, length: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one document of each group of near copies, that of the smallest key; columns stay as they are."""
    dropped = written(near_groups(docs, percent, length, key, text).where("not kept").select(F.col(key).alias("_dropped")).distinct(), "near-dropped")
    return with_small(docs, dropped, docs[key].cast("long") == dropped["_dropped"], "left_anti")
