"""A dataset manifest: Merkle trees whose root vouches for every row.

Rows are leaves in the order of a key, one tree for each group; runs of eight
nodes are summed up to one digest, level by level, and the roots of the groups
form a tree of their own.  The proof of a row lists the digests beside its path,
so anyone who holds the root can check the row without the rest of the data.

Proofs are made for a partition of neighbouring leaves at a time.  Which nodes
outside of it are missing follows from the coordinates of its leaves; their union
is fetched once, nodes that several leaves share are derived once, and each
proof is then written out where the leaves are.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import with_small, written

FAN_OUT = 8
#: Leaves that one task gives their proofs: a power of FAN_OUT, so that a partition is a whole subtree.
LEAVES = FAN_OUT**4
ROWS_PER_PART = 500_000

_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of fields in order: `-` for a null, else the UTF-8 length, a colon and the value."""
    written_out = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written_out), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's neighbours up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; the true one only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that leaves first to last of a tree need beside what follows from themselves."""
    found, level = [], 0
    while size > 1:
        start, end = first - first % FAN_OUT, min(size, last - last % FAN_OUT + FAN_OUT)
        found += [(level, n) for n in (*range(start, first), *range(last + 1, end))]
        first, last, size, level = first // FAN_OUT, last // FAN_OUT, -(-size // FAN_OUT), level + 1
    return found


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """Adds subroot, root and proof to rows, which need a digest each in the column leaf.

    group: each of its values has a tree, null too.  order: columns that put the
    leaves of a tree in order, nulls first; rows that agree in them follow by
    digest.  proof: for each level, the digests before and after the path, each
    list in one text.  An empty table has no trees and stays empty.
    """
    inner, subroots = _tree(rows, group, order, leaf)
    outer, roots = _tree(subroots.withColumn("all", F.lit(0)), "all", ["tree"], "digest")
    root = roots.first()
    outer = outer.select(F.col("row.tree").alias("of"), F.col("row.digest").alias("subroot"), F.col("proof").alias("upper"))
    joined = with_small(inner, outer, F.col("tree") == F.col("of"))
    return joined.select(*[F.col("row")[c].alias(c) for c in rows.columns], "subroot", F.lit(root["digest"] if root else None).alias("root"), F.concat("proof", "upper").alias("proof"))


def _tree_key(group: Column) -> Column:
    """The group as a text that is never null and sorts as the group does, null first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _tree(rows: DataFrame, group: str, order: list[str], leaf: str) -> tuple[DataFrame, DataFrame]:
    """(tree, row, proof) for each row in the tree of its group, and the root (tree, digest) of each tree."""
    spark = rows.sparkSession
    own = written(rows.select(_tree_key(rows[group]).alias("tree"), rows[leaf].alias("digest"), F.struct(*[rows[c] for c in rows.columns]).alias("row"),
                              F.monotonically_increasing_id().alias("tie")), "manifest-rows")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), own.count() // ROWS_PER_PART)
    keys = ["tree", *(F.col("row")[c] for c in order), "digest", "tie"]
    # the partition and the place in it are in the upper and lower bits of this id
    ordered = written(own.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("tie").withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("at", 33)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("from"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = written(runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("from")).alias("shift"),
                               F.sum("n").over(tree).alias("size")), "manifest-runs")
    leaves = with_small(ordered.withColumn("part", part), runs, (F.col("tree") == F.col("_tree")) & (F.col("part") == F.col("_part")))
    leaves = written(leaves.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row"), "manifest-leaves")
    levels = _levels(leaves.select("tree", "place", "size", "digest"))
    nodes = reduce(DataFrame.unionByName, [nodes.withColumn("level", F.lit(n)) for n, nodes in enumerate(levels)])
    roots = nodes.where("size = 1").select("tree", "digest")
    return _proofs(leaves, nodes), roots


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, size, digest) of each level; size: how many its tree has there."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        above = levels[-1].where("size > 1").groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place"), F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"))
        run = F.transform(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "digest"))), lambda n: n["digest"])
        levels.append(written(above.agg(F.sha2(F.array_join(run, ""), 256).alias("digest")), "manifest-level"))
    return levels


def _proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    block = F.expr(f"place div {LEAVES}").alias("block")

    wanted = F.udf(lambda block, size: missing_nodes(block * LEAVES, min(size, (block + 1) * LEAVES) - 1, size), "array<struct<level: int, place: long>>")
    asked = leaves.where(f"place % {LEAVES} = 0").select("tree", block, F.explode(wanted(block, "size")).alias("at"))
    asked = written(asked.select(F.col("tree").alias("_tree"), "block", F.col("at.level").alias("_level"), F.col("at.place").alias("_place")), "manifest-missing")
    fetched = with_small(nodes, asked, (F.col("tree") == F.col("_tree")) & (F.col("level") == F.col("_level")) & (F.col("place") == F.col("_place")))
    fetched = written(fetched.select("tree", "block", "level", "place", "digest"), "manifest-fetched")

    def expand(own: pa.Table, outside: pa.Table) -> pa.Table:
        """Proofs of all leaves of a partition; what lies inside it is derived here."""
        own = own.sort_by("place")
        if not len(own):
            return own.select(["tree", "row"]).append_column("proof", pa.array([], _PROOF))
        known = {(r["level"], r["place"]): r["digest"] for r in outside.to_pylist()}
        first, size = own.column("place")[0].as_py(), own.column("size")[0].as_py()
        nodes, level, steps = own.column("digest").to_pylist(), 0, []
        while size > 1:
            start, last = first - first % FAN_OUT, first + len(nodes) - 1
            run = [known[level, n] for n in range(start, first)] + nodes
            run += [known[level, n] for n in range(last + 1, min(size, last - last % FAN_OUT + FAN_OUT))]
            runs = [run[n : n + FAN_OUT] for n in range(0, len(run), FAN_OUT)]
            steps.append([{"before": "".join(run[:n]), "after": "".join(run[n + 1 :])} for run in runs for n in range(len(run))][first - start :])
            nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
            first, size, level = first // FAN_OUT, -(-size // FAN_OUT), level + 1
        begin = own.column("place")[0].as_py()
        proofs = [[step[(begin + n) // FAN_OUT**k - begin // FAN_OUT**k] for k, step in enumerate(steps)] for n in range(len(own))]
        return own.select(["tree", "row"]).append_column("proof", pa.array(proofs, _PROOF))

    kind = dict(leaves.dtypes)["row"]
    own = leaves.select("tree", block, "place", "size", "digest", "row").groupBy("tree", "block")
    return own.cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, f"tree string, `row` {kind}, proof array<struct<before: string, after: string>>")
