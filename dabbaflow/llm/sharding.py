"""Documents put into shards of equal load, equal texts together.

Vector bin packing: a group of equal texts weighs bytes, words and rows.  The
largest groups go first; each goes to the shard whose remaining room, as a
vector, has the largest dot product with the group's own weights.  The few groups
with a notable share of all bytes are placed whole, in one step.  Only a group
that no shard has room for is cut.  All others are dealt to cells by hash, and
every cell fills its own share of the room left in each shard, so shards stay
even without a task that sees all groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mixing import word_count
from .numbering import numbered
from .tables import written

GROUPS_PER_CELL = 50_000
#: Groups with more than 1 / LARGE of all bytes are placed first; there are fewer than that many.
LARGE = 256


def place(weights: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each group; weights has a row for each group, room one for each shard, and both a column for each kind of load.

    Only shards with room for a group's bytes, the first kind of load, are
    considered, or else the one with most.  What is placed is taken from the room.
    """
    chosen = np.zeros(len(weights), np.int32)
    for n in np.argsort(-weights.max(axis=1), kind="stable"):
        fits = room[:, 0] >= weights[n, 0]
        chosen[n] = best = int(np.where(fits, room @ weights[n], -np.inf).argmax() if fits.any() else room[:, 0].argmax())
        room[best] -= weights[n]
    return chosen


def place_large(weights: np.ndarray, room: np.ndarray) -> list[list[int]]:
    """The shards of each large group: one if any has room for its bytes, else one for each of its parts."""
    homes: list[list[int]] = [[] for _ in weights]
    for n in np.argsort(-weights[:, 0], kind="stable"):
        parts = 1 if (room[:, 0] >= weights[n, 0]).any() else math.ceil(weights[n, 0] * LARGE)
        homes[n] = place(np.tile(weights[n] / parts, (parts, 1)), room).tolist()
    return homes


def shard(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: (key, size, text_crc32, shard, slot).

    size: UTF-8 bytes of the text plus 1; a null text is empty.  slot: the place
    in the shard, gapless from 0.  Repeated rows take a place each.  Equal texts
    share a shard unless none has room for all of them.
    """
    content = F.coalesce(docs[text], F.lit(""))
    rows = written(docs.select(docs[key].alias("key"), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
                               word_count(content).alias("words"), F.unhex(F.md5(content)).alias("digest"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    loads = ["bytes", "words", "rows"]
    groups = written(rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")), "shard-groups")
    total = np.array([n or 0 for n in groups.agg(*[F.sum(c) for c in loads]).first()], float)
    large = groups.where(F.col("bytes") * LARGE > float(total[0])).orderBy(F.desc("bytes"), "digest").collect()  # fewer than LARGE rows
    room = np.full((shards, len(loads)), 1 / shards)
    homes = place_large(np.array([[r[c] for c in loads] for r in large], float).reshape(-1, len(loads)) / np.maximum(total, 1), room)
    homes = rows.sparkSession.createDataFrame([(r["digest"], home) for r, home in zip(large, homes)], "digest binary, homes array<int>")
    left = np.maximum(room, 0)
    left /= np.maximum(left.sum(axis=0), 1e-12)

    small = groups.join(F.broadcast(homes), "digest", "left_anti")
    cells = max(1, math.ceil(groups.count() / GROUPS_PER_CELL))

    def fill(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["bytes", "digest"]).reset_index(drop=True)  # the same places after a lost executor
        weights = cell[loads].to_numpy(float)
        return cell[["digest"]].assign(shard=place(weights / np.maximum(weights.sum(axis=0), 1), left.copy()))

    placed = small.groupBy(F.pmod(F.xxhash64("digest"), F.lit(cells)).alias("cell")).applyInPandas(fill, "digest binary, shard int")
    columns = ["key", "size", "text_crc32", "shard"]
    whole = rows.join(placed, "digest").select(columns)
    part = F.pmod("row", F.size("homes")).cast("int")  # neighbours go to different parts, so parts are even
    of_large = rows.join(F.broadcast(homes), "digest").withColumn("shard", F.get("homes", part)).select(columns)
    sharded = written(whole.unionByName(of_large), "shard-places")
    return numbered(sharded, "shard", F.xxhash64("key", "text_crc32"), "slot", ("key", "text_crc32")).withColumnRenamed("key", key)
