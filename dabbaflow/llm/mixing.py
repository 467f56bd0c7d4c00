"""Sources mixed to target weights, with a limit on how often a document may repeat.

Capped water-filling: each source gets its share of the wanted size by weight.
Sources whose share exceeds the limit are clamped there, and the excess goes to
the others by weight, until no source is above.  Taken in the order in which
sources reach their limit, those rounds are one running sum.

A source that is to be taken 1.4 times gives every document once, then a second
time those that come first in a seeded order, up to 0.4 of its words.  Of the
document at the cut, the first words count, so each source meets its target; in
the mix itself it is whole or absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import hash_part, with_small, written

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than a space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_levels(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets for sources (source, source_size): adds `target`.

    Sources in code point order, null last, have the weights in turn.  Targets
    sum to `share` of all sizes; none exceeds `most` times its source's size.
    The table has one row for each source and is ordered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighted = sizes.withColumn("place", place).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int")).cast("double"))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(most)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(share) - (F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit)) / F.sum("weight").over(later)
    levels = weighted.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= limit)
    # all sources after the first one that stays below its limit share its level
    final = F.min_by("level", F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "place"))).over(everything)
    return levels.withColumn("final", final).select("source", "source_size", F.least(limit, F.coalesce("final", F.lit(0.0)) * F.col("weight")).alias("target"))


def _placed(docs: DataFrame, seed: int, key: str, text: str, source: str) -> DataFrame:
    """docs with its words and a seeded position, which only key and text decide."""
    return docs.withColumns({"_size": word_count(docs[text]), "_position": F.xxhash64(F.lit(seed), docs[key], docs[text]), "_source": docs[source]})


def _plan(placed: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """For each source how often all its documents are taken, and where the last, partial turn is cut."""
    rows = written(placed.select(F.col("_source").alias("source"), F.col("_size").alias("size"), F.col("_position").alias("position")), "mix-sizes")
    rows = rows.withColumn("part", hash_part(F.col("position"), PARTS))
    parts = written(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    targets = water_levels(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = written(targets.withColumn("turns", turns).withColumn("rest", F.greatest(F.lit(0), F.round(F.col("target") - F.col("turns") * F.col("source_size")).cast("long"))), "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    sums = parts.withColumn("before", before)
    cut = sums.join(targets.select("source", "rest"), same(sums, targets)).drop(targets["source"]).where("before <= rest AND rest < before + part_size")
    # only the documents of the part that holds the cut are ordered
    near = rows.groupBy("source", "part", "position").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    near = with_small(near, cut.select(F.col("source").alias("s"), F.col("part").alias("p"), "before", "rest"), F.expr("source <=> s AND part = p"))
    ends = F.sum("size").over(Window.partitionBy("source").orderBy("position")) + F.col("before")
    near = near.withColumn("ends", ends).where("ends > rest AND ends - size <= rest")
    cuts = near.select(F.col("source").alias("s"), F.col("position").alias("cut"), F.floor((F.col("rest") - F.col("ends") + F.col("size")) / F.col("copies")).alias("cut_words"))
    return written(targets.join(cuts, F.expr("source <=> s"), "left").drop("s", "rest"), "mix-plan")


def _with_turns(docs: DataFrame, weights, share, most, seed, key, text, source) -> DataFrame:
    placed = _placed(docs, seed, key, text, source)
    plan = _plan(placed, weights, share, most).toDF("_plan_source", "_source_size", "_target", "_turns", "_cut", "_cut_words")
    joined = with_small(placed, plan, placed["_source"].eqNullSafe(plan["_plan_source"]), "left")
    # without a cut the source is taken in whole turns
    return joined.withColumns({"_whole": F.col("_turns") + F.when(F.col("_position") < F.col("_cut"), 1).otherwise(0),
                               "_first_words": F.when(F.col("_position") == F.col("_cut"), F.col("_cut_words")).otherwise(0)})


def mix_counts(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7,
               key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row for each row of docs: (key, size, source_size, target, taken), sizes in words.

    taken counts the words that the mix holds of the document, repeats included.
    Equal rows are treated alike.  A null text has no words; null sources form a
    source of their own.  The same rows and seed give the same mix.
    """
    mixed = _with_turns(docs.select(key, text, source), weights, share, most, seed, key, text, source)
    return mixed.select(F.col(key), F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        (F.col("_whole") * F.col("_size") + F.col("_first_words")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents themselves: a row for each turn of a document, columns and texts as in docs.

    A document is never cut: where the target falls inside one, it is taken
    whole or left out, whichever comes nearer.
    """
    mixed = _with_turns(docs, weights, share, most, seed, key, text, source)
    turns = F.col("_whole") + F.when(2 * F.col("_first_words") > F.col("_size"), 1).otherwise(0)
    return mixed.withColumn("_turn", F.explode(F.array_repeat(F.lit(0), turns.cast("int")))).select(docs.columns)
