"""Equal texts, found through an index of digests that is kept between runs.

The index is a Parquet table bucketed and sorted by digest.  New documents are
first summed up to one row for each digest, then held against the index by a
sort-merge anti-join that reads the index where it lies, and what is new is
appended.  Only built-in expressions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import new_folder, written


class DigestIndex:
    """The digests of all texts kept so far, each with the key of the document that stays."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        """Opens the index in a folder, or starts one there; buckets must stay the same for one folder."""
        self.spark, self.table = spark, f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_key BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
        self.folder, self.buckets = folder, buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> DataFrame:
        """Appends groups (digest, keep_key, ...) whose digest is new, and returns them."""
        new = written(groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti"), "new-digests")
        (new.select("digest", "keep_key").write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.folder).mode("append").saveAsTable(self.table))
        return new

    def close(self) -> None:
        """Takes the index out of the catalog; its files stay for the next run."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def mark_copies(docs: DataFrame, index: DigestIndex | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: (key, keep_id, group_size, kept, text_sha256).

    Of equal texts the row with the largest key stays; keys are integers, a null
    key is the smallest.  Of rows equal in text and key, one stays.  Null counts
    as an empty text.  With an index, texts that it held before are not kept and
    keep_id names the document that was; without one, a new index is made.
    """
    spark = docs.sparkSession
    own = index is None
    index = index or DigestIndex(spark, new_folder(spark, "digest-index"))
    rows = written(docs.select(docs[key].cast("long").alias("key"), F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256)).alias("digest"))
                   .withColumn("row", F.monotonically_increasing_id()), "digests")
    last = F.max(F.struct("key", "row"))
    groups = written(rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size")).select(
        "digest", F.col("last.key").alias("keep_key"), F.col("last.row").alias("keep_row"), "group_size"), "digest-groups")
    new = index.add(groups).select("digest", F.lit(True).alias("is_new"))
    before = index.rows().withColumnRenamed("keep_key", "first_key")
    groups = written(groups.join(before, "digest").join(new, "digest", "left"), "digest-decisions")
    if own:
        index.close()
    return rows.join(groups, "digest").select(
        F.col("key").alias(key), F.col("first_key").alias("keep_id"), "group_size",
        (F.coalesce("is_new", F.lit(False)) & (F.col("row") == F.col("keep_row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without equal texts, as `mark_copies` decides; columns stay as they are."""
    digest = F.sha2(F.coalesce(docs[text], F.lit("")), 256)
    kept = mark_copies(docs, None, key, text).where("kept").select(F.col(key).alias("_keep_key"), F.col("text_sha256").alias("_keep_digest"))
    marked = docs.withColumns({"_digest": digest})
    joined = marked.join(kept, (marked["_digest"] == kept["_keep_digest"]) & marked[key].cast("long").eqNullSafe(kept["_keep_key"]), "left_semi")
    return joined.dropDuplicates(["_digest", key]).drop("_digest")
