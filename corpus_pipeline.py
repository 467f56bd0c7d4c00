"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet.
All but the last return documents with the columns that they came with.  A null
text counts as an empty one in every stage, rows with a null key are treated like
any others, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabbaflow.llm import exact_copies, jobs, mixing, near_copies, packing, toxicity
from dabbaflow.llm.tables import with_small, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that score as toxic; a key is judged by its most toxic text."""
    labels = jobs.read(spark, sf_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, labels).where(F.col("score") >= jobs.TOXIC_FROM)
    toxic = written(scored.select(F.col("doc_id").alias("_toxic")).distinct(), "toxic")
    return with_small(docs, toxic, docs["doc_id"].eqNullSafe(toxic["_toxic"]), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; of repeated rows, and of empty texts, one stays."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words; texts without words stay."""
    return near_copies.drop_near_copies(docs, percent=80, length=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out, always whole, to the weights of their sources; null is a source too."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.LONGEST_SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
