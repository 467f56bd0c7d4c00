"""Each corpus operation over a folder of tables, with the settings of a production run.

A folder holds `documents.parquet`, `labels.parquet` and `pages.parquet`, each a
file or a folder of part files.  Tokenizer files are looked for in the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (exact_copies, main_text, manifest, mixing, near_copies, packing, repeats, sharding, spot_signatures, token_alignment, token_counts, toxicity,
               url_templates)
from .tables import written

LONGEST_SEQUENCE = 4096
TOXIC_FROM = 0.7
#: Sites, and parts of them, that are decided by hand.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


#: Texts are long: so many rows at a time go to a Python worker, to bound its memory.
ROWS_PER_BATCH = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  The session hands rows to Python in smaller batches from then on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: Column) -> Column:
    """One document in three is never learnt from, so that scores can be judged on it."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed one training sequence."""
    counts = token_counts.token_counts(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST_SEQUENCE)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from labelled ones that are not held out."""
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "nearest")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    pages = read(spark, folder, "pages")
    # the address travels with the key, so that repeated keys keep their own
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text.extract_main_text(keyed, "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_counts(read(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 13 words that earlier ones hold."""
    return repeats.repeated_spans(read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256", "spans")


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies.near_groups(read(spark, folder, "documents"), percent=80, length=2)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_copies.mark_copies(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    placed = sharding.shard(read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold when a quarter of a text is replaced."""
    return spot_signatures.compare_edited(read(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), LONGEST_SEQUENCE)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents, and how usual their links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    groups = F.regexp_replace("groups", ";$", "")
    aligned = token_alignment.align(read(spark, folder, "documents"), *files).withColumn("groups_sha256", F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    counted = token_alignment.with_link_counts(written(aligned.drop("groups"), "alignments"))
    return counted.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, tried on a copy in which one document in three was changed to lower case."""
    docs = read(spark, folder, "documents")
    digest = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(F.when(changed, lower).otherwise(F.col("text"))).alias("found"))
    proved = manifest.with_proofs(leaves, "lang", ["doc_id"])
    proved = proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), manifest.folded(F.col("found"), F.col("proof")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to keep by their address; pages made from low-quality documents are the bad examples."""
    labels = read(spark, folder, "labels").where("quality IS NOT NULL").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return url_templates.judge_urls(read(spark, folder, "pages"), labels, URL_RULES)
