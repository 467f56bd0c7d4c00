"""Streaming sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..sources.tables import table_path


def landing_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder that receives Parquet part files of one table, oldest file first."""
    reader = spark.readStream.schema(schemas.BY_NAME[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def export_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of an export folder: `<table>.parquet`, a file or a folder of part files."""
    path = table_path(folder, table)
    # Spark takes a plain path for a folder; a pattern matches a single file as well.
    return landing_stream(spark, f"{path[:-1]}[{path[-1]}]", table, max_files_per_trigger)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def to_snapshot(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Complete-mode sink: each batch rewrites the (small) full result table.

    Meant for results with a bounded number of rows, such as slots or months.
    Replaying a batch after a failure rewrites the same content.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return _start(df.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def to_upserts(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               transform=None) -> StreamingQuery:
    """Update-mode sink: each batch's changed rows are stored under their batch id.

    A replayed batch overwrites its own folder, so every batch lands exactly
    once; `read_upserts` keeps the latest row of each key.  `transform`, if
    given, turns a batch of changed rows into what is stored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return _start(df.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_upserts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest version of every key written by `to_upserts`."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def to_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
             available_now: bool = True) -> StreamingQuery:
    """Append-mode Parquet file sink; its commit log makes every batch land exactly once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, available_now)
