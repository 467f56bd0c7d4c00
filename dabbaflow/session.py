"""Session settings and the shared working folder.

Reports never change session settings themselves; `build_session` is a
convenience for command-line use.  Jobs that write tables or keep streaming
state put them under the session's checkpoint folder (`spark.checkpoint.dir`),
which on a cluster names shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Keyed streaming state (one entry per delivery id or order id) outgrows
    # executor memory at scale; RocksDB keeps it on local disk with changelog
    # checkpoints to the shared folder.  It must be set before a streaming job
    # first starts, as the provider is recorded in its checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dabbaflow", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder for written tables and streaming state, read from the session.

    `dabbaflow.work.dir` can be set while a session runs; without it, the folder
    is that of spark.checkpoint.dir or SparkContext.setCheckpointDir.
    """
    root = spark.conf.get("dabbaflow.work.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables and streaming checkpoints survive executor loss")
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared root.

    The same job over the same inputs always gets the same folder, so a
    restarted streaming job finds its checkpoint again.
    """
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/dabbaflow/{job}/{tag}"
