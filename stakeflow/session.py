"""Session helpers: sensible defaults and the shared folder for durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def ledger_session(app_name: str = "stakeflow", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the settings the operators assume.

    UTC session time keeps ``timestamp_ntz`` arithmetic free of zone shifts,
    ANSI mode makes decimal overflow raise instead of returning NULL, and
    adaptive execution re-plans joins and splits skewed partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh temporary folder; a cluster session must name one,
    because executor-local folders do not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="stakeflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, kind: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"
