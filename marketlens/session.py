"""Session helpers: a tuned SparkSession for command-line runs and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "marketlens", **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Stage tables and streaming checkpoints that a job creates on its own go below
    this folder, so every executor and a restarted driver can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "or pass an explicit output folder"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write below the session's shared checkpoint folder.

    The folder is read from the session; the SparkContext is pointed at it when
    it was named after the context started.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
