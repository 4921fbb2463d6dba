"""Session settings and the shared work folder.

Reports are plain DataFrame plans, so they run under any session. The settings
below are the ones the plans are designed around: adaptive execution (to
coalesce small shuffles, split skewed partitions and turn joins whose
materialised side turns out small into broadcast joins), UTC session time, and
no web UI for batch and scheduled runs.
On a cluster they are passed with ``spark-submit --conf``; :func:`build_session`
only fills in what is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let Parquet test every spelling of a case-insensitive parameter exactly.
    "spark.sql.parquet.pushdown.inFilterThreshold": "64",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tradelens", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied.

    Settings given in ``conf`` win; the recommended ones are set only where
    the launcher left them unset.
    """
    settings = {"spark.ui.enabled": RECOMMENDED_CONF["spark.ui.enabled"], **(conf or {})}
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key in settings:
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, stage tables and job outputs that need a home of their own
    live below it, so that every executor can read them back after a loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared file system to name; its own
        # disk is the whole cluster.
        root = tempfile.mkdtemp(prefix="tradelens-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on the cluster file system)"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below :func:`work_root` for one run of ``purpose``."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """``df`` stored in the work folder and read back, so that it is worked out once."""
    path = new_work_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
