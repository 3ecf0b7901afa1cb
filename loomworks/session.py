"""Session settings the library relies on, and where it keeps the tables it writes."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: exact decimal and cast semantics (ANSI), dates in UTC, and
# adaptive execution so joins pick broadcast or sort-merge from runtime sizes and skewed
# partitions (one customer holds a large share of all orders) are split.
RUNTIME_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "loomworks", **conf) -> SparkSession:
    """Create (or get) a session with the library's settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The library cuts lineage with reliable checkpoints and keeps its working tables there, so
    work survives the loss of executors. The setting must be present; the library never falls
    back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/loomworks/{name}-{uuid.uuid4().hex[:12]}"
