"""Session settings and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, merged tables, stream
state) write under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "storelens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC time zone, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset.

    Also registers it as the context's checkpoint folder so ``DataFrame.checkpoint()``
    works in sessions that set the value after start-up.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job state"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def state_path(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its state for the input ``source``: the same path in every run, so that runs resume."""
    return work_path(spark, job, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
