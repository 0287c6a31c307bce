"""Session settings the jobs are tuned for, and the shared work folder.

The jobs run under any session the caller supplies. ``build_session`` is a
convenience for command-line runs and tests; on a cluster the platform's own
settings win.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC wall-clock for date parsing, adaptive
# execution for runtime partition coalescing and skewed-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "revlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where
    streaming progress lives). A local-mode session without it gets a fresh
    folder of its own, which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="revlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/revlens/{purpose}-{uuid.uuid4().hex}"
