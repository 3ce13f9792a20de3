"""Session helpers: recommended settings, checkpoint and scratch locations.

Jobs in this package cut lineage with reliable checkpoints and keep their
intermediate tables in the folder that ``spark.checkpoint.dir`` names, so that
a lost executor never loses data another stage still needs.  On a cluster that
folder must be shared storage; only a local-mode session may fall back to a
private temporary folder when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at runtime; the broadcast threshold is the
# size check every broadcast join passes (AQE measures the real shuffle size).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "sojourn",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring the context if needed.

    The folder comes from ``spark.checkpoint.dir`` (or an already configured
    SparkContext).  Only a local-mode session without either setting gets a
    fresh private folder; anywhere else a missing setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder)")
        configured = tempfile.mkdtemp(prefix="sojourn-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
