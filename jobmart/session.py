"""Session settings and shared storage locations.

Work that must survive a lost executor (lineage cuts, streaming progress,
intermediate tables) goes under the folder the cluster names in
``spark.checkpoint.dir``; it is read from the session, never invented on a
cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every jobmart session wants: adaptive execution (runtime
# coalescing and skew splitting), UTC for any timestamp rendering, and no UI.
# Joins are broadcast only on sizes measured at run time: the planner's
# file-based estimate misses rows multiplied by explode, so the static
# threshold is off and adaptive execution converts a join to a broadcast
# once a side's shuffle output is known to be small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "jobmart", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the jobmart defaults; ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a fresh temporary folder, as
    in tests; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="jobmart-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/jobmart/{purpose}-{uuid.uuid4().hex[:12]}"
