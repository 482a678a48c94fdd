"""Session settings and the shared folder where jobs keep the tables they write."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts raise on bad input, timestamps are read
# and printed in UTC, and adaptive execution re-plans joins, coalesces small
# shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Whether the session runs in one process rather than on a cluster."""
    return master == "local" or master.startswith("local[")


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, from ``spark.checkpoint.dir``.

    Jobs keep their tables and stream checkpoints below it, so a lost executor or
    a restarted driver finds them again. Only when the session names no such folder
    (a local run or a test) is a fresh local folder made and set as the checkpoint
    directory; on a cluster the setting is required, because executors can't read files
    from each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured and not is_local(sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()
