"""Session settings and shared working-folder handling."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this package is written for: adaptive execution
# (runtime broadcast conversion, skew-join splitting, and coalescing of small
# shuffle partitions that still keeps every core busy, since text cleaning
# after a shuffle is CPU-bound), UTC as the session zone so text timestamps
# are zone-stable, and ANSI SQL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Cleaning text costs about 0.3 ms per post, so even a 1 MB partition of
    # posts is seconds of CPU; a smaller floor keeps small inputs spread out.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "statemood", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep staging tables, stream checkpoints and model files below it, so
    they survive the loss of any executor. It must be set by the deployment.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running this job")
        # A single-machine session has no shared storage to lose: use a fresh
        # folder of this machine and record it as the session's setting.
        base = tempfile.mkdtemp(prefix="statemood-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
