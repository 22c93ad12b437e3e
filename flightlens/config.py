"""Session settings and the shared work folder.

Jobs that write intermediate or final files (text reports, published table
versions, stream checkpoints) put them below the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage
that every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting protects the
# hub airport; UTC keeps date arithmetic free of zone shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Running state (best legs per route and trip date) can grow to millions
    # of keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "flightlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    ``master`` is left to ``spark-submit`` unless given; extra keyword
    arguments are Spark settings whose dots are written as double underscores
    (``spark__sql__shuffle__partitions="64"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of each query go as soon as it ends.

    Otherwise Spark keeps them until the driver next collects its garbage, so a
    run of several writes holds the shuffles of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for work files: ``spark.checkpoint.dir`` of the session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage shared by all executors"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/flightlens-{name}-{uuid.uuid4().hex[:12]}"
