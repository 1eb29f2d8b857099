"""Spark session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every packrat job relies on: UTC session time, AQE for runtime
# re-planning, and whole-file reads that never skip corrupt or missing files.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.ignoreCorruptFiles": "false",
    "spark.sql.files.ignoreMissingFiles": "false",
    # Many tiny files per scan task instead of one task per 4 MiB of open cost.
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "packrat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with packrat's recommended settings."""
    # The JVM must see file names as UTF-8, or non-ASCII names are mangled.
    os.environ.setdefault("LC_ALL", "C.UTF-8")
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared filesystem, so a session that names none
    is an error there. In local mode packrat then picks a fresh local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="packrat-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder URI under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to a new folder under the shared checkpoint root, and read from there.

    This cuts the plan as a checkpoint does, but computes the rows only once.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Spark lists many explicit paths with a job of min(paths, this) tasks; its
# default (10000) starts one task per path for a few thousand paths.
LISTING_PARALLELISM = 256


@contextmanager
def listing_parallelism(spark: SparkSession, tasks: int = LISTING_PARALLELISM):
    """Tune file listing while the block runs; restore the settings after.

    Many paths are listed by a Spark job of at most ``tasks`` tasks.
    """
    wanted = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
