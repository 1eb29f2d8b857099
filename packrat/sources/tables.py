"""Loading the landing-area tables and the views most operators start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.functions import is_visible, landing_dir

TABLES = ("landed_files", "archive_records", "file_events", "pack_jobs", "job_env", "source_dirs")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def visible_files(landed: DataFrame, *columns: str) -> DataFrame:
    """Distinct visible landed files with the requested columns (``path`` always first).

    Rows sharing a path are copies, so ``distinct`` over the projected columns
    keeps one row per path. The projection comes first, so bodies are never
    shuffled unless ``content`` is requested; the de-duplication is a hash
    aggregate keyed by all columns (no buffers) with map-side combine, which
    keeps a heavily repeated path from landing on one task.
    """
    cols = ["path"] + [c for c in columns if c != "path"]
    return (landed.select(*cols)
            .where(is_visible("path"))
            .distinct())


def with_dir(df: DataFrame, path_col: str = "path", name: str = "dir") -> DataFrame:
    """Add the landing folder of ``path_col``."""
    return df.withColumn(name, landing_dir(path_col))


def landed_digests(landed: DataFrame) -> DataFrame:
    """Distinct visible files as ``path, length, n_bytes, sha256`` (bodies hashed before any shuffle)."""
    from packrat.functions import n_bytes, sha256_hex
    return (landed.where(is_visible("path"))
            .select("path", "length", n_bytes("content").alias("n_bytes"),
                    sha256_hex("content").alias("sha256"))
            .distinct())
