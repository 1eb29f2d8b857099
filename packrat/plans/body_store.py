"""A store that keeps each different archived body once, and what follows from it.

The store is a folder of three tables:

* ``bodies``: ``sha256, n_bytes, content``, one row per different body;
* ``references``: ``batch, archive, packed_at, file_no, pos, path, sha256, n_bytes``, one row per record;
* ``archives``: ``batch, archive, packed_at``, written last. References count only if their
  batch is named here, so a run that was stopped leaves nothing behind that a rerun could count twice.

A further archive only adds rows. One run at a time may add to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packrat.fs import SessionFs
from packrat.functions import n_bytes, sha256_hex


def take_in_records(records: DataFrame, store: str) -> None:
    """Add the archives in ``records`` that ``store`` does not hold yet; others are skipped.

    ``records`` holds whole archives as ``archive, file_no, pos, path, content`` and, if known,
    ``packed_at``. Rows are read twice: for the references, and for the bodies the store lacks.
    """
    spark = records.sparkSession
    fs = SessionFs(spark)
    if "packed_at" not in records.columns:
        records = records.withColumn("packed_at", F.lit(None).cast("timestamp"))
    if fs.exists(f"{store}/archives"):
        records = records.join(spark.read.parquet(f"{store}/archives").select("archive"), "archive", "left_anti")
    batch = uuid.uuid4().hex
    digests = records.select("*", sha256_hex("content").alias("sha256"), n_bytes("content").alias("n_bytes"))
    (digests.select(F.lit(batch).alias("batch"), "archive", "file_no", "pos", "path", "sha256", "n_bytes", "packed_at")
     .write.mode("append").parquet(f"{store}/references"))
    new = digests.select("sha256", "n_bytes", "content")
    if fs.exists(f"{store}/bodies"):
        new = new.join(spark.read.parquet(f"{store}/bodies").select("sha256"), "sha256", "left_anti")
    new.dropDuplicates(["sha256"]).write.mode("append").parquet(f"{store}/bodies")
    (spark.read.parquet(f"{store}/references").where(F.col("batch") == batch)
     .groupBy("batch", "archive").agg(F.max("packed_at").alias("packed_at"))
     .coalesce(1).write.mode("append").parquet(f"{store}/archives"))


def references(spark: SparkSession, store: str) -> DataFrame:
    """``archive, packed_at, file_no, pos, path, sha256, n_bytes`` of every archived record."""
    return (spark.read.parquet(f"{store}/references").drop("packed_at")
            .join(spark.read.parquet(f"{store}/archives"), ["batch", "archive"])
            .select("archive", "packed_at", "file_no", "pos", "path", "sha256", "n_bytes"))


def with_bodies(rows: DataFrame, store: str) -> DataFrame:
    """``rows`` with the ``content`` that their ``sha256`` names."""
    return rows.join(rows.sparkSession.read.parquet(f"{store}/bodies").select("sha256", "content"), "sha256")


def rebuild_records(spark: SparkSession, store: str) -> DataFrame:
    """All archived records as they were taken in: ``archive, file_no, pos, path, content``."""
    return with_bodies(references(spark, store), store).select("archive", "file_no", "pos", "path", "content")


def differing_records(records: DataFrame, store: str) -> DataFrame:
    """``archive, file_no, pos`` of records that the store would not rebuild exactly, or that only one side has."""
    place = ["archive", "file_no", "pos"]
    value = F.struct("path", sha256_hex("content").alias("sha256"))
    return (records.select(*place, value.alias("given"))
            .join(rebuild_records(records.sparkSession, store).select(*place, value.alias("rebuilt")), place, "full")
            .where(~F.col("given").eqNullSafe(F.col("rebuilt"))).select(*place))


def body_report(spark: SparkSession, store: str) -> DataFrame:
    """Per stored body, its digest and size as read back, and the records and archives that refer to it."""
    # Counted per archive first, so that a body found in a third of all records is no single task's work.
    used = (references(spark, store).groupBy("sha256", "archive").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("sha256").agg(F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_archives")))
    bodies = spark.read.parquet(f"{store}/bodies").select(sha256_hex("content").alias("sha256"),
                                                          n_bytes("content").alias("n_bytes"))
    return bodies.join(used, "sha256").select("sha256", "n_bytes", "n_records", "n_archives")


BODY_REPORT_SQL = """
SELECT sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS n_bytes,
       count(*) AS n_records, count(DISTINCT archive) AS n_archives
FROM archive_records GROUP BY content
"""


def file_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every archived path, with the time from which and until which it was current.

    A path's body in an archive is that of its last record there. Neighbouring archives with
    the same body form one version. Only references are read; ``with_bodies`` adds the bodies.
    """
    place = F.struct("file_no", "pos")
    per_archive = (references(spark, store).groupBy("path", "archive", "packed_at")
                   .agg(F.max_by(F.struct("sha256", "n_bytes"), place).alias("body")))
    # A path has one row per archive here, however often an archive repeats it.
    in_time = Window.partitionBy("path").orderBy("packed_at", "archive")
    before = F.lag("body").over(in_time)
    versions = (per_archive.withColumn("is_new", F.when(F.col("body") == before, 0).otherwise(1))
                .withColumn("version", F.sum("is_new").over(in_time).cast("int"))
                .groupBy("path", "version")
                .agg(F.first("body").alias("body"), F.min("packed_at").alias("valid_from"), F.count(F.lit(1)).alias("n_archives")))
    return versions.select(
        "path", "version", "body.n_bytes", "body.sha256", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("path").orderBy("version")).alias("valid_to"), "n_archives")


FILE_HISTORY_SQL = """
WITH r AS (
  SELECT path, archive, packed_at, content,
         row_number() OVER (PARTITION BY path, archive ORDER BY file_no DESC, pos DESC) AS rn
  FROM archive_records
), c AS (
  SELECT *, CASE WHEN content = lag(content) OVER t THEN 0 ELSE 1 END AS is_new
  FROM r WHERE rn = 1 WINDOW t AS (PARTITION BY path ORDER BY packed_at, archive)
), v AS (
  SELECT *, sum(is_new) OVER (PARTITION BY path ORDER BY packed_at, archive) AS version FROM c
)
SELECT path, CAST(version AS INTEGER) AS version, CAST(octet_length(any_value(content)) AS BIGINT) AS n_bytes,
       sha256(any_value(content)) AS sha256, min(packed_at) AS valid_from,
       lead(min(packed_at)) OVER (PARTITION BY path ORDER BY version) AS valid_to, count(*) AS n_archives
FROM v GROUP BY path, version
"""
