"""How archives grow: a stored summary of each archive, and a report over the summaries alone.

A summary holds an archive's counts and a sketch of its different bodies. Sketches of
several archives can be merged, so a new archive is read once and the older ones never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packrat.fs import SessionFs
from packrat.functions import n_bytes

# The sketch keeps 2 ** 14 registers, which puts its standard error at 0.8 %.
_SKETCH_BITS = 14


def _summaries(spark: SparkSession, store: str) -> DataFrame:
    # Two runs at the same time may both have taken in an archive; either summary will do.
    return spark.read.parquet(store).dropDuplicates(["archive"])


def take_in_archives(records: DataFrame, store: str) -> list[str]:
    """Add a summary of each archive in ``records`` that the folder ``store`` has none of yet; return their names.

    ``records`` holds whole archives. Bodies of archives that were taken in before are not read again.
    """
    spark = records.sparkSession
    names = records.select("archive").distinct()
    if SessionFs(spark).exists(store):
        names = names.join(_summaries(spark, store), "archive", "left_anti")
    # One name per archive.
    new = sorted(r.archive for r in names.collect())
    # Hashes stand for the bodies, since the sketch leaves out empty values.
    (records.where(F.col("archive").isin(new))
     .groupBy("archive").agg(
         F.max("packed_at").alias("packed_at"), F.count(F.lit(1)).alias("n_records"),
         F.coalesce(F.sum(n_bytes("content")), F.lit(0)).alias("total_bytes"),
         F.hll_sketch_agg(F.xxhash64("content"), F.lit(_SKETCH_BITS)).alias("bodies"))
     .write.mode("append").parquet(store))
    return new


def archive_growth(spark: SparkSession, store: str) -> DataFrame:
    """Per archive, the totals of its folder's archives up to and including it, oldest first.

    ``distinct_bodies`` is an estimate; the other columns are exact. An archive's folder is
    the part of its address after ``/archive/``.
    """
    folder = F.regexp_extract("archive", "/archive/([^/]+)", 1)
    so_far = Window.partitionBy("dir").orderBy("packed_at", "archive").rowsBetween(Window.unboundedPreceding, 0)
    return _summaries(spark, store).withColumn("dir", folder).select(
        "archive", "dir", F.count(F.lit(1)).over(so_far).alias("n_archives"),
        F.sum("n_records").over(so_far).alias("n_records"), F.sum("total_bytes").over(so_far).alias("total_bytes"),
        F.hll_sketch_estimate(F.hll_union_agg("bodies").over(so_far)).alias("distinct_bodies"))


ARCHIVE_GROWTH_SQL = """
WITH a AS (
  SELECT archive, regexp_extract(archive, '/archive/([^/]+)', 1) AS dir, max(packed_at) AS packed_at,
         count(*) AS n, sum(octet_length(content)) AS b
  FROM archive_records GROUP BY archive
)
SELECT x.archive, x.dir, count(*) AS n_archives, CAST(sum(y.n) AS BIGINT) AS n_records,
       CAST(sum(y.b) AS BIGINT) AS total_bytes,
       (SELECT count(DISTINCT r.content) FROM archive_records r JOIN a z ON r.archive = z.archive
        WHERE z.dir = x.dir AND (z.packed_at, z.archive) <= (x.packed_at, x.archive)) AS distinct_bodies
FROM a x JOIN a y ON x.dir = y.dir AND (y.packed_at, y.archive) <= (x.packed_at, x.archive)
GROUP BY x.archive, x.dir, x.packed_at
"""
