"""Operators over ``landed_files``: what a pack would read, and reports about it.

Every operator here works on metadata or on per-row digests, so file bodies
are never shuffled: projections come before de-duplication, digests before
grouping, and all aggregates combine map-side first.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from packrat.functions import (
    date_folder_date,
    file_extension,
    is_visible,
    landing_dir,
    landing_hidden_reason,
    landing_rest,
    n_bytes,
    sha256_hex,
    utc_date,
)
from packrat.operators.ordering import with_global_position
from packrat.sources.tables import visible_files

# Output files of a pack are sized to this many payload bytes by default.
TARGET_PART_BYTES = 536_870_912

# Shared description of the visible, de-duplicated landing files (DuckDB SQL).
VISIBLE_FILES_SQL = """
WITH v AS (
  SELECT DISTINCT path, length, modification_time
  FROM landed_files
  WHERE NOT regexp_matches(regexp_extract(path, '/landing/[^/]+/(.*)$', 1), '(^|/)[_.]')
    AND NOT ends_with(path, '._COPYING_')
)
"""


def skip_hidden_names(landed: DataFrame) -> DataFrame:
    """Each distinct landed path with whether a pack reads it and why not."""
    reason = landing_hidden_reason("path")
    return (landed.select("path").distinct()
            .select("path", reason.isNull().alias("visible"), reason.alias("reason")))


SKIP_HIDDEN_NAMES_SQL = """
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '/landing/[^/]+/(.*)$', 1) AS rest FROM landed_files),
r AS (
  SELECT path, CASE
    WHEN regexp_matches(rest, '(^|/)[_.][^/]*/') THEN 'hidden_folder'
    WHEN regexp_matches(rest, '(^|/)[_.][^/]*$') THEN 'hidden_name'
    WHEN ends_with(rest, '._COPYING_') THEN 'copying' END AS reason
  FROM p)
SELECT path, reason IS NULL AS visible, reason FROM r
"""


def list_input_files(landed: DataFrame) -> DataFrame:
    """The files a pack would read, with sizes and times; bodies are never read."""
    return visible_files(landed, "length", "modification_time").select(
        "path", "length", "modification_time")


LIST_INPUT_FILES_SQL = VISIBLE_FILES_SQL + "SELECT path, length, modification_time FROM v"


def modified_since(landed: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Visible files modified at or after ``cutoff`` (inclusive; naive times are UTC).

    The cut-off is a timestamp literal, so the comparison is pushed into the
    Parquet scan and row groups outside the window are skipped.
    """
    return (landed.select("path", "modification_time", "length")
            .where(F.col("modification_time") >= F.lit(as_utc(cutoff)))
            .where(is_visible("path"))
            .distinct())


def as_utc(moment: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from an ISO string or datetime (naive means UTC)."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment


MODIFIED_SINCE_SQL = VISIBLE_FILES_SQL + """
SELECT path, modification_time, length FROM v
WHERE modification_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""


def late_landed_files(landed: DataFrame) -> DataFrame:
    """Visible files whose date folder is older than their UTC modification date."""
    files = visible_files(landed, "modification_time")
    folder = date_folder_date(landing_rest("path"))
    modified = utc_date("modification_time")
    return (files.select("path", folder.alias("folder_date"), modified.alias("modified_date"))
            .where(F.col("modified_date") > F.col("folder_date"))
            .withColumn("days_late", F.datediff("modified_date", "folder_date").cast("int")))


LATE_LANDED_FILES_SQL = VISIBLE_FILES_SQL + r"""
, d AS (
  SELECT path, modification_time,
    regexp_extract(regexp_extract(path, '/landing/[^/]+/(.*)$', 1),
      '^(?:[^/]*/)*?(?:(\d{4})/(\d{2})/(\d{2})|dt=(\d{4})-(\d{2})-(\d{2}))/', ['y1','m1','d1','y2','m2','d2']) AS g
  FROM v
), f AS (
  SELECT path,
    TRY_CAST(CASE WHEN g.y1 <> '' THEN g.y1 || '-' || g.m1 || '-' || g.d1
                  WHEN g.y2 <> '' THEN g.y2 || '-' || g.m2 || '-' || g.d2 END AS DATE) AS folder_date,
    CAST(timezone('UTC', modification_time) AS DATE) AS modified_date
  FROM d
)
SELECT path, folder_date, modified_date, CAST(modified_date - folder_date AS INTEGER) AS days_late
FROM f WHERE modified_date > folder_date
"""


def merge_by_path(landed: DataFrame) -> DataFrame:
    """Every visible landed row (repeats kept) numbered in archive key order."""
    # The row number parts the copies of a path, so a path with very many is no single task's work.
    rows = landed.select("path", F.monotonically_increasing_id().alias("copy")).where(is_visible("path"))
    return with_global_position(rows, ["path", "copy"], "pos").select("pos", "path")


MERGE_BY_PATH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY path) - 1 AS BIGINT) AS pos, path
FROM landed_files
WHERE NOT regexp_matches(regexp_extract(path, '/landing/[^/]+/(.*)$', 1), '(^|/)[_.]')
  AND NOT ends_with(path, '._COPYING_')
"""


def _size_measures():
    return [F.count(F.lit(1)).alias("n_files"),
            F.sum("length").cast("bigint").alias("total_bytes"),
            F.min("length").cast("bigint").alias("min_bytes"),
            F.max("length").cast("bigint").alias("max_bytes")]


def pack_report(landed: DataFrame) -> DataFrame:
    """File and byte counts per landing folder over the files a pack would read."""
    return (visible_files(landed, "length")
            .groupBy(landing_dir("path").alias("dir"))
            .agg(*_size_measures()))


PACK_REPORT_SQL = VISIBLE_FILES_SQL + """
SELECT regexp_extract(path, '/landing/([^/]+)', 1) AS dir, count(*) AS n_files,
       CAST(sum(length) AS BIGINT) AS total_bytes, min(length) AS min_bytes, max(length) AS max_bytes
FROM v GROUP BY 1
"""


def pack_report_overall(landed: DataFrame) -> DataFrame:
    """One row of totals over all files a pack would read, with the empty-file count."""
    m = _size_measures()
    return (visible_files(landed, "length")
            .agg(m[0], F.count_if(F.col("length") == 0).alias("n_empty"), *m[1:]))


PACK_REPORT_OVERALL_SQL = VISIBLE_FILES_SQL + """
SELECT count(*) AS n_files, count(*) FILTER (WHERE length = 0) AS n_empty,
       CAST(sum(length) AS BIGINT) AS total_bytes, min(length) AS min_bytes, max(length) AS max_bytes
FROM v
"""


def pack_report_by_extension(landed: DataFrame) -> DataFrame:
    """File and byte counts per lower-cased file extension."""
    return (visible_files(landed, "length")
            .groupBy(file_extension("path").alias("extension"))
            .agg(*_size_measures()))


PACK_REPORT_BY_EXTENSION_SQL = VISIBLE_FILES_SQL + """
, e AS (
  SELECT length, regexp_extract(path, '([^/]*)$', 1) AS name FROM v
)
SELECT CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS extension,
       count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes,
       min(length) AS min_bytes, max(length) AS max_bytes
FROM e GROUP BY 1
"""


def identical_bodies(landed: DataFrame) -> DataFrame:
    """Groups of distinct visible files whose bodies are byte-identical.

    Bodies are reduced to (SHA-256, length) before anything is shuffled.
    """
    files = (landed.where(is_visible("path"))
             .select("path", sha256_hex("content").alias("sha256"), n_bytes("content").alias("n_bytes"))
             .distinct())
    return (files.groupBy("sha256", "n_bytes")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.countDistinct(landing_dir("path")).alias("n_dirs"),
                 F.min("path").alias("first_path"))
            .where(F.col("n_files") >= 2)
            .select("sha256", "n_bytes", "n_files", "n_dirs", "first_path"))


IDENTICAL_BODIES_SQL = """
WITH v AS (
  SELECT DISTINCT path, sha256(content) AS sha256, octet_length(content) AS n_bytes
  FROM landed_files
  WHERE NOT regexp_matches(regexp_extract(path, '/landing/[^/]+/(.*)$', 1), '(^|/)[_.]')
    AND NOT ends_with(path, '._COPYING_')
)
SELECT sha256, CAST(n_bytes AS BIGINT) AS n_bytes, count(*) AS n_files,
       count(DISTINCT regexp_extract(path, '/landing/([^/]+)', 1)) AS n_dirs, min(path) AS first_path
FROM v GROUP BY sha256, n_bytes HAVING count(*) >= 2
"""


@F.pandas_udf(StringType())
def fold_name(paths: pd.Series) -> pd.Series:
    """NFC normalization followed by full Unicode lower-casing (per-row helper)."""
    return paths.map(lambda p: None if p is None else unicodedata.normalize("NFC", p).lower())


def name_collisions(landed: DataFrame) -> DataFrame:
    """Distinct visible paths that become equal on a case-insensitive, normalizing file system.

    Only the path column reaches Python. Folded keys are counted with a
    map-side combined aggregate first; the path lists are gathered only for
    the (rare) folded keys that really collide.
    """
    folded = (visible_files(landed).select("path", fold_name("path").alias("fold")))
    colliding = (folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n_paths"))
                 .where(F.col("n_paths") >= 2))
    return (folded.join(colliding, "fold", "left_semi")
            .groupBy("fold")
            .agg(F.min("path").alias("first_path"),
                 F.count(F.lit(1)).alias("n_paths"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .select("first_path", "n_paths", "paths"))


def file_size_quantiles(landed: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per-folder p50/p90/p99 file sizes from a mergeable quantile sketch.

    ``percentile_approx`` returns the smallest length whose rank reaches
    q x n, within n / ``accuracy`` ranks, and combines partial sketches
    map-side, so a huge folder does not land on one task.
    """
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (visible_files(landed, "length")
            .groupBy(landing_dir("path").alias("dir"))
            .agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
            .select("dir", "n_files",
                    F.col("q")[0].cast("bigint").alias("p50_bytes"),
                    F.col("q")[1].cast("bigint").alias("p90_bytes"),
                    F.col("q")[2].cast("bigint").alias("p99_bytes")))


def approx_distinct_bodies(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per folder: exact distinct visible paths and a HyperLogLog++ estimate of distinct bodies.

    Repeated rows are copies of one file, so they never add a body and need
    no de-duplication before the sketch. Bodies are hashed to 64 bits on the
    executors; only (dir, path, hash) rows move.
    """
    rows = (landed.where(is_visible("path"))
            .select(landing_dir("path").alias("dir"), "path",
                    F.xxhash64("content").alias("body_hash")))
    return (rows.groupBy("dir")
            .agg(F.countDistinct("path").alias("n_files"),
                 F.approx_count_distinct("body_hash", rsd).alias("distinct_bodies")))


def owned_files(landed: DataFrame, source_dirs: DataFrame) -> DataFrame:
    """Distinct visible files with the registered root that owns them: ``path, length, root``.

    A file belongs to the registered root that, followed by ``/``, starts its
    path (the longest, if roots nest). Candidate roots are the path's own
    prefixes at the depths roots have (a handful of distinct values), so the
    match is an equi-join and the choice a map-side combined aggregate.
    """
    depth = F.size(F.split("root", "/"))
    depths = sorted(r[0] for r in source_dirs.select(depth.alias("d")).distinct().collect())
    segs = F.split("path", "/")
    candidates = F.array(*[
        F.when(F.size(segs) > F.lit(d), F.array_join(F.slice(segs, 1, d), "/")) for d in depths
    ]) if depths else F.array()
    files = (visible_files(landed, "length")
             .select("path", "length", F.explode(candidates).alias("root"))
             .where(F.col("root").isNotNull()))
    return (files.join(source_dirs.select("root"), "root")
            .groupBy("path")
            .agg(F.max_by("root", F.length("root")).alias("root"), F.first("length").alias("length")))


def plan_part_count(landed: DataFrame, source_dirs: DataFrame,
                    target_bytes: int = TARGET_PART_BYTES) -> DataFrame:
    """Output file count per registered folder: its setting, else sized by bytes.

    Per-root totals are combined map-side before they meet the registry;
    every registered folder gets a row (0 files when it has none).
    """
    totals = (owned_files(landed, source_dirs).groupBy("root")
              .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes")))
    sized = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target_bytes)))
    return (source_dirs.join(totals, "root", "left")
            .select(F.col("name").alias("dir"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
                    F.coalesce(F.col("out_files"), sized).cast("int").alias("out_files"),
                    "ordered"))


PLAN_PART_COUNT_SQL = VISIBLE_FILES_SQL + """
, o AS (
  SELECT v.path, max(v.length) AS length, arg_max(s.root, length(s.root)) AS root
  FROM v JOIN source_dirs s ON starts_with(v.path, s.root || '/')
  GROUP BY v.path
), t AS (SELECT root, count(*) AS n_files, sum(length) AS total_bytes FROM o GROUP BY root)
SELECT s.name AS dir, CAST(coalesce(t.n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(t.total_bytes, 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(s.out_files, greatest(1, ceil(coalesce(t.total_bytes, 0) / 536870912.0))) AS INTEGER) AS out_files,
       s.ordered
FROM source_dirs s LEFT JOIN t ON s.root = t.root
"""



# HDFS default block size: each file costs one namespace object plus one per started block.
BLOCK_BYTES = 134_217_728


def namespace_savings(landed: DataFrame, source_dirs: DataFrame, block_bytes: int = BLOCK_BYTES,
                      target_bytes: int = TARGET_PART_BYTES) -> DataFrame:
    """Filesystem objects (files plus blocks) each registered folder holds now and after packing.

    Before: every visible file is one object plus one per started block
    (empty files have none). After: the folder's planned output files, each
    holding an equal share of its bytes. Shows where packing relieves the
    namespace most.
    """
    blocks = F.ceil(F.col("length") / F.lit(block_bytes))
    before = (owned_files(landed, source_dirs).groupBy("root")
              .agg(F.sum(blocks).alias("blocks_before")))
    plan = plan_part_count(landed, source_dirs, target_bytes).join(
        source_dirs.select(F.col("name").alias("dir"), "root"), "dir")
    share = F.col("total_bytes") / F.col("out_files")
    blocks_after = (F.col("out_files") * F.ceil(share / F.lit(block_bytes))).cast("bigint")
    blocks_before = F.coalesce(F.col("blocks_before"), F.lit(0)).cast("bigint")
    return (plan.join(before, "root", "left")
            .select("dir", "n_files", blocks_before.alias("blocks_before"),
                    (F.col("n_files") + blocks_before).alias("objects_before"),
                    "out_files", blocks_after.alias("blocks_after"),
                    (F.col("out_files") + blocks_after).cast("bigint").alias("objects_after")))


NAMESPACE_SAVINGS_SQL = VISIBLE_FILES_SQL + """
, o AS (
  SELECT v.path, max(v.length) AS length, arg_max(s.root, length(s.root)) AS root
  FROM v JOIN source_dirs s ON starts_with(v.path, s.root || '/')
  GROUP BY v.path
), t AS (
  SELECT root, count(*) AS n_files, sum(length) AS total_bytes, sum(ceil(length / 134217728.0)) AS blocks
  FROM o GROUP BY root
), p AS (
  SELECT s.name AS dir, CAST(coalesce(t.n_files, 0) AS BIGINT) AS n_files,
         CAST(coalesce(t.blocks, 0) AS BIGINT) AS blocks_before, coalesce(t.total_bytes, 0) AS total_bytes,
         CAST(coalesce(s.out_files, greatest(1, ceil(coalesce(t.total_bytes, 0) / 536870912.0))) AS INTEGER) AS out_files
  FROM source_dirs s LEFT JOIN t ON s.root = t.root
)
SELECT dir, n_files, blocks_before, n_files + blocks_before AS objects_before, out_files,
       CAST(out_files * ceil(total_bytes / out_files / 134217728.0) AS BIGINT) AS blocks_after,
       CAST(out_files + out_files * ceil(total_bytes / out_files / 134217728.0) AS BIGINT) AS objects_after
FROM p
"""
