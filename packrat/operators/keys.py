"""Generic pack steps over any ``path, content`` DataFrame: key, merge in key order, report sizes.

These are the building blocks of a pack, usable on a whole-file scan
(``read_whole_files``) or on archive records (``read_archives``) alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packrat.plans.pack import ArchivePlan, assign_parts


def key_by_path(files: DataFrame) -> DataFrame:
    """Pair each body with its file's fully qualified, unescaped path: ``path, content``.

    One row out per row in; files with equal bodies stay separate.
    """
    return files.select("path", "content")


def merge_by_path(records: DataFrame, num_parts: int = 1, ordered: bool = False) -> DataFrame:
    """Spread records over ``num_parts`` partitions, each sorted by key, as reducers would.

    Hashed by key by default; with ``ordered`` the partitions, taken in
    order, form one key-sorted sequence. Nothing is aggregated or dropped.
    """
    grouped = records.withColumn("_g", F.lit("merge"))
    placed = assign_parts(grouped, "_g", [ArchivePlan("merge", "", num_parts, ordered)])
    return (placed.repartitionById(num_parts, "_part")
            .sortWithinPartitions("path")
            .drop("_g", "_part"))


def size_report(files: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """File and byte counts, overall or per group: ``*by, n_files, total_bytes, min_bytes, max_bytes``.

    Works on scans and on archive records, so a source and its archive can
    be compared. Payload bytes only; partial counts combine map-side.
    """
    size = F.length("content").cast("bigint")
    sized = files.select(*by, size.alias("_size"))
    grouped = sized.groupBy(*by) if by else sized.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("n_files"),
                       F.sum("_size").cast("bigint").alias("total_bytes"),
                       F.min("_size").alias("min_bytes"),
                       F.max("_size").alias("max_bytes"))
