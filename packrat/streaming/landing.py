"""Continuous packing of a landing tree with Structured Streaming.

Each run lists the tree on the executors and stores the files that no earlier
run has listed as rows, in ``<checkpoint>/listings``. A stream reads these rows;
every micro-batch's files are read on the executors and packed into their own
one-file archive ``<out_root>/batch-<id>``. The driver holds no file names: a
stream of the files themselves would keep and list all of them there.

The stream's checkpoint remembers which listings were taken, and each archive is
written through a staging folder and renamed into place, so after a stop and
restart no file is lost or packed twice and no partial archive is ever visible.
Empty files are listed and packed like others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.fs import SessionFs, glob_escape
from packrat.plans.pack import pack_frame
from packrat.session import LISTING_PARALLELISM, listing_parallelism
from packrat.sources.listing import known_to_arrow, list_files
from packrat.sources.matches import with_bodies

_LISTED = "path string, length bigint"
# A task reads about this many files or bytes.
_TASK_FILES, _TASK_BYTES = 2_000, 128 << 20


def archive_name(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"


def _list_new_files(spark: SparkSession, fs: SessionFs, root: str, listings: str, max_files: int | None) -> None:
    """Store the files of the tree that ``listings`` does not hold yet, at most ``max_files`` in a file."""
    new = list_files(spark, [root]).select("path", "length")
    if fs.exists(listings):
        new = new.join(_listed(spark, listings).select("path"), "path", "left_anti")
    if max_files:
        new = new.coalesce(1)
    staging = f"{listings}/_staging-{uuid.uuid4().hex}"
    new.write.option("maxRecordsPerFile", max_files or 0).parquet(staging)
    fs.rename(staging, f"{listings}/run-{uuid.uuid4().hex}")


def _listed(spark: SparkSession, listings: str) -> DataFrame:
    return spark.read.schema(_LISTED).option("recursiveFileLookup", "true").parquet(listings)


def _read_listed(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """``path, length, content`` of listed files."""
    if known_to_arrow(root):
        count, size = files.agg(F.count(F.lit(1)), F.sum("length")).first()
        tasks = max(spark.sparkContext.defaultParallelism, count // _TASK_FILES, (size or 0) // _TASK_BYTES)
        return with_bodies(files.select(F.lit("").alias("group"), "path").repartition(tasks), root).drop("group")
    # Other filesystems are read by Spark's own source, which takes the names from the driver and leaves out empty files.
    empty = files.where("length = 0").withColumn("content", F.lit(b""))
    paths = [glob_escape(r.path) for r in files.where("length > 0").select("path").collect()]
    if not paths:
        return empty
    return spark.read.format("binaryFile").load(paths).select("path", "length", "content").unionByName(empty)


def _pack_batch(root: str, out_root: str, num_parts: int | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{out_root}/{archive_name(batch_id)}"
        if not SessionFs(spark).exists(target) and not batch.isEmpty():
            pack_frame(_read_listed(spark, batch, root), target, num_parts=num_parts)
    return handle


def run_landing_pack_stream(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            listing_tasks: int = LISTING_PARALLELISM, num_parts: int | None = 1):
    """Pack every file that appeared in ``landing_root`` since the last run; returns when drained.

    ``listing_tasks`` caps the tasks Spark uses to list a batch's files while
    this query runs, where it does so; the session's own setting is restored
    afterwards. Each archive has ``num_parts`` output files (None: a count by
    bytes) and, if given, at most ``max_files_per_trigger`` records.
    """
    fs = SessionFs(spark)
    root = fs.qualify(landing_root)
    out_root = fs.qualify(out_root) if fs.exists(out_root) else out_root.rstrip("/")
    checkpoint = checkpoint.rstrip("/")
    listings = f"{checkpoint}/listings"
    if fs.exists(f"{checkpoint}/offsets") and not fs.exists(listings):
        raise ValueError(f"the checkpoint holds no listings, so it is not one of this stream: {checkpoint}")
    _list_new_files(spark, fs, root, listings, max_files_per_trigger)
    reader = spark.readStream.schema(_LISTED).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", 1)
    with listing_parallelism(spark, listing_tasks):
        query = (reader.parquet(listings).writeStream
                 .foreachBatch(_pack_batch(root, out_root, num_parts))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    return query
