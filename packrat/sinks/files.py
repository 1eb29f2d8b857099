"""Write table rows out as individual files (the inverse of a pack).

Executors write the files themselves through Arrow's filesystem layer
(local, HDFS or object stores), one task per partition; the driver only
checks targets and renames finished folders into place. Writes are
idempotent per file, so a retried task rewrites the same bytes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packrat.fs import SessionFs, parent_of
from packrat.session import stored
from packrat.sources.listing import known_to_arrow, open_filesystem

REPORT_SCHEMA = "folder string, rel_path string, n_bytes bigint, sha256 string"


def _file_writer(staging: str):
    """Per-partition writer: rows arrive sorted by target, preferred row first.

    Bodies are written straight from the incoming batch, so a task holds one batch and one file read back.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = open_filesystem(staging)
        base = staging[len(prefix):]
        made, last = set(), None
        for batch in batches:
            rows, bodies = [], batch.column(2)
            for i, target in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if target == last:
                    continue
                last = target
                path = "/".join((base, *target))
                parent = path.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(path, compression=None) as out:
                    out.write(bodies[i].as_buffer())
                with filesystem.open_input_stream(path, compression=None) as back:
                    written = back.read()
                rows.append((*target, len(written), hashlib.sha256(written).hexdigest()))
            columns = list(zip(*rows)) or [[], [], [], []]
            kinds = pa.string(), pa.string(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["folder", "rel_path", "n_bytes", "sha256"])
    return write


def _write_through_session(rows: DataFrame, staging: str) -> DataFrame:
    """Write files with the session's own filesystem, one body at a time, on the driver."""
    fs = SessionFs(rows.sparkSession)
    report, last = [], None
    for row in rows.toLocalIterator():
        if (row.folder, row.rel_path) != last:
            last = row.folder, row.rel_path
            target = f"{staging}/{row.folder}/{row.rel_path}"
            fs.write_file(target, bytes(row.content))
            written = fs.read_file(target)
            report.append((*last, len(written), hashlib.sha256(written).hexdigest()))
    return rows.sparkSession.createDataFrame(report, REPORT_SCHEMA)


def write_files(df: DataFrame, root: str, folder: Column, rel_path: Column,
                prefer: list[Column] | None = None) -> DataFrame:
    """Write every row's ``content`` to ``<root>/<folder>/<rel_path>``.

    ``folder`` names a new folder below ``root`` (one per distinct value);
    no target folder may exist yet. When several rows target one file, the
    greatest by ``prefer`` wins. Rows of one file meet in one task through a
    single hash shuffle; the task sorts them and writes the winner. Each
    folder is assembled in a hidden staging folder and renamed into place
    when the job has finished, so a failed run exposes no partial folder.

    An empty ``rel_path``, or one that climbs out by ``..``, is an error before
    anything is written. Returns ``folder, rel_path, n_bytes, sha256`` of the
    files as read back after writing,
    materialized in the checkpoint folder. A filesystem that Arrow cannot open is
    written through the session on the driver, which is far slower.
    """
    fs = SessionFs(df.sparkSession)
    root = fs.qualify(root)
    prefer = prefer or []
    rows = df.select(folder.alias("folder"), rel_path.alias("rel_path"), F.col("content"),
                     *[p.alias(f"_p{i}") for i, p in enumerate(prefer)])
    outside = rows.where(F.col("rel_path").isNull() | (F.col("rel_path") == "")
                         | F.concat(F.lit("/"), "rel_path", F.lit("/")).contains("/../")).select("rel_path").first()
    if outside:
        raise ValueError(f"not a path below the target folder: {outside.rel_path!r}")
    folders = [r.folder for r in rows.select("folder").distinct().collect()]
    for f in folders:
        if fs.exists(f"{root}/{f}"):
            raise FileExistsError(f"target folder already exists: {root}/{f}")
    staging = f"{root}/_packrat-staging-{uuid.uuid4().hex}"
    order = [F.col("folder"), F.col("rel_path")] + [F.col(f"_p{i}").desc() for i in range(len(prefer))]
    placed = (rows.repartition("folder", "rel_path")
              .sortWithinPartitions(*order)
              .select("folder", "rel_path", "content"))
    try:
        report = (stored(placed.mapInArrow(_file_writer(staging), REPORT_SCHEMA), "written") if known_to_arrow(root)
                  else _write_through_session(placed, staging))
        for f in folders:
            fs.mkdirs(parent_of(f"{root}/{f}"))
            fs.rename(f"{staging}/{f}", f"{root}/{f}")
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
    return report
