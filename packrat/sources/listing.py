"""List the files below folders on the executors, as a table.

The folders still to be listed form a frontier. In each round every task lists its
share of them and goes on below until it has seen ``_FOLDERS_PER_TASK``; the folders
left then form the next frontier, dealt out evenly again. The driver sees neither
files nor folders, only whether any folder is left.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.fs import SessionFs
from packrat.functions.paths import COPYING_SUFFIX, HIDDEN_PREFIXES
from packrat.session import stored

_FOLDERS_PER_TASK = 500
_ENTRIES = "path string, modification_time timestamp, length bigint, is_folder boolean"


def open_filesystem(uri: str):
    """The Arrow filesystem of a URI, and what stands before its paths in URIs as Spark prints them.

    Raises if Arrow does not know the filesystem.
    """
    from pyarrow import fs
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "file:"
    root = f"{scheme}://{rest[2:].split('/', 1)[0]}"
    filesystem, path = fs.FileSystem.from_uri(root + "/")
    # Object stores count the bucket as the first part of a path.
    return filesystem, f"{scheme}://" if path.strip("/") else root


def known_to_arrow(uri: str) -> bool:
    try:
        open_filesystem(uri)
        return True
    except Exception:
        return False


def _is_hidden(name: str, is_folder: bool) -> bool:
    return name[:1] in HIDDEN_PREFIXES or (not is_folder and name.endswith(COPYING_SUFFIX))


def _walk(deep: bool):
    """List folders, and with ``deep`` those below them; folders that are left over come last."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        opened: dict = {}

        def entries(uri: str) -> Iterator[tuple]:
            root = uri.split("/", 3)[:3] if "://" in uri else ["file:"]
            filesystem, prefix = opened.setdefault("/".join(root), None) or open_filesystem(uri)
            opened["/".join(root)] = filesystem, prefix
            own = filesystem.get_file_info(uri[len(prefix):])
            found = [own] if own.type == fs.FileType.File else filesystem.get_file_info(fs.FileSelector(own.path))
            for info in found:
                is_folder = info.type == fs.FileType.Directory
                if info is own or not _is_hidden(info.base_name, is_folder):
                    yield prefix + info.path, info.mtime, info.size or 0, is_folder

        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[], [], [], []]
            rows.clear()
            kinds = pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.bool_()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["path", "modification_time", "length", "is_folder"])

        frontier, seen = deque(), 0
        for given in batches:
            frontier.extend(given.column(0).to_pylist())
            while frontier and seen < _FOLDERS_PER_TASK:
                seen += 1
                for row in entries(frontier.popleft()):
                    if deep and row[3]:
                        frontier.append(row[0])
                    else:
                        rows.append(row)
                if len(rows) > 10_000:
                    yield batch()
        rows.extend((path, None, 0, True) for path in frontier)
        yield batch()
    return walk


def list_files(spark: SparkSession, roots: list[str], recursive: bool = True) -> DataFrame:
    """Every visible file of ``roots`` (files and folders) as ``path, modification_time, length``.

    Without ``recursive``, a visible subfolder is an error. Roots themselves may have
    hidden names. A file below two roots is listed for each. A filesystem that Arrow
    cannot open is listed through the session instead, on the driver.
    """
    fs = SessionFs(spark)
    roots = [fs.qualify(r) for r in roots]
    if roots and not known_to_arrow(roots[0]):
        return _list_through_session(spark, fs, roots, recursive)
    frontier = spark.createDataFrame(pa.table({"path": pa.array(roots, pa.string())})).repartition(
        max(1, min(len(roots) // 50, 1_000)))
    files = None
    while True:
        found = stored(frontier.mapInArrow(_walk(recursive), _ENTRIES), "listing")
        here = found.where("not is_folder").drop("is_folder")
        files = here if files is None else files.unionByName(here)
        left = found.where("is_folder").select("path")
        some = left.first()
        if some is None:
            return files
        if not recursive:
            raise IsADirectoryError(f"input folder holds a subfolder (pass recursive=True to read it): {some.path}")
        frontier = left.repartition(max(spark.sparkContext.defaultParallelism, left.count() // 50))


def _list_through_session(spark: SparkSession, fs: SessionFs, roots: list[str], recursive: bool) -> DataFrame:
    rows, frontier = [], deque(roots)
    while frontier:
        uri = frontier.popleft()
        for info in fs.list_dir(uri):
            name = info.path.rsplit("/", 1)[1]
            if info.path != uri and _is_hidden(name, info.is_dir):
                continue
            if not info.is_dir:
                rows.append((info.path, info.modification_time_ms, info.length))
            elif recursive:
                frontier.append(info.path)
            else:
                raise IsADirectoryError(f"input folder holds a subfolder (pass recursive=True to read it): {info.path}")
    listed = spark.createDataFrame(rows, "path string, ms bigint, length bigint")
    return listed.select("path", F.timestamp_millis("ms").alias("modification_time"), "length")
