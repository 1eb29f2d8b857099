"""SequenceFile archive writer.

An archive is a folder holding ``part-r-00000`` ... ``part-r-<n-1>``
(SequenceFiles, key ``Text`` = full path, value ``BytesWritable`` = body,
uncompressed) and a ``_SUCCESS`` marker.

``write_archives`` writes any number of archives in ONE Spark job: every
output file of every archive is one Spark partition, placed by
``repartitionById`` and sorted inside the partition by key (Tungsten sort,
spills to disk). An output file that is too large for one task is written in
pieces, a range of keys each, which are then joined to one file. The format's own ``SequenceFileOutputFormat`` writes the parts
into a hidden staging folder; the driver then moves each part to its archive
and renames each finished archive into place. A folder without ``_SUCCESS``
is never an archive, and a complete archive is never overwritten.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.fs import SessionFs, parallel, parent_of

TEXT_CLASS = "org.apache.hadoop.io.Text"
BYTES_CLASS = "org.apache.hadoop.io.BytesWritable"
SEQUENCEFILE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
SUCCESS = "_SUCCESS"
SYNC_BYTES = 16
# Output files land in a hidden staging folder and archives are renamed into
# place only when complete, so the committer need not make the job atomic
# itself: algorithm 2 moves each task's file once, at task commit.
STAGING_WRITE_CONF = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def part_name(n: int) -> str:
    """Output file name of reducer ``n``."""
    return f"part-r-{n:05d}"


@dataclass(frozen=True)
class ArchiveLayout:
    """Target folder URI of one archive and how many output files it gets.

    A single output file may be written in several ``pieces``, which take one partition each.
    """
    uri: str
    n_files: int
    pieces: int = 1


def _checked_pair(row):
    path, content = row[0], row[1]
    if path is None:
        raise ValueError("cannot write a record with a null key: column 'path' is null")
    if content is None:
        raise ValueError(f"cannot write a record with a null value: column 'content' is null for key {path!r}")
    return path, content


def write_archives(df: DataFrame, part_col: str, layouts: list[ArchiveLayout],
                   key_col: str = "path", value_col: str = "content",
                   sort_cols: list | None = None, first_per_key: bool = False) -> list[str]:
    """Write archives whose output files are Spark partitions ``0 .. total-1``.

    ``part_col`` holds each row's global output-file index: output file ``j``
    of ``layouts[i]`` is index ``sum(n_files of layouts[:i]) + j``, where a file in
    pieces counts once for each of them. Rows are
    sorted by key inside each output file (or by ``sort_cols``). With
    ``first_per_key``, only the first record of each run of equal keys is
    written, so sorting ties by preference de-duplicates without a second
    shuffle. Returns the archive URIs. Fails before writing anything if a
    target exists.
    """
    if not layouts:
        return []
    spark = df.sparkSession
    fs = SessionFs(spark)
    uris = parallel(fs.qualify, [l.uri for l in layouts])
    if len(set(uris)) != len(uris):
        raise ValueError("two archives share one target folder")
    taken = [u for u, there in zip(uris, parallel(fs.exists, uris)) if there]
    if taken:
        raise FileExistsError(f"output folder already exists: {taken[0]}")
    total = sum(l.n_files * l.pieces for l in layouts)
    if min(l.n_files for l in layouts) < 1:
        raise ValueError("every archive needs at least one output file")
    if any(l.pieces > 1 and l.n_files > 1 for l in layouts):
        raise ValueError("only a single output file can be written in pieces")
    if any(l.pieces > 1 and not can_join_pieces(u) for l, u in zip(layouts, uris)):
        raise ValueError("output files can be joined from pieces only in a file: folder")

    staging = f"{parent_of(uris[0])}/_packrat-staging-{uuid.uuid4().hex}"
    try:
        _write_and_place(df, part_col, layouts, uris, total, staging, key_col, value_col,
                         sort_cols or [key_col], first_per_key)
    finally:
        # The staging folder was made by this call; it is hidden either way.
        if fs.exists(staging):
            fs.delete_own(staging)
    return uris


def _first_of_each_key(records):
    previous = object()
    for key, value in records:
        if key != previous:
            yield key, value
        previous = key


def _session_settings(spark) -> dict[str, str]:
    """Settings of the session that are not Spark's own, such as those of the output format."""
    return {k: v for k, v in spark.conf.getAll.items() if not k.startswith("spark.")}


def can_join_pieces(uri: str) -> bool:
    """Whether several tasks can write one file there, each at its own place."""
    return uri.startswith("file:")


def _with_mark(piece, own: bytes, common: bytes, chunk: int = 1 << 23) -> Iterator[bytes]:
    """The rest of an opened file, with its sync marks ``own`` replaced by ``common``."""
    held = b""
    while data := piece.read(chunk):
        held = (held + data).replace(own, common)
        # The end may be the beginning of a mark.
        ready = max(0, len(held) - len(own) + 1)
        yield held[:ready]
        held = held[ready:]
    yield held


def _join_pieces(spark: SparkSession, files: list[list[str]], empty: str) -> None:
    """Extend the first file of each list by the records of the others, in their order.

    One task copies one file, to its own place. ``empty`` is an output file without
    records: its length is that of every header. A header ends with the file's sync
    mark, random bytes that stand between records too; the copies take the first file's.
    """
    fs = SessionFs(spark)
    header = fs.status(empty).length
    copies = []
    for first, *others in files:
        end = fs.status(first).length
        for other in others:
            copies.append((other.removeprefix("file:"), first.removeprefix("file:"), end))
            end += fs.status(other).length - header

    def copy(task):
        source, target, start = task
        with open(source, "rb") as piece, open(target, "r+b") as joined:
            own, common = piece.read(header)[-SYNC_BYTES:], joined.read(header)[-SYNC_BYTES:]
            joined.seek(start)
            for data in _with_mark(piece, own, common):
                joined.write(data)

    spark.sparkContext.parallelize(copies, len(copies)).foreach(copy)


def _write_and_place(df, part_col, layouts, uris, total, staging, key_col, value_col, sort_cols,
                     first_per_key):
    spark = df.sparkSession
    fs = SessionFs(spark)
    written = f"{staging}/parts"
    conf = _session_settings(spark) | STAGING_WRITE_CONF
    rows = (df.repartitionById(total, F.col(part_col).cast("int"))
            .sortWithinPartitions(*sort_cols)
            .select(key_col, value_col))
    pairs = rows.rdd.map(_checked_pair)
    if first_per_key:
        pairs = pairs.mapPartitions(_first_of_each_key, preservesPartitioning=True)
    pairs.saveAsNewAPIHadoopFile(
        written, SEQUENCEFILE_OUTPUT, keyClass=TEXT_CLASS, valueClass=BYTES_CLASS, conf=conf)

    present = set(fs.list_names(written))
    missing = [i for i in range(total) if part_name(i) not in present]
    filler = f"{staging}/empty"
    in_pieces = any(l.pieces > 1 for l in layouts)
    if missing or in_pieces:
        # Partitions the optimizer proved empty wrote no file; an empty reducer
        # still writes a header-only output file, so add those. One more shows
        # where the headers of pieces end.
        spark.sparkContext.parallelize([], len(missing) + in_pieces).saveAsNewAPIHadoopFile(
            filler, SEQUENCEFILE_OUTPUT, keyClass=TEXT_CLASS, valueClass=BYTES_CLASS, conf=conf)
    filler_of = {idx: f"{filler}/{part_name(k)}" for k, idx in enumerate(missing)}

    starts, offset = [], 0
    for layout in layouts:
        starts.append(offset)
        offset += layout.n_files * layout.pieces

    def written_file(idx: int) -> str:
        return filler_of.get(idx, f"{written}/{part_name(idx)}")

    if in_pieces:
        _join_pieces(spark, [[written_file(start + k) for k in range(l.pieces)]
                             for start, l in zip(starts, layouts) if l.pieces > 1], f"{filler}/{part_name(len(missing))}")

    def place(i: int) -> None:
        layout, uri = layouts[i], uris[i]
        assembled = f"{staging}/archive-{i}"
        fs.mkdirs(assembled)
        for j in range(layout.n_files):
            fs.move(written_file(starts[i] + j), f"{assembled}/{part_name(j)}")
        fs.touch(f"{assembled}/{SUCCESS}")
        fs.mkdirs(parent_of(uri))
        fs.rename(assembled, uri)

    parallel(place, range(len(layouts)))

_PART_NUMBER = re.compile(r"(\d+)$")


def part_number(name: str) -> int | None:
    """``N`` of an output file named ``part-r-0000N`` (or ``part-0000N``)."""
    m = _PART_NUMBER.search(name)
    return int(m.group(1)) if m else None


def write_sequencefile(df: DataFrame, out: str, num_parts: int = 1, ordered: bool = False) -> str:
    """Write ``path, content`` pairs as a new archive folder ``out`` (refused if it exists).

    Keys and values must not be null; the error names the column.
    """
    from packrat.plans.pack import pack_frame
    return pack_frame(df.select("path", "content"), out, num_parts=num_parts, ordered=ordered)
