"""SequenceFile archive reader: archives back into a table of records.

Files are read with the format's own ``SequenceFileInputFormat``, which starts a split
of a large file at a sync mark. Each task numbers the records of its split in physical
order; in a file of several splits, the record counts of the earlier ones come on top.
``(archive, file_no, pos)`` then identifies every record exactly, repeated
keys, empty bodies and unsorted files included.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from packrat.fs import SessionFs, base_name, glob_escape, parallel
from packrat.session import listing_parallelism
from packrat.sinks.sequencefile import BYTES_CLASS, SUCCESS, TEXT_CLASS, part_number

SEQUENCEFILE_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"

RECORD_SCHEMA = StructType([
    StructField("archive", StringType(), False),
    StructField("file_no", IntegerType(), True),
    StructField("pos", LongType(), False),
    StructField("path", StringType(), False),
    StructField("content", BinaryType(), False),
])

# Files up to about this size are read by one task, larger ones by several.
SPLIT_BYTES = 268_435_456


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def archive_files(spark: SparkSession, archive: str) -> list[tuple[str, str, int | None]]:
    """Visible output files of one archive folder as ``(archive, file, file_no)``, in name order.

    ``_SUCCESS``, checksum files and any other hidden name are skipped.
    """
    fs = SessionFs(spark)
    archive = fs.qualify(archive)
    files = sorted((f for f in fs.list_dir(archive) if not f.is_dir and not _hidden(base_name(f.path))),
                   key=lambda f: base_name(f.path))
    return [(archive, f.path, part_number(base_name(f.path))) for f in files]


def find_archives(spark: SparkSession, root: str) -> list[str]:
    """Archive folders below ``root``: folders holding ``_SUCCESS``, outside hidden folders."""
    fs = SessionFs(spark)
    root = fs.qualify(root)
    found = set()
    for f in fs.list_files(root):
        rel = f.path[len(root):].strip("/").split("/")
        if base_name(f.path) == SUCCESS and not any(_hidden(seg) for seg in rel[:-1]):
            found.add(f.path[: -len(SUCCESS) - 1])
    return sorted(found)


def read_archives(spark: SparkSession, archives: list[str], require_success: bool = True) -> DataFrame:
    """All records of the given archive folders: ``archive, file_no, pos, path, content``.

    Output files are listed by one Spark listing over all folders (hidden
    names such as ``_SUCCESS`` and checksum files are skipped there).
    """
    fs = SessionFs(spark)
    archives = parallel(fs.qualify, archives)
    if require_success:
        complete = parallel(lambda a: fs.exists(f"{a}/{SUCCESS}"), archives)
        missing = [a for a, ok in zip(archives, complete) if not ok]
        if missing:
            raise FileNotFoundError(f"not a complete archive (no {SUCCESS}): {missing[0]}")
    if not archives:
        return read_sequencefiles(spark, [])
    with listing_parallelism(spark):
        listed = (spark.read.format("binaryFile").load([glob_escape(a) for a in archives])
                  .select("path").collect())
    owner = {a: a for a in archives}
    files = []
    for r in listed:
        folder, name = r.path.rsplit("/", 1)
        if folder in owner and not _hidden(name):
            files.append((folder, r.path, part_number(name)))
    files.sort(key=lambda f: (f[0], base_name(f[1])))
    return read_sequencefiles(spark, files)


def read_sequencefiles(spark: SparkSession, files: list[tuple[str, str, int | None]],
                       split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of explicit output files given as ``(archive, file URI, file_no)``.

    Files larger than ``split_bytes`` are read by several tasks, and once more to count the records of each.
    """
    sc = spark.sparkContext
    if not files:
        return spark.createDataFrame(sc.emptyRDD(), RECORD_SCHEMA)
    # The list of paths is parted by commas; a backslash makes the next character plain.
    inputs = [re.sub(r"([\\,])", r"\\\1", glob_escape(uri)) for _, uri, _ in files]
    # One listing thread keeps the splits in the order of the paths, which names their archives.
    rdd = sc.newAPIHadoopRDD(
        SEQUENCEFILE_INPUT, TEXT_CLASS, BYTES_CLASS,
        conf={"mapreduce.input.fileinputformat.inputdir": ",".join(inputs),
              "mapreduce.input.fileinputformat.list-status.num-threads": "1",
              "mapreduce.input.fileinputformat.split.minsize": str(split_bytes),
              "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)})
    if rdd.getNumPartitions() == len(files):
        owners = [(archive, file_no, 0) for archive, _, file_no in files]
    else:
        owners = _split_owners(spark, rdd, files)

    def number(index, records):
        archive, file_no, before = owners[index]
        for pos, (key, value) in enumerate(records, before):
            yield archive, file_no, pos, key, bytes(value)

    # Rows come from the format's reader with known types; skip per-row schema checks.
    return spark.createDataFrame(rdd.mapPartitionsWithIndex(number), RECORD_SCHEMA, verifySchema=False)


def _split_owners(spark: SparkSession, rdd, files: list[tuple[str, str, int | None]]) -> list[tuple[str, int | None, int]]:
    """For each split its archive, file number and the count of records before it in its file.

    Splits follow the order of the files, and within a file its bytes. One small row per split reaches the driver.
    """
    counted = spark.createDataFrame(
        rdd.mapPartitionsWithIndex(lambda index, records: [(index, sum(1 for _ in records))]), "split int, n bigint")
    found = sorted(counted.select("split", "n", F.input_file_block_start().alias("start")).collect())
    owners, file, before = [], -1, 0
    for _, n, start in found:
        if start == 0:
            file, before = file + 1, 0
        archive, _, file_no = files[file]
        owners.append((archive, file_no, before))
        before += n
    return owners


def read_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Read one archive folder (or every archive below ``path``) as ``path, content``.

    Record order is not guaranteed across files; sort when order matters, or
    use ``read_archives`` to get each record's file and position.
    """
    fs = SessionFs(spark)
    if fs.exists(f"{path.rstrip('/')}/{SUCCESS}"):
        archives = [path]
    else:
        archives = find_archives(spark, path)
        if not archives:
            raise FileNotFoundError(f"no complete archive at or below {path}")
    return read_archives(spark, archives).select("path", "content")
