"""Archive jobs beyond the single pack: per-folder and per-day packs, incremental
packs, merging and compacting archives, and extracting archives back to files.

Each job is one Spark plan with one shuffle of the bodies; the number of
archives never changes that (all archives are written by one job, see
``packrat.sinks.sequencefile``). Driver-side lists are bounded by the number
of archives or registered folders, never by the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.fs import SessionFs
from packrat.functions import date_folder_date, date_folder_prefix, n_bytes, sha256_hex
from packrat.operators.archives import files_that_can_hold, with_digests
from packrat.plans.pack import TARGET_PART_BYTES, ArchivePlan, assign_parts, pack_frame, part_count, piece_count, write_planned
from packrat.sinks.files import write_files
from packrat.sinks.sequencefile import ArchiveLayout, part_name, write_archives
from packrat.sources.sequencefile import read_sequencefiles
from packrat.sources.whole_files import read_whole_files


def relative_to(path, root: str) -> Column:
    """Text of ``path`` below ``root`` (null for paths outside it)."""
    p = F.col(path) if isinstance(path, str) else path
    prefix = root.rstrip("/") + "/"
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))


def landing_relative(path) -> Column:
    """Text of a key after its first ``/landing/`` (the folder and below)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"(?s)/landing/(.*)$", 1)


def write_table_archive(pairs: DataFrame, out: str, copies_share_keys: bool = False,
                        num_parts: int | None = 1) -> str:
    """Write ``path, content`` rows straight from a table as an archive of ``num_parts`` files (None: by bytes).

    With ``copies_share_keys`` (rows with equal paths are copies) each path is
    written once; the writer drops the repeats after its sort, so this costs
    no extra shuffle of the bodies. A column ``length`` saves reading bodies for their sizes.
    """
    columns = [c for c in ("path", "content", "length") if c in pairs.columns]
    return pack_frame(pairs.select(*columns), out, num_parts=num_parts, first_per_key=copies_share_keys)


def merge_archives(records: DataFrame, out: str, num_parts: int | None = 1) -> str:
    """Merge every record of every archive into one key-sorted archive; nothing is dropped.

    Several output files (``num_parts``, or None for a count by bytes) follow each other in key order.
    """
    return pack_frame(records.select("path", "content"), out, num_parts=num_parts, ordered=True)


def newest_first() -> list[Column]:
    """Sort order putting the newest archived version of a key first."""
    return [F.col("packed_at").desc(), F.col("archive").desc(), F.col("file_no").desc(), F.col("pos").desc()]


def compact_by_folder(records: DataFrame, out_root: str, folder: Column,
                      target_bytes: int | None = None) -> dict[str, str]:
    """One new sorted archive per folder with only the newest record of every key.

    Records are routed to their folder's output file, sorted there by key
    and then newest first, and the writer keeps the first record of each
    key: the de-duplication rides on the pack's single shuffle. Each archive
    has one output file, or with ``target_bytes`` one per that many bytes,
    range-partitioned so the files stay in key order across each other.
    """
    rows = records.select("path", "content", "archive", "packed_at", "file_no", "pos", folder.alias("_folder"))
    sizes = {r[0]: r[1] or 0 for r in rows.groupBy("_folder")
             .agg(F.sum(F.length("content")).alias("b")).collect() if r[0] is not None}
    folders = sorted(sizes)
    out_root = SessionFs(records.sparkSession).qualify(out_root)
    plans = []
    for f in folders:
        n_files = part_count(sizes[f], target_bytes) if target_bytes else 1
        plans.append(ArchivePlan(f, f"{out_root}/{f}", n_files, True, piece_count(out_root, n_files, sizes[f])))
    placed = assign_parts(rows, "_folder", plans)
    uris = write_archives(placed, "_part", [ArchiveLayout(p.uri, p.n_files, p.pieces) for p in plans],
                          sort_cols=[F.col("path")] + newest_first(), first_per_key=True)
    return dict(zip(folders, uris))


def extract_archives(records: DataFrame, out_root: str, rel_path: Column | None = None) -> DataFrame:
    """Unpack archives into ``<out_root>/<archive folder name>/<key below /landing/>``.

    A key stored twice in one archive is written once, from the record with
    the greatest (file_no, pos). Returns ``archive, rel_path, n_bytes, sha256``
    per written file.
    """
    name = F.regexp_extract("archive", r"([^/]+)/*$", 1)
    clash = (records.select("archive", name.alias("n")).distinct()
             .groupBy("n").count().where(F.col("count") > 1).limit(1).collect())
    if clash:
        raise ValueError(f"two archives share the folder name {clash[0]['n']!r}")
    rel = rel_path if rel_path is not None else landing_relative("path")
    report = write_files(records, out_root, name, rel, prefer=[F.col("file_no"), F.col("pos")])
    names = records.select("archive", name.alias("folder")).distinct()
    return report.join(names, "folder").select("archive", "rel_path", "n_bytes", "sha256")


def pack_per_source_dir(spark: SparkSession, landing_root: str, registry: DataFrame, out_root: str,
                        target_bytes: int = TARGET_PART_BYTES) -> dict[str, tuple[str, int]]:
    """Pack each registered folder of a landing tree into ``<out_root>/<name>``.

    A folder gets its registered ``out_files`` output files, or one per
    ``target_bytes`` of payload when that is null; ``ordered`` folders are
    range-partitioned so their files concatenate in key order. Every
    registered folder gets an archive; one without files gets a single
    header-only output file.
    Returns ``name -> (archive URI, output files)``.
    """
    fs = SessionFs(spark)
    root = fs.qualify(landing_root)
    files = read_whole_files(spark, root, recursive=True)
    files = files.withColumn("_folder", F.split(relative_to("path", root), "/")[0])
    entries = registry.select("name", "out_files", "ordered").collect()
    names = [e.name for e in entries]
    # File counts and byte totals per registered folder, from listing metadata only.
    totals = {r[0]: (r[1], r[2] or 0) for r in files.where(F.col("_folder").isin(names))
              .groupBy("_folder").agg(F.count(F.lit(1)), F.sum("length")).collect()}

    def n_files(e) -> int:
        count, size = totals.get(e.name, (0, 0))
        if count == 0:
            return 1
        return e.out_files if e.out_files is not None else part_count(size, target_bytes)

    out_root = fs.qualify(out_root)
    plans = [ArchivePlan(e.name, f"{out_root}/{e.name}", n_files(e), bool(e.ordered),
                         piece_count(out_root, n_files(e), totals.get(e.name, (0, 0))[1])) for e in entries]
    uris = write_planned(files, "_folder", plans)
    return {p.group: (u, p.n_files) for p, u in zip(plans, uris)}


def pack_daily_folders(spark: SparkSession, landing_root: str, out_root: str,
                       target_bytes: int | None = None) -> DataFrame:
    """Pack each date folder (``yyyy/mm/dd`` or ``dt=yyyy-mm-dd``) of each landing folder separately.

    Files of a date folder at any depth below it go into the archive
    ``<out_root>/<folder>/<date folder>``; files outside date folders are
    left out. Each archive has one output file, or with ``target_bytes`` one
    per that many bytes (ordered across files), so a very busy day is
    written in parallel. Returns ``dir, day, date_folder, archive`` per
    archive written.
    """
    fs = SessionFs(spark)
    root = fs.qualify(landing_root)
    files = read_whole_files(spark, root, recursive=True)
    rel = relative_to("path", root)
    folder = F.split(rel, "/")[0]
    below = F.substring(rel, F.length(folder) + 2, 1 << 30)
    files = (files.withColumn("_dir", folder)
             .withColumn("_day_folder", date_folder_prefix(below))
             .withColumn("_day", date_folder_date(below))
             .where(F.col("_day").isNotNull())
             .withColumn("_group", F.concat_ws("/", "_dir", "_day_folder")))
    groups = sorted((r[0], r[1], r[2], r[3], r[4] or 0) for r in
                    files.groupBy("_group", "_dir", "_day", "_day_folder").agg(F.sum("length")).collect())
    out_root = fs.qualify(out_root)
    plans = []
    for g, _, _, _, size in groups:
        n_files = part_count(size, target_bytes) if target_bytes else 1
        plans.append(ArchivePlan(g, f"{out_root}/{g}", n_files, True, piece_count(out_root, n_files, size)))
    uris = write_planned(files, "_group", plans)
    rows = [(d, day, df, u) for (_, d, day, df, _), u in zip(groups, uris)]
    return spark.createDataFrame(rows, "dir string, day date, date_folder string, archive string")


def pack_new_files(spark: SparkSession, src: str, archived: DataFrame, out: str,
                   recursive: bool = True, num_parts: int | None = 1) -> str:
    """Pack only the files whose (path, body) pair no archive holds yet, into one new archive.

    Bodies compare by length and SHA-256; archived rows are reduced to those
    digests before they meet the scan.
    """
    files = read_whole_files(spark, src, recursive=recursive)
    known = (archived.select("path", n_bytes("content").alias("_n"), sha256_hex("content").alias("_h"))
             .distinct())
    fresh = (files.select("path", "content", n_bytes("content").alias("_n"), sha256_hex("content").alias("_h"))
             .join(known, ["path", "_n", "_h"], "left_anti"))
    # Listed lengths are at hand, while finding the new files takes a digest of every body.
    return pack_frame(fresh.select("path", "content"), out, num_parts=num_parts, sizes=files.select("path", "length"))


def lookup_keys(spark: SparkSession, ranges: DataFrame, paths: DataFrame) -> DataFrame:
    """The newest archived body of each distinct ``path``: ``path, archive, file_no, n_bytes, sha256``.

    ``ranges`` lists the output files as ``archive, location, file_no,
    packed_at, min_key, max_key``, where ``location`` is the archive's folder.
    Only files whose key range holds one of the paths are opened. Paths that no
    archive holds have nulls; null paths are left out. The driver holds one
    small row per opened file.
    """
    wanted = paths.where("path is not null").select("path").distinct()
    opened = sorted((r.archive, f"{r.location}/{part_name(r.file_no)}", r.file_no) for r in
                    ranges.join(files_that_can_hold(ranges, wanted), ["archive", "file_no"])
                    .select("archive", "location", "file_no").collect())
    found = (with_digests(read_sequencefiles(spark, opened)).join(wanted, "path")
             .join(ranges.select("archive", "file_no", "packed_at"), ["archive", "file_no"]))
    newest = found.groupBy("path").agg(F.max_by(F.struct("archive", "file_no", "n_bytes", "sha256"),
                                                F.struct("packed_at", "archive", "file_no", "pos")).alias("newest"))
    return wanted.join(newest, "path", "left").select("path", "newest.*")
