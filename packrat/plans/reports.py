"""Ready-to-run jobs over a folder of landing-area tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, folder)`` and returns the result DataFrame;
jobs that write archives put them in a new folder under the session's
checkpoint folder and return the records read back from the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.functions import is_visible, landing_dir, n_bytes, sha256_hex
from packrat.operators import archives as A
from packrat.operators import events as E
from packrat.operators import jobs as J
from packrat.operators import landing as L
from packrat.plans.archive_jobs import compact_by_folder, merge_archives, write_table_archive
from packrat.plans import body_store, growth, restore, text_index
from packrat.plans.logs import load_logs, log_report
from packrat.session import scratch_dir, stored
from packrat.sources.sequencefile import read_archives
from packrat.sources.tables import load_table

# Cut-off of the time-based incremental pack report.
MODIFIED_SINCE_CUTOFF = "2026-12-01T00:00:00"
# Moment at which the landing listing is rebuilt from notifications.
SNAPSHOT_MOMENT = "2026-11-15T00:00:00"


def _t(spark, folder, name):
    return load_table(spark, folder, name)


# Landing files.

def skip_hidden_names(spark: SparkSession, folder: str) -> DataFrame:
    return L.skip_hidden_names(_t(spark, folder, "landed_files"))


def list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.list_input_files(_t(spark, folder, "landed_files"))


def modified_since(spark: SparkSession, folder: str) -> DataFrame:
    return L.modified_since(_t(spark, folder, "landed_files"), MODIFIED_SINCE_CUTOFF)


def late_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_landed_files(_t(spark, folder, "landed_files"))


def merge_by_path(spark: SparkSession, folder: str) -> DataFrame:
    return L.merge_by_path(_t(spark, folder, "landed_files"))


def pack_report(spark: SparkSession, folder: str) -> DataFrame:
    return L.pack_report(_t(spark, folder, "landed_files"))


def pack_report_overall(spark: SparkSession, folder: str) -> DataFrame:
    return L.pack_report_overall(_t(spark, folder, "landed_files"))


def pack_report_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    return L.pack_report_by_extension(_t(spark, folder, "landed_files"))


def identical_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return L.identical_bodies(_t(spark, folder, "landed_files"))


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return L.name_collisions(_t(spark, folder, "landed_files"))


def file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_size_quantiles(_t(spark, folder, "landed_files"))


def approx_distinct_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_distinct_bodies(_t(spark, folder, "landed_files"))


def plan_part_count(spark: SparkSession, folder: str) -> DataFrame:
    return L.plan_part_count(_t(spark, folder, "landed_files"), _t(spark, folder, "source_dirs"))


def namespace_savings(spark: SparkSession, folder: str) -> DataFrame:
    return L.namespace_savings(_t(spark, folder, "landed_files"), _t(spark, folder, "source_dirs"))


# Submitted jobs and their environment.

def normalize_windows_paths(spark: SparkSession, folder: str) -> DataFrame:
    return J.normalize_windows_paths(_t(spark, folder, "job_env"))


def normalize_job_args(spark: SparkSession, folder: str) -> DataFrame:
    return J.normalize_job_args(_t(spark, folder, "pack_jobs"))


def check_pack_args(spark: SparkSession, folder: str) -> DataFrame:
    return J.check_pack_args(_t(spark, folder, "pack_jobs"))


def output_path_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return J.output_path_conflicts(_t(spark, folder, "pack_jobs"))


def runs_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    return J.runs_to_retry(_t(spark, folder, "pack_jobs"))


def classpath_entries(spark: SparkSession, folder: str) -> DataFrame:
    return J.classpath_entries(_t(spark, folder, "job_env"))


def pack_job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return J.pack_job_outcomes(_t(spark, folder, "pack_jobs"))


# Archive records.

def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_report(_t(spark, folder, "archive_records"))


def archive_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_duplicate_keys(_t(spark, folder, "archive_records"))


def unsorted_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.unsorted_archive_files(_t(spark, folder, "archive_records"))


def latest_archived_version(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_versions(_t(spark, folder, "archive_records"))


def archive_key_index(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_key_index(_t(spark, folder, "archive_records"))


def archive_access_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_access_report(_t(spark, folder, "archive_records"), _t(spark, folder, "file_access"))


def archive_diff(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_diff(_t(spark, folder, "landed_files"), _t(spark, folder, "archive_records"))


def archive_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of each folder's archives, with the newest archive taken in after all others."""
    records = _t(spark, folder, "archive_records")
    newest = records.agg(F.max(F.struct("packed_at", "archive"))["archive"]).first()[0]
    store = scratch_dir(spark, "summaries")
    growth.take_in_archives(records.where(F.col("archive") != newest), store)
    growth.take_in_archives(records, store)
    return growth.archive_growth(spark, store)


def archived_file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of every archived file as a table, with the newest archive taken in after all others."""
    records = _t(spark, folder, "archive_records")
    newest = records.agg(F.max(F.struct("packed_at", "archive"))["archive"]).first()[0]
    store = scratch_dir(spark, "bodies")
    body_store.take_in_records(records.where(F.col("archive") != newest), store)
    body_store.take_in_records(records, store)
    return stored(body_store.file_history(spark, store), "history")


def index_archived_text(spark: SparkSession, folder: str) -> DataFrame:
    """Index the words of all archived text files, and read the index back."""
    index = scratch_dir(spark, "word-index")
    text_index.write_text_index(_t(spark, folder, "archive_records"), index)
    return spark.read.parquet(index)


def report_diff(spark: SparkSession, folder: str) -> DataFrame:
    return A.report_diff(_t(spark, folder, "landed_files"), _t(spark, folder, "archive_records"))


def _digests(records: DataFrame) -> DataFrame:
    return records.select("*", n_bytes("content").alias("n_bytes"), sha256_hex("content").alias("sha256"))


def write_sequencefile(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct visible landed (path, body) pairs as an archive; read it back."""
    landed = _t(spark, folder, "landed_files")
    pairs = landed.where(is_visible("path")).select("path", "content", "length")
    out = write_table_archive(pairs, scratch_dir(spark, "archive") + "/pairs", copies_share_keys=True)
    return _digests(read_archives(spark, [out])).select("path", "n_bytes", "sha256")


WRITE_SEQUENCEFILE_SQL = """
SELECT DISTINCT path, CAST(octet_length(content) AS BIGINT) AS n_bytes, sha256(content) AS sha256
FROM landed_files WHERE 
  NOT regexp_matches(regexp_extract(path, '/landing/[^/]+/(.*)$', 1), '(^|/)[_.]')
  AND NOT ends_with(path, '._COPYING_')

"""


def merge_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all archived records into one key-sorted archive; read it back with positions."""
    out = merge_archives(_t(spark, folder, "archive_records"), scratch_dir(spark, "archive") + "/merged")
    return _digests(read_archives(spark, [out])).select("pos", "path", "n_bytes", "sha256")


def compact_archives_per_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Compact each landing folder's archived records into one archive of newest versions."""
    records = _t(spark, folder, "archive_records")
    written = compact_by_folder(records, scratch_dir(spark, "archive"), landing_dir("path"))
    dir_of = F.create_map(*[x for d, u in written.items() for x in (F.lit(u), F.lit(d))]) if written else None
    back = _digests(read_archives(spark, list(written.values())))
    if dir_of is None:
        return back.select(F.lit(None).cast("string").alias("dir"), "path", "pos", "n_bytes", "sha256")
    return back.select(dir_of[F.col("archive")].alias("dir"), "path", "pos", "n_bytes", "sha256")


COMPACT_ARCHIVES_PER_FOLDER_SQL = """
WITH r AS (
  SELECT path, content,
         row_number() OVER (PARTITION BY path ORDER BY packed_at DESC, archive DESC, file_no DESC, pos DESC) AS rn
  FROM archive_records
), l AS (
  SELECT regexp_extract(path, '/landing/([^/]+)', 1) AS dir, path, content FROM r WHERE rn = 1
)
SELECT dir, path, CAST(row_number() OVER (PARTITION BY dir ORDER BY path) - 1 AS BIGINT) AS pos,
       CAST(octet_length(content) AS BIGINT) AS n_bytes, sha256(content) AS sha256
FROM l
"""


# Change notifications.

def dedupe_file_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.dedupe_events(_t(spark, folder, "file_events"))


def replay_file_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.replay_file_events(_t(spark, folder, "file_events"))


def landing_snapshot_at(spark: SparkSession, folder: str) -> DataFrame:
    return E.landing_snapshot_at(_t(spark, folder, "file_events"), SNAPSHOT_MOMENT)


def abandoned_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return E.abandoned_uploads(_t(spark, folder, "file_events"))


def event_landed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return E.event_landed_reconcile(_t(spark, folder, "file_events"), _t(spark, folder, "landed_files"))


def delivery_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.delivery_delay_report(_t(spark, folder, "file_events"))


def load_packed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load all archived log files into tables of entries and rejected lines, and count both."""
    return log_report(*load_logs(_t(spark, folder, "archive_records"), scratch_dir(spark, "logs")))


def restore_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the landing area that the notifications describe from its archives."""
    listing = E.replay_file_events(_t(spark, folder, "file_events"))
    return restore.restore_landing(listing, _t(spark, folder, "archive_records"), scratch_dir(spark, "restored") + "/landing")
