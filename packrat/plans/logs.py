"""Load the log files held in archives into a table of entries, with a quarantine for other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packrat.functions import landing_dir, utc_date
from packrat.operators.archives import latest_records

# A UTC time, a level in capitals and the message, parted by single spaces.
_ENTRY = r"(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ) ([A-Z]+) (.*)$"
# One character for each byte, so that no byte is lost on lines that are not valid UTF-8.
_BYTES = "ISO-8859-1"


def log_lines(files: DataFrame) -> DataFrame:
    """Every line of ``path, content`` rows: ``path, line_no, time, level, message``.

    Lines end at LF; an empty rest after the last LF is no line. ``line_no`` counts
    from 1. Lines that are no entries have a null time and level, and are whole in
    ``message``, which holds bytes.
    """
    lines = (files.select("path", F.split(F.decode("content", _BYTES), "\n").alias("lines"))
             .select("path", F.size("lines").alias("n"), F.posexplode("lines").alias("at", "line"))
             .where("at < n - 1 or line != ''"))
    part = lambda group: F.regexp_extract("line", _ENTRY, group)
    parsed = lines.select("path", (F.col("at") + 1).cast("bigint").alias("line_no"), "line",
                          part(1).try_cast("timestamp").alias("time"), part(2).alias("level"), part(3).alias("rest"))
    entry = F.col("time").isNotNull()
    return parsed.select("path", "line_no", "time", F.when(entry, F.col("level")).alias("level"),
                         F.encode(F.when(entry, F.col("rest")).otherwise(F.col("line")), _BYTES).alias("message"))


def load_logs(records: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the lines of all archived log files below ``out`` in one pass, and return both tables.

    The newest version of each path ending in ``.log`` counts. Entries have
    ``path, line_no, time, level, message``, rejected lines ``path, line_no, line``.
    """
    spark = records.sparkSession
    lines = log_lines(latest_records(records.where(F.col("path").rlike(r"(?i)\.log\z"))))
    lines.withColumn("kind", F.when(F.col("time").isNull(), "rejected").otherwise("entries")).write.partitionBy("kind").parquet(out)
    # Either kind may have no lines, and then no folder.
    stored = spark.read.schema(lines.schema.add("kind", "string")).option("basePath", out).parquet(out)
    return (stored.where("kind = 'entries'").drop("kind"),
            stored.where("kind = 'rejected'").select("path", "line_no", F.col("message").alias("line")))


def log_report(entries: DataFrame, rejected: DataFrame) -> DataFrame:
    """Lines and files per landing folder, UTC day and level; rejected lines have neither day nor level."""
    both = entries.select("path", utc_date("time").alias("day"), "level").unionByName(
        rejected.select("path", F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("level")))
    # Files are counted after one sum for each, so no task holds the paths of a busy folder.
    return (both.groupBy("path", "day", "level").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(landing_dir("path").alias("dir"), "day", "level")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files")))
