"""Run submitted pack command lines, each with its own settings and exit code.

Command lines with equal generic options are packed together: one Spark job finds the
files of all inputs, and one job writes the archives of many command lines.
"""

from __future__ import annotations

import logging
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.cli import generic_settings
from packrat.fs import SessionFs, parallel
from packrat.functions import posix_path
from packrat.operators.jobs import job_arguments
from packrat.plans.pack import ArchivePlan, pack_small_files, write_planned
from packrat.session import scratch_dir
from packrat.sinks.sequencefile import SUCCESS
from packrat.sources.listing import known_to_arrow
from packrat.sources.matches import MATCH_SCHEMA, match_files, with_bodies

LOG = logging.getLogger(__name__)
_HADOOP = "spark.hadoop."
# Archives written by one Spark job; each of their output files is a task of its own.
_ARCHIVES_PER_JOB = 2_000
_BYTES_PER_TASK = 64 << 20


def _own_session(spark: SparkSession, options: tuple[str, ...]) -> tuple[SparkSession, int]:
    """A session under the generic options given, which shares nothing but the cluster, and the number of output files."""
    own = spark.newSession()
    settings = {k.removeprefix(_HADOOP): v for k, v in generic_settings(list(options)).items() if k.startswith(_HADOOP)}
    for key, value in settings.items():
        own.conf.set(key, value)
    return own, int(settings.get("mapreduce.job.reduces", 1))


def run_command(spark: SparkSession, options: tuple[str, ...], src: str, out: str) -> int:
    """Pack ``src`` into ``out`` under the generic options given; 0 if the archive was written, else 1.

    The options hold for this run alone. ``mapreduce.job.reduces`` sets the number of output files.
    """
    try:
        own, n_files = _own_session(spark, options)
        pack_small_files(own, src, out, num_parts=n_files)
        return 0
    except Exception:
        LOG.warning("pack of %s into %s failed", src, out, exc_info=True)
        return 1


def _pack_together(spark: SparkSession, options: tuple[str, ...], runs: list[tuple[str, str]], landing_root: str,
                   matched: str, n_bytes: int) -> None:
    """Write the archives of runs ``(glob, output folder)`` under the same options by one job.

    ``matched`` is the stored table of the files that each glob selects.
    """
    own, n_files = _own_session(spark, options)
    wanted = own.createDataFrame(pa.table({"glob": [g for g, _ in runs], "group": [out for _, out in runs]}))
    files = own.read.schema(MATCH_SCHEMA).parquet(matched).where("path is not null").join(wanted, "glob")
    tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)
    write_planned(with_bodies(files.select("group", "path").repartition(tasks), landing_root), "group",
                  [ArchivePlan(out, out, n_files) for _, out in runs])


def _rounds(outs: list[str | None]) -> list[int]:
    """Rounds in which runs may go side by side: a run waits for earlier ones whose output holds its own, or lies in it."""
    at: dict[str, int] = {}
    inside: dict[str, int] = {}
    rounds = []
    for out in outs:
        parts = (out or "").strip("/").split("/")
        above = ["/".join(parts[:i]) for i in range(1, len(parts) + 1)]
        own = 1 + max([at.get(a, -1) for a in above] + [inside.get(above[-1], -1)]) if out else 0
        rounds.append(own)
        if out:
            at[above[-1]] = max(own, at.get(above[-1], -1))
            for a in above:
                inside[a] = max(own, inside.get(a, -1))
    return rounds


def run_pack_jobs(jobs: DataFrame, landing_root: str, archive_root: str, at_once: int = _ARCHIVES_PER_JOB) -> DataFrame:
    """Run all command lines in the order of ``submitted_at, job_id``: ``job_id, exit_code, archive``.

    ``jobs`` has ``job_id, submitted_at, args``. Paths are rewritten to POSIX form; the
    input is read at its text after ``/landing/`` below ``landing_root`` (a glob), the
    archive written at its text after ``/archive/`` below ``archive_root``. Exit code 2
    stands for a usage error, 1 for a failed run, 0 for an archive. Failures are logged
    and touch no other run. Runs that cannot get in each other's way and have the same
    options are packed together, ``at_once`` at a time. If that fails, each of them runs
    by itself, as all do on a filesystem that Arrow cannot open.
    """
    spark = jobs.sparkSession
    fs = SessionFs(spark)
    below = lambda arg, root: F.nullif(F.regexp_extract(posix_path(arg), f"(?s)/{root}/(.*)$", 1), F.lit(""))
    rest = F.col("rest")
    # One small row for each command line.
    lines = (jobs.select("job_id", "submitted_at", "args", job_arguments("args").alias("rest"))
             .select("job_id", F.slice("args", 1, F.size("args") - F.size(rest)).alias("options"), F.size(rest).alias("n"),
                     below(F.get(rest, F.lit(0)), "landing").alias("src"), below(F.get(rest, F.lit(1)), "archive").alias("out"),
                     "submitted_at").orderBy("submitted_at", "job_id").collect())
    codes = {r.job_id: 2 if r.n != 2 else 1 for r in lines}
    valid = [r for r in lines if r.n == 2 and r.src and r.out]
    landing, archives = fs.qualify(landing_root).rstrip("/"), fs.qualify(archive_root).rstrip("/")
    target = lambda r: f"{archives}/{r.out.strip('/')}"
    together = known_to_arrow(landing)
    totals, matched = {}, scratch_dir(spark, "matches")
    if together and valid:
        match_files(spark, landing, [r.src for r in valid]).write.parquet(matched)
        # One small row for each glob that can be packed.
        totals = {r.glob: r.n_bytes for r in spark.read.schema(MATCH_SCHEMA).parquet(matched).groupBy("glob")
                  .agg(F.sum("length").alias("n_bytes"), F.max("problem").alias("problem")).where("problem is null").collect()}
        valid = [r for r in valid if r.src in totals]
    by_round = defaultdict(list)
    for r, number in zip(valid, _rounds([r.out for r in valid])):
        by_round[number].append(r)
    alone = lambda r: run_command(spark, tuple(r.options), f"{landing}/{r.src.rstrip('/')}", target(r))
    for number in sorted(by_round):
        free = [r for r, there in zip(by_round[number], parallel(lambda r: fs.exists(target(r)), by_round[number])) if not there]
        alike = defaultdict(list)
        for r in free:
            alike[tuple(r.options)].append(r)
        for options, runs in alike.items():
            for now in [runs[i:i + at_once] for i in range(0, len(runs), at_once)]:
                left = now
                if together:
                    try:
                        _pack_together(spark, options, [(r.src, target(r)) for r in now], landing, matched, sum(totals[r.src] for r in now))
                    except Exception:
                        LOG.warning("%d packs failed together; each runs by itself", len(now), exc_info=True)
                    left = [r for r in now if not fs.exists(f"{target(r)}/{SUCCESS}")]
                codes |= {r.job_id: 0 for r in now}
                codes |= dict(zip([r.job_id for r in left], parallel(alone, left, threads=8)))
    rows = [(r.job_id, codes[r.job_id], f"{archive_root.rstrip('/')}/{r.out.rstrip('/')}" if codes[r.job_id] == 0 else None) for r in lines]
    return spark.createDataFrame(rows, "job_id bigint, exit_code int, archive string")
