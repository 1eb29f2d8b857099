"""Running command lines: settings of one run, exit codes, and runs in each other's way."""

from __future__ import annotations

import os
from datetime import datetime

from packrat.plans.job_runs import _rounds, run_pack_jobs
from packrat.sources.sequencefile import read_archives


def test_each_command_line_has_its_own_settings_and_exit_code(spark, scratch):
    for name in ("a.txt", "b.txt", "sub/c.txt"):
        os.makedirs(os.path.dirname(f"{scratch}/in/one/{name}"), exist_ok=True)
        with open(f"{scratch}/in/one/{name}", "w") as out:
            out.write(name * 2000)
    block = ["-D", "mapreduce.output.fileoutputformat.compress=true", "-Dmapreduce.output.fileoutputformat.compress.type=BLOCK"]
    lines = [
        ["hdfs://h/landing/one/*.txt", "hdfs://h/archive/plain"],
        [*block, "D:\\landing\\one\\*.txt", "D:\\archive\\small"],
        ["-D", "mapreduce.job.reduces=3", "-jt", "h:1", "/landing/one/*.txt", "/archive/three"],
        ["/landing/one/*.txt", "/archive/plain"],
        ["/landing/one", "/archive/nested"],
        ["/landing/none*", "/archive/none"],
        ["-D", "mapreduce.job.reduces=many", "/landing/one/*.txt", "/archive/wrong"],
        ["/elsewhere/one/*.txt", "/archive/elsewhere"],
        ["/landing/one"],
        ["/landing/one/sub", "/archive/plain/below"],
        ["/landing/one/sub", "/archive/last"]]
    jobs = spark.createDataFrame([(i, datetime(2026, 10, 1), args) for i, args in enumerate(lines)],
                                 "job_id bigint, submitted_at timestamp, args array<string>")
    before = dict(spark.conf.getAll)
    runs = {r.job_id: r for r in run_pack_jobs(jobs, f"{scratch}/in", f"{scratch}/out").collect()}
    assert [runs[i].exit_code for i in range(len(lines))] == [0, 0, 0, 1, 1, 1, 1, 1, 2, 0, 0]
    assert dict(spark.conf.getAll) == before
    size = lambda name: sum(e.stat().st_size for e in os.scandir(f"{scratch}/out/{name}") if e.name.startswith("part-"))
    assert size("small") < size("plain") / 10
    assert len([e for e in os.listdir(f"{scratch}/out/three") if e.startswith("part-")]) == 3
    for name in ("plain", "small", "three"):
        found = read_archives(spark, [f"{scratch}/out/{name}"]).collect()
        assert sorted(bytes(r.content)[:5] for r in found) == [b"a.txt", b"b.txt"]
    assert sorted(e for e in os.listdir(f"{scratch}/out")) == ["last", "plain", "small", "three"]


def test_runs_wait_for_related_outputs_only():
    assert _rounds(["a", "b", "a", "a/x", None, "c/d", "c", "c/d/e"]) == [0, 0, 1, 2, 0, 0, 1, 2]


def test_many_command_lines_take_few_spark_jobs(spark, scratch):
    for i in range(30):
        os.makedirs(f"{scratch}/in/d{i}/_hidden")
        for name in ("a [1].txt", "b.txt", ".c"):
            with open(f"{scratch}/in/d{i}/{name}", "w") as out:
                out.write(name * i)
    lines = [[f"/landing/{{d{i},none}}/[!.]*", f"/archive/x/d{i}"] for i in range(30)]
    jobs = spark.createDataFrame([(i, datetime(2026, 10, 1), args) for i, args in enumerate(lines)],
                                 "job_id bigint, submitted_at timestamp, args array<string>")
    spark.sparkContext.setJobGroup("many command lines", "many command lines")
    try:
        codes = [r.exit_code for r in run_pack_jobs(jobs, f"{scratch}/in", f"{scratch}/out").collect()]
        started = spark.sparkContext.statusTracker().getJobIdsForGroup("many command lines")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert codes == [0] * 30
    assert len(started) < 15
    found = read_archives(spark, [f"{scratch}/out/x/d{i}" for i in range(30)]).collect()
    assert sorted((r.path.removeprefix(f"file:{scratch}/in/"), bytes(r.content).decode()) for r in found) == sorted(
        (f"d{i}/{name}", name * i) for i in range(30) for name in ("a [1].txt", "b.txt"))
