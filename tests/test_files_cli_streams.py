"""File extraction, the command-line pack, reruns, and the streaming jobs on small made-up inputs."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from packrat.plans.archive_jobs import extract_archives, landing_relative, pack_new_files
from packrat.sinks.files import write_files
from packrat.sources.sequencefile import find_archives, read_archives
from packrat.streaming.landing import run_landing_pack_stream


def test_write_files_keeps_bytes_and_prefers(spark, scratch):
    body = gzip.compress(b"already compressed")
    rows = [("a/x.gz", body, 1), ("a/x.gz", b"older", 0), ("b/empty", b"", 0), ("b/sp ace%+.txt", b"s", 0)]
    df = spark.createDataFrame(rows, "rel string, content binary, v int")
    report = write_files(df, scratch, F.lit("out"), F.col("rel"), prefer=[F.col("v")]).collect()
    assert sorted(r.rel_path for r in report) == ["a/x.gz", "b/empty", "b/sp ace%+.txt"]
    assert open(f"{scratch}/out/a/x.gz", "rb").read() == body
    assert os.path.getsize(f"{scratch}/out/b/empty") == 0
    assert not [n for n in os.listdir(scratch) if n.startswith("_")]
    with pytest.raises(FileExistsError):
        write_files(df, scratch, F.lit("out"), F.col("rel"))


def test_extract_archives_round_trip(spark, scratch):
    # Made-up records of two archives; one key is stored twice in the first.
    key = "hdfs://nn:8020/landing/f/2026/10/01/"
    rows = [("A/pack-1", 0, 0, key + "a", b"old"), ("A/pack-1", 0, 1, key + "a", b"new"),
            ("A/pack-1", 1, 0, key + "b", b""), ("A/pack-2", 0, 0, key + "a", b"two")]
    recs = spark.createDataFrame(rows, "archive string, file_no int, pos long, path string, content binary")
    got = {(r.archive, r.rel_path): r.n_bytes for r in extract_archives(recs, scratch + "/x").collect()}
    assert got == {("A/pack-1", "f/2026/10/01/a"): 3, ("A/pack-1", "f/2026/10/01/b"): 0,
                   ("A/pack-2", "f/2026/10/01/a"): 3}
    assert open(scratch + "/x/pack-1/f/2026/10/01/a", "rb").read() == b"new"
    with pytest.raises(FileExistsError):
        extract_archives(recs, scratch + "/x")


@pytest.mark.parametrize("rel", ["../../evil", "a/../../b", "", None])
def test_extraction_never_leaves_its_folder(spark, scratch, rel):
    rows = spark.createDataFrame([("ok", b"1"), (rel, b"2")], "rel string, content binary")
    with pytest.raises(ValueError):
        write_files(rows, scratch + "/x", F.lit("out"), F.col("rel"))
    assert os.listdir(scratch) == []


def test_pack_new_files_skips_archived_bodies(spark, scratch):
    os.makedirs(scratch + "/in")
    for name, body in [("same", b"1"), ("changed", b"2"), ("new", b"3")]:
        with open(f"{scratch}/in/{name}", "wb") as fh:
            fh.write(body)
    root = "file:" + scratch + "/in/"
    archived = spark.createDataFrame([(root + "same", b"1"), (root + "changed", b"old")],
                                     "path string, content binary")
    out = pack_new_files(spark, scratch + "/in", archived, scratch + "/out", recursive=False)
    assert sorted(r.path[len(root):] for r in read_archives(spark, [out]).collect()) == ["changed", "new"]


EVENT_DDL = ("event_id bigint, op string, path string, dst_path string, length bigint, "
             "event_time timestamp, received_at timestamp")


def _deliver(spark, rows, spool, target, name):
    spark.createDataFrame(rows, EVENT_DDL).coalesce(1).write.parquet(f"{spool}/{name}")
    part = [n for n in os.listdir(f"{spool}/{name}") if n.startswith("part-") and n.endswith(".parquet")][0]
    os.rename(f"{spool}/{name}/{part}", f"{target}/{name}.parquet")


def test_landing_stream_packs_each_file_once(spark, scratch):
    root, out, ck = scratch + "/landing", scratch + "/archives", scratch + "/ck"
    os.makedirs(root + "/logs/2026/10/01")
    for name, body in [("a", b"a"), ("empty", b""), (".hidden", b"h")]:
        with open(f"{root}/logs/2026/10/01/{name}", "wb") as fh:
            fh.write(body)
    run_landing_pack_stream(spark, root, out, ck)
    run_landing_pack_stream(spark, root, out, ck)
    with open(f"{root}/logs/2026/10/01/b", "wb") as fh:
        fh.write(b"bb")
    with open(f"{root}/logs/2026/10/01/empty2", "wb") as fh:
        fh.write(b"")
    run_landing_pack_stream(spark, root, out, ck)
    archives = find_archives(spark, out)
    assert len(archives) == 2
    recs = read_archives(spark, archives).collect()
    names = sorted(r.path.rsplit("/", 1)[1] for r in recs)
    assert names == ["a", "b", "empty", "empty2"]


def test_landing_stream_takes_empty_files_alone_and_bounded_batches(spark, scratch):
    root, out, ck = scratch + "/landing", scratch + "/archives", scratch + "/ck"
    os.makedirs(root + "/logs")
    for i in range(5):
        with open(f"{root}/logs/f {i}%", "wb") as fh:
            fh.write(bytes([i]))
    run_landing_pack_stream(spark, root, out, ck, max_files_per_trigger=2)
    with open(f"{root}/logs/empty", "wb"):
        pass
    run_landing_pack_stream(spark, root, out, ck, max_files_per_trigger=2)
    recs = read_archives(spark, find_archives(spark, out))
    assert sorted(r["count"] for r in recs.groupBy("archive").count().collect()) == [1, 1, 2, 2]
    assert {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in recs.collect()} == {
        "empty": b"", **{f"f {i}%": bytes([i]) for i in range(5)}}


def test_landing_stream_where_only_spark_reads(spark, scratch, monkeypatch):
    monkeypatch.setattr("packrat.streaming.landing.known_to_arrow", lambda uri: False)
    os.makedirs(scratch + "/landing/logs")
    for name, body in [("a [1]", b"a"), ("empty", b"")]:
        with open(f"{scratch}/landing/logs/{name}", "wb") as fh:
            fh.write(body)
    run_landing_pack_stream(spark, scratch + "/landing", scratch + "/out", scratch + "/ck")
    found = read_archives(spark, find_archives(spark, scratch + "/out")).collect()
    assert {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in found} == {"a [1]": b"a", "empty": b""}


def test_landing_relative(spark):
    df = spark.createDataFrame([("hdfs://h:1/landing/f/a/b",), ("file:/x/landing/g/c",)], "p string")
    assert [r[0] for r in df.select(landing_relative("p")).collect()] == ["f/a/b", "g/c"]


def test_daily_and_compaction_split_big_groups(spark, scratch):
    from packrat.plans.archive_jobs import compact_by_folder, pack_daily_folders
    root = scratch + "/landing"
    for d in ("2026/10/01", "dt=2026-10-02"):
        os.makedirs(f"{root}/logs/{d}")
        for i in range(6):
            with open(f"{root}/logs/{d}/f{i}", "wb") as fh:
                fh.write(b"z" * 100)
    written = pack_daily_folders(spark, root, scratch + "/daily", target_bytes=250).collect()
    assert sorted(r.day.isoformat() for r in written) == ["2026-10-01", "2026-10-02"]
    for r in written:
        parts = sorted(n for n in os.listdir(r.archive[len("file:"):]) if n.startswith("part-"))
        assert len(parts) == 3
        keys = [x.path for x in read_archives(spark, [r.archive]).orderBy("file_no", "pos").collect()]
        assert keys == sorted(keys) and len(keys) == 6
    recs = read_archives(spark, [r.archive for r in written]).withColumn("packed_at", F.current_timestamp())
    out = compact_by_folder(recs, scratch + "/compact", F.lit("logs"), target_bytes=500)
    got = read_archives(spark, [out["logs"]]).orderBy("file_no", "pos").collect()
    assert [r.path for r in got] == sorted(r.path for r in got) and len(got) == 12


def test_pack_per_source_dir_settings(spark, scratch):
    from packrat.plans.archive_jobs import pack_per_source_dir
    root = scratch + "/landing"
    for i in range(9):
        os.makedirs(f"{root}/busy/2026/10/0{i % 3 + 1}", exist_ok=True)
        with open(f"{root}/busy/2026/10/0{i % 3 + 1}/f{i}", "wb") as fh:
            fh.write(bytes([65 + i]) * (i + 1))
    os.makedirs(f"{root}/quiet/_tmp")
    with open(f"{root}/quiet/_tmp/hidden", "wb") as fh:
        fh.write(b"h")
    registry = spark.createDataFrame(
        [("busy", 3, True), ("quiet", 4, False), ("absent", None, False)],
        "name string, out_files int, ordered boolean")
    written = pack_per_source_dir(spark, root, registry, scratch + "/out")
    assert {k: v[1] for k, v in written.items()} == {"busy": 3, "quiet": 1, "absent": 1}
    busy = read_archives(spark, [written["busy"][0]]).orderBy("file_no", "pos").collect()
    keys = [r.path for r in busy]
    assert keys == sorted(keys) and len(keys) == 9 and {r.file_no for r in busy} == {0, 1, 2}
    for name in ("quiet", "absent"):
        folder = written[name][0][len("file:"):]
        assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == ["_SUCCESS", "part-r-00000"]
        assert os.path.getsize(folder + "/part-r-00000") == 87


def test_written_bodies_are_not_held_a_second_time(tmp_path):
    import tracemalloc

    import pyarrow as pa

    from packrat.sinks.files import _file_writer
    names = [f"{i // 2:02}" for i in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array(["f"] * 60), pa.array(names), pa.array([n.encode() * 500_000 for n in names])],
                                       ["folder", "rel_path", "content"])
    tracemalloc.start()
    try:
        report = [r for b in _file_writer(f"file:{tmp_path}")(iter([batch, batch.slice(59)])) for r in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [(r["rel_path"], r["n_bytes"]) for r in report] == [(f"{i:02}", 1_000_000) for i in range(30)]
    assert (tmp_path / "f" / "07").read_bytes() == b"07" * 500_000
    assert peak < 10_000_000
