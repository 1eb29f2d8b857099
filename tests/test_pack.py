"""Whole-file scans, SequenceFile archives and pack layouts on small hand-built trees."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from packrat.sinks.sequencefile import ArchiveLayout, write_archives
from packrat.sources.sequencefile import find_archives, read_archives


def _tree(root, files):
    for rel, body in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(body)


EDGE_FILES = {
    "a.txt": b"hello\n",
    "copy.txt": b"hello\n",
    "empty": b"",
    "e m+p%ty空": b"",
    "all.bin": bytes(range(256)),
    "crlf.txt": b"a\r\nb",
    "x.gz": gzip.compress(b"compressed body"),
    "big.bin": bytes(random.Random(7).getrandbits(8) for _ in range(1 << 20)),
    "sp ace%.txt": b"1", "a+b.txt": b"2", "a,b": b"3", "g[1].txt": b"4", "中文.txt": b"5",
    "_h": b"h", ".h": b"h", "_k=v": b"h", "_metadata": b"h", "x._COPYING_": b"h",
}
VISIBLE = {k: v for k, v in EDGE_FILES.items() if not k.startswith(("_", ".")) and not k.endswith("._COPYING_")}


ORDER_KEYS = ["B", "a", "f10", "f2", "é", "～", "\U0001f600"]


def test_many_archives_in_one_job(spark, scratch):
    rows = [(f"k{i:02d}", bytes([i]), i % 3) for i in range(30)]
    df = spark.createDataFrame(rows, "path string, content binary, g int").withColumn(
        "_part", F.when(F.col("g") == 2, F.lit(2) + F.pmod(F.xxhash64("path"), F.lit(2))).otherwise(F.col("g")))
    layouts = [ArchiveLayout(scratch + "/o/a0", 1), ArchiveLayout(scratch + "/o/a1", 1),
               ArchiveLayout(scratch + "/o/sub/a2", 2)]
    uris = write_archives(df, "_part", layouts)
    assert sorted(find_archives(spark, scratch + "/o")) == sorted(uris)
    got = read_archives(spark, uris).collect()
    assert sorted((r.path, bytes(r.content)) for r in got) == sorted((k, v) for k, v, _ in rows)
    assert {r.archive for r in got if r.path == "k02"} == {uris[2]}
