"""Log tables, restored landing areas and listings against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from packrat.plans import reports
from packrat.plans.logs import load_logs, log_lines
from packrat.sources.tables import load_table
from tests.test_events import brute_dedupe, brute_replay

HIDDEN = re.compile(r"/landing/[^/]+/(.*/)?[_.][^/]*")
ENTRY = re.compile(rb"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ) ([A-Z]+) (.*)", re.S)


def _newest(records):
    found = {}
    for r in records:
        version = r.packed_at, r.archive, r.file_no, r.pos
        if r.path not in found or version > found[r.path][0]:
            found[r.path] = version, bytes(r.content)
    return {path: body for path, (_, body) in found.items()}


def _parse(line):
    entry = ENTRY.fullmatch(line)
    try:
        return datetime.strptime(entry[1].decode(), "%Y-%m-%dT%H:%M:%SZ"), entry[2].decode(), entry[3]
    except (TypeError, ValueError):
        return None, None, line


def _lines(body):
    lines = body.split(b"\n")
    return lines if lines[-1] else lines[:-1]


def test_log_lines(spark, scratch):
    # Made-up lines: invalid UTF-8, an impossible date, missing parts, CR before LF, equal lines.
    body = (b"2026-10-01T00:00:00Z INFO a\xff\xfe b\r\n2026-02-30T00:00:00Z INFO no such day\n\n2026-10-01T00:00:00Z info x\n"
            b"2026-10-01T23:59:59Z WARN \n2026-10-01T00:00:00Z INFO\n2026-10-01T00:00:00Z INFO a\xff\xfe b\r\nlast")
    files = spark.createDataFrame([("a", body), ("b", b""), ("c", b"\n\n"), ("d", None)], "path string, content binary")
    found = [(r.path, r.line_no, r.level, bytes(r.message), r.time is None) for r in log_lines(files).orderBy("path", "line_no").collect()]
    expected = [(p, i + 1, _parse(line)[1], _parse(line)[2], _parse(line)[0] is None)
                for p, b in (("a", body), ("b", b""), ("c", b"\n\n")) for i, line in enumerate(_lines(b))]
    assert found == expected and sum(not e[4] for e in expected) == 3


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_logs_of_all_archives(spark, scratch, request, name):
    folder = request.getfixturevalue(name)
    records = load_table(spark, folder, "archive_records")
    entries, rejected = load_logs(records, f"{scratch}/logs")
    n_lines, paths, total = defaultdict(int), defaultdict(set), [0, 0]
    for path, body in _newest(records.collect()).items():
        if path[-4:].lower() == ".log":
            for line in _lines(body):
                time, level, _ = _parse(line)
                key = re.search("/landing/([^/]+)", path)[1], time and date(time.year, time.month, time.day), level
                n_lines[key] += 1
                paths[key].add(path)
                total[time is None] += 1
    assert [entries.count(), rejected.count()] == total and total[0]
    assert rejected.columns == ["path", "line_no", "line"]
    found = {(r.dir, r.day, r.level): (r.n_lines, r.n_files) for r in reports.load_packed_logs(spark, folder).collect()}
    assert found == {key: (n, len(paths[key])) for key, n in n_lines.items()}


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_landing_is_restored(spark, scratch, request, name):
    folder = request.getfixturevalue(name)
    events = [r.asDict() for r in load_table(spark, folder, "file_events").collect()]
    newest = _newest(load_table(spark, folder, "archive_records").collect())
    expected = {}
    for path, state in brute_replay(brute_dedupe(events).values()).items():
        if HIDDEN.search(path) or path.endswith("._COPYING_"):
            continue
        body, rel = newest.get(path), path.split("/landing/", 1)[1]
        status = "missing" if body is None else "restored" if len(body) == state[0] else "stale"
        expected[rel] = status, state[0], *((len(body), hashlib.sha256(body).hexdigest()) if body is not None else (None, None))
    found = {r.rel_path: tuple(r)[1:] for r in reports.restore_landing(spark, folder).collect()}
    assert found == expected and {e[0] for e in expected.values()} >= {"missing", "restored"}
