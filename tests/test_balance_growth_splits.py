"""Output files of equal bytes, growth of archives from stored summaries, and large files read in parts."""

from __future__ import annotations

import io
import os
import random

import pytest
from pyspark.sql import functions as F

from packrat.operators.ordering import with_running_total
from packrat.plans import growth, reports
from packrat.sinks.sequencefile import _with_mark
from packrat.sources.tables import load_table
from tests.oracle import duck


def test_running_total_counts_what_comes_before(spark):
    rows = [(f"k{i:03d}", i * 7 % 11) for i in range(300)]
    found = with_running_total(spark.createDataFrame(rows, "k string, n bigint").repartition(5), ["k"], "n").collect()
    before = 0
    for r, (k, n) in zip(sorted(found), rows, strict=True):
        assert (r.k, r.before) == (k, before)
        before += n


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_growth_matches_a_count_over_all_records(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = {r[0]: r[1:] for r in duck(folder).execute(growth.ARCHIVE_GROWTH_SQL).fetchall()}
    found = reports.archive_growth(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        *exact, bodies = expected[r.archive]
        assert [r.dir, r.n_archives, r.n_records, r.total_bytes] == exact
        assert abs(r.distinct_bodies - bodies) <= 0.05 * bodies


def test_archives_taken_in_one_by_one_or_again_change_nothing(spark, odd_dir, scratch):
    records = load_table(spark, odd_dir, "archive_records")
    names = [r.archive for r in records.select("archive").distinct().orderBy("archive").limit(4).collect()]
    records = records.where(F.col("archive").isin(names)).cache()
    exact = ["archive", "dir", "n_archives", "n_records", "total_bytes"]
    assert growth.take_in_archives(records, f"{scratch}/once") == names
    expected = sorted(growth.archive_growth(spark, f"{scratch}/once").select(exact).collect())
    for name in reversed(names):
        assert growth.take_in_archives(records.where(F.col("archive") == name), f"{scratch}/each") == [name]
    assert growth.take_in_archives(records, f"{scratch}/each") == []
    assert sorted(growth.archive_growth(spark, f"{scratch}/each").select(exact).collect()) == expected
    records.unpersist()


def test_sync_marks_are_replaced_across_reads():
    own, common = b"0123456789abcdef", b"ABCDEFGHIJKLMNOP"
    data = b"x" * 5 + own + b"yy" + own + b"0123" + own + b"z"
    for chunk in range(1, 40):
        assert b"".join(_with_mark(io.BytesIO(data), own, common, chunk)) == data.replace(own, common)
