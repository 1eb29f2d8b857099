"""Archive-writing jobs over the tables: checked against DuckDB SQL and the input records."""

from __future__ import annotations

import pytest

from packrat.plans import reports as R
from tests.oracle import assert_matches, duck


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_write_sequencefile(spark, folder):
    assert_matches(R.write_sequencefile(spark, folder), folder, R.WRITE_SEQUENCEFILE_SQL)


def test_compact_archives_per_folder(spark, folder):
    assert_matches(R.compact_archives_per_folder(spark, folder), folder, R.COMPACT_ARCHIVES_PER_FOLDER_SQL)


def test_merge_archives_keeps_every_record_in_key_order(spark, folder):
    rows = R.merge_archives_job(spark, folder).collect()
    expect = duck(folder).execute(
        "SELECT path, CAST(octet_length(content) AS BIGINT), sha256(content) FROM archive_records").fetchall()
    assert sorted((r.path, r.n_bytes, r.sha256) for r in rows) == sorted(expect)
    by_pos = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(len(rows)))
    keys = [r.path.encode("utf-8") for r in by_pos]
    assert keys == sorted(keys)
