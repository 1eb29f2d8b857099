"""Landing-file operators against DuckDB SQL, brute force and hand-made rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from packrat.operators import landing as L
from packrat.sources.tables import load_table
from tests.oracle import assert_matches, duck

CASES = [
    ("skip_hidden_names", lambda lf: L.skip_hidden_names(lf), L.SKIP_HIDDEN_NAMES_SQL),
    ("list_input_files", lambda lf: L.list_input_files(lf), L.LIST_INPUT_FILES_SQL),
    ("modified_since", lambda lf: L.modified_since(lf, "2026-12-01T00:00:00"), L.MODIFIED_SINCE_SQL),
    ("late_landed_files", lambda lf: L.late_landed_files(lf), L.LATE_LANDED_FILES_SQL),
    ("merge_by_path", lambda lf: L.merge_by_path(lf), L.MERGE_BY_PATH_SQL),
    ("pack_report", lambda lf: L.pack_report(lf), L.PACK_REPORT_SQL),
    ("pack_report_overall", lambda lf: L.pack_report_overall(lf), L.PACK_REPORT_OVERALL_SQL),
    ("pack_report_by_extension", lambda lf: L.pack_report_by_extension(lf), L.PACK_REPORT_BY_EXTENSION_SQL),
    ("identical_bodies", lambda lf: L.identical_bodies(lf), L.IDENTICAL_BODIES_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_against_sql(spark, request, folder, name, build, sql):
    d = request.getfixturevalue(folder)
    assert_matches(build(load_table(spark, d, "landed_files")), d, sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_plan_part_count(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = L.plan_part_count(load_table(spark, d, "landed_files"), load_table(spark, d, "source_dirs"))
    assert_matches(got, d, L.PLAN_PART_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_namespace_savings(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = L.namespace_savings(load_table(spark, d, "landed_files"), load_table(spark, d, "source_dirs"))
    assert_matches(got, d, L.NAMESPACE_SAVINGS_SQL)


def test_merge_by_path_positions_are_dense(spark, sf_dir):
    got = L.merge_by_path(load_table(spark, sf_dir, "landed_files")).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(len(got)))
    paths = [r.path.encode("utf-8") for r in got]
    assert paths == sorted(paths)


def _brute_files(folder):
    con = duck(folder)
    return con.execute(L.VISIBLE_FILES_SQL + "SELECT regexp_extract(path, '/landing/([^/]+)', 1), length FROM v").fetchall()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_file_size_quantiles_rank_tolerance(spark, request, folder):
    d = request.getfixturevalue(folder)
    by_dir = {}
    for dname, length in _brute_files(d):
        by_dir.setdefault(dname, []).append(length)
    got = L.file_size_quantiles(load_table(spark, d, "landed_files")).collect()
    assert {r.dir for r in got} == set(by_dir)
    for r in got:
        lengths = sorted(by_dir[r.dir])
        n = len(lengths)
        assert r.n_files == n
        for q, v in ((0.5, r.p50_bytes), (0.9, r.p90_bytes), (0.99, r.p99_bytes)):
            assert v in lengths
            below = sum(1 for x in lengths if x < v)
            at_most = sum(1 for x in lengths if x <= v)
            tol = 0.01 * n
            assert below - tol <= q * n <= at_most + tol, (r.dir, q, v, below, at_most, n)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_distinct_bodies_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duck(d)
    exact = dict((r[0], (r[1], r[2])) for r in con.execute(L.VISIBLE_FILES_SQL.replace(
        "SELECT DISTINCT path, length, modification_time", "SELECT DISTINCT path, content") + """
        SELECT regexp_extract(path, '/landing/([^/]+)', 1), count(*), count(DISTINCT content) FROM v GROUP BY 1
    """).fetchall())
    got = L.approx_distinct_bodies(load_table(spark, d, "landed_files")).collect()
    assert {r.dir for r in got} == set(exact)
    for r in got:
        n_files, n_bodies = exact[r.dir]
        assert r.n_files == n_files
        assert abs(r.distinct_bodies - n_bodies) <= 0.05 * n_bodies


def test_name_collisions_on_made_up_paths(spark):
    # Made-up landing paths: case variants and composed/decomposed forms of one name.
    root = "hdfs://nn:8020/landing/f/"
    rows = [(root + "Résumé.txt",), (root + "résumé.txt",), (root + "résumé.TXT",),
            (root + "other.txt",), (root + "Other.TXT",), (root + "solo.txt",), (root + "solo.txt",),
            (root + "_hidden.txt",), (root + "_Hidden.txt",)]
    lf = spark.createDataFrame(rows, "path string").withColumn("length", F.lit(1).cast("bigint")) \
        .withColumn("modification_time", F.current_timestamp()).withColumn("content", F.lit(b"x"))
    got = {r.first_path: (r.n_paths, list(r.paths)) for r in L.name_collisions(lf).collect()}
    group = sorted([root + "Résumé.txt", root + "résumé.txt", root + "résumé.TXT"],
                   key=lambda s: s.encode())
    assert got == {group[0]: (3, group), root + "Other.TXT": (2, [root + "Other.TXT", root + "other.txt"])}


def test_hidden_reason_rules(spark):
    # Made-up paths covering each hidden-name rule.
    base = "hdfs://nn:8020/landing/f/"
    cases = {
        base + "a/_tmp/x.txt": "hidden_folder",
        base + ".staging/x.txt": "hidden_folder",
        base + "a/.x.crc": "hidden_name",
        base + "_x": "hidden_name",
        base + "x.txt._COPYING_": "copying",
        base + "x._copying_": None,
        base + "a_b/c.d": None,
        base + "dt=2026-10-01/x": None,
    }
    lf = spark.createDataFrame([(k,) for k in cases], "path string")
    got = {r.path: r.reason for r in L.skip_hidden_names(lf).collect()}
    assert got == cases


def test_modified_since_is_inclusive_and_pushed_down(spark, sf_dir):
    lf = load_table(spark, sf_dir, "landed_files")
    df = L.modified_since(lf, datetime(2026, 12, 1, tzinfo=timezone.utc))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "modification_time" in plan and "PushedFilters" in plan
    # The session runs in UTC, so collected times are naive UTC.
    assert all(r.modification_time >= datetime(2026, 12, 1) for r in df.collect())


def _brute_reason(path):
    marker = "/landing/"
    if marker not in path:
        return None
    rest = path.split(marker, 1)[1]
    if "/" not in rest:
        return None
    segs = rest.split("/")[1:]
    if any(s.startswith(("_", ".")) for s in segs[:-1]):
        return "hidden_folder"
    if segs[-1].startswith(("_", ".")):
        return "hidden_name"
    if segs[-1].endswith("._COPYING_"):
        return "copying"
    return None


def test_hidden_reason_matches_segment_rules(spark):
    import itertools
    # Made-up path segments combining every hidden-name case with ordinary names.
    pieces = ["a", "_t", ".s", "x._COPYING_", "dt=2026-10-01", "b c", ""]
    paths = ["hdfs://nn:8020/landing/f/" + "/".join(p) for n in range(1, 4)
             for p in itertools.product(pieces, repeat=n)]
    paths += ["hdfs://nn:8020/landing/f", "hdfs://nn:8020/other/_x", "hdfs://nn:8020/landing/_f/a"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: r.reason for r in L.skip_hidden_names(df).collect()}
    assert got == {p: _brute_reason(p) for p in paths}
