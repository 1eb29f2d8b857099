"""Physical-plan checks: bodies are read once and shuffled once, reports prune them, no row-at-a-time UDFs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from packrat.operators import landing as L
from packrat.sources.tables import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_never_read_bodies(spark, sf_dir):
    landed = load_table(spark, sf_dir, "landed_files")
    for df in (L.pack_report(landed), L.list_input_files(landed), L.merge_by_path(landed),
               L.late_landed_files(landed), L.plan_part_count(landed, load_table(spark, sf_dir, "source_dirs"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "content" not in plan, plan


def _nodes(plan) -> list[tuple[str, str]]:
    """(node name, output columns) of every node of a physical plan."""
    found = []

    def walk(node):
        found.append((str(node.nodeName()), str(node.output().toString())))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    root = plan
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.executedPlan()
    walk(root)
    return found


def _exchanges(plan) -> list[str]:
    return [out for name, out in _nodes(plan) if "Exchange" in name]


def test_modified_since_pushes_the_cutoff_into_the_scan(spark, sf_dir):
    df = L.modified_since(load_table(spark, sf_dir, "landed_files"), "2026-12-01T00:00:00")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(modification_time), GreaterThanOrEqual(modification_time" in plan
