"""Notification operators against a straightforward sequential replay and DuckDB SQL."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from packrat.operators import events as E
from packrat.sources.tables import load_table
from tests.oracle import assert_matches


def brute_dedupe(rows):
    best = {}
    for r in rows:
        k = r["event_id"]
        if k not in best or r["received_at"] < best[k]["received_at"]:
            best[k] = r
    return best


def brute_replay(events):
    """Sequential replay: path -> [length, last_event_id, last_event_time, created_time]."""
    files = {}
    for e in sorted(events, key=lambda r: r["event_id"]):
        op, p = e["op"], e["path"]
        if op == "CREATE":
            files[p] = [None, e["event_id"], e["event_time"], e["event_time"]]
        elif op == "CLOSE" and p in files:
            files[p][0:3] = [e["length"], e["event_id"], e["event_time"]]
        elif op == "DELETE":
            files.pop(p, None)
        elif op == "RENAME" and p in files:
            f = files.pop(p)
            if e["dst_path"] is not None:
                files[e["dst_path"]] = [f[0], e["event_id"], e["event_time"], None]
    return files


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_dedupe_matches_sql(spark, folder):
    assert_matches(E.dedupe_events(load_table(spark, folder, "file_events")), folder, E.DEDUPE_EVENTS_SQL)


def test_delivery_delay_matches_sql(spark, folder):
    assert_matches(E.delivery_delay_report(load_table(spark, folder, "file_events")), folder,
                   E.DELIVERY_DELAY_REPORT_SQL)


def test_replay_matches_sequential(spark, folder):
    ev = load_table(spark, folder, "file_events")
    expect = brute_replay(brute_dedupe(_rows(ev)).values())
    got = {r.path: [r.length, r.last_event_id, r.last_event_time] for r in E.replay_file_events(ev).collect()}
    assert got == {p: v[:3] for p, v in expect.items()}


def test_snapshot_matches_sequential(spark, folder):
    ev = load_table(spark, folder, "file_events")
    moment = datetime(2026, 11, 15)
    kept = [r for r in brute_dedupe(_rows(ev)).values() if r["event_time"] < moment]
    expect = {p: v[0] for p, v in brute_replay(kept).items()}
    got = {r.path: r.length for r in E.landing_snapshot_at(ev, "2026-11-15T00:00:00").collect()}
    assert got == expect


def test_abandoned_uploads_matches_sequential(spark, folder):
    ev = load_table(spark, folder, "file_events")
    final = brute_replay(brute_dedupe(_rows(ev)).values())
    expect = {p: (p[:-len("._COPYING_")], v[0], v[3], p[:-len("._COPYING_")] in final)
              for p, v in final.items() if p.endswith("._COPYING_")}
    got = {r.path: (r.target, r.length, r.created_at, r.target_exists) for r in E.abandoned_uploads(ev).collect()}
    assert got == expect


def _made_up_events(seed, n_paths=6, n_events=120):
    # Made-up notifications: random ops over a few paths, with renames chained into renames,
    # self-renames, repeated deliveries and operations on missing paths.
    rnd = random.Random(seed)
    paths = [f"hdfs://nn:8020/landing/f/p{i}" for i in range(n_paths)] + ["hdfs://nn:8020/landing/f/x._COPYING_"]
    t0 = datetime(2026, 10, 1)
    rows = []
    for eid in range(1, n_events + 1):
        op = rnd.choice(["CREATE", "CLOSE", "RENAME", "RENAME", "DELETE"])
        p = rnd.choice(paths)
        dst = rnd.choice(paths) if op == "RENAME" else None
        length = rnd.randint(0, 99) if op == "CLOSE" else None
        t = t0 + timedelta(seconds=eid)
        rows.append((eid, op, p, dst, length, t, t + timedelta(seconds=1)))
        if rnd.random() < 0.1:
            rows.append((eid, op, p, dst, length, t, t + timedelta(days=2)))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_replay_with_rename_chains(spark, seed):
    rows = _made_up_events(seed)
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        E.EVENT_COLUMNS, ["bigint", "string", "string", "string", "bigint", "timestamp", "timestamp"])))
    dicts = [dict(zip(E.EVENT_COLUMNS, r)) for r in rows]
    expect = brute_replay(brute_dedupe(dicts).values())
    got = {r.path: [r.length, r.last_event_id, r.last_event_time] for r in E.replay_file_events(df).collect()}
    assert got == {p: v[:3] for p, v in expect.items()}


@pytest.mark.parametrize("seed", range(3))
def test_replay_across_scan_chunks(spark, monkeypatch, seed):
    monkeypatch.setattr(E, "SCAN_CHUNK", 5)
    rows = _made_up_events(100 + seed, n_paths=3, n_events=90)
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        E.EVENT_COLUMNS, ["bigint", "string", "string", "string", "bigint", "timestamp", "timestamp"])))
    dicts = [dict(zip(E.EVENT_COLUMNS, r)) for r in rows]
    expect = brute_replay(brute_dedupe(dicts).values())
    got = {r.path: [r.length, r.last_event_id, r.last_event_time] for r in E.replay_file_events(df).collect()}
    assert got == {p: v[:3] for p, v in expect.items()}
