"""Source mixing, WARC captures and vector search on small made-up tables, and the whole pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from packrat.llm import source_mix, vector_search, warc_captures
from packrat.llm.components import connected_components


def plain_schedule(counts: dict[int, int], slots: int) -> list[tuple[int, int]]:
    """Source and piece in each slot, by release times and deadlines, one slot at a time."""
    waiting = [(Fraction((j + 1) * slots, n).__ceil__(), source, j, j * slots // n) for source, n in counts.items() for j in range(n)]
    placed = []
    for slot in range(slots):
        chosen = min(p for p in waiting if p[3] <= slot)
        assert slot < chosen[0], "a deadline has passed"
        waiting.remove(chosen)
        placed.append(chosen[1:3])
    return placed


def test_sources_stay_within_one_block_however_long_the_mix(spark):
    tempered = {f"s{i}": (i + 1) ** 2.3 for i in range(20)}
    for weights in ({"a": 5.0, "b": 3.0, None: 1.0, "c": 0.01}, {"a": 0.50477, "b": 0.49518, "rare": 0.00005}, tempered, {"a": 1.0}):
        total, length = sum(weights.values()), 200 * source_mix.STRETCH
        sources = source_mix.source_steps(spark, weights)
        due = (sources.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(length))))
               .where(source_mix.shared_slot(F.col("piece"), F.col("steps")) < length))
        pieces = source_mix.schedule(due.select("source_no", F.col("piece").cast("bigint")), sources).toPandas().sort_values("slot")
        assert (pieces.slot.to_numpy() == np.arange(length)).all()
        for no, weight in enumerate(weights.values()):
            own = pieces.source_no.to_numpy() == no
            assert (pieces.piece.to_numpy()[own] == np.arange(own.sum())).all()
            # Three pieces are one block.
            assert np.abs(np.cumsum(own) - weight / total * np.arange(1, length + 1)).max() < 3
        done = Counter()
        for start in range(0, 5 * source_mix.STRETCH, source_mix.STRETCH):
            found = pieces[start:start + source_mix.STRETCH]
            counts = Counter(found.source_no)
            expected = [(source, done[source] + j) for source, j in plain_schedule(counts, source_mix.STRETCH)]
            assert list(zip(found.source_no, found.piece)) == expected
            done += counts


def test_more_than_a_thousand_sources_can_be_mixed(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('s', id % 1500) as source", "repeat('x', 99) as text")
    found = source_mix.mix_sources(docs, block_chars=200).orderBy("mix.slot").collect()
    assert len({r.doc_id for r in found}) == 6000 and len({r.source for r in found[:1500]}) > 1000


def test_mix_keeps_all_rows_and_the_weights(spark):
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None, "x" * (i % 40), i) for i in range(3000)] + [(None, "big", None, 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, mix int")
    weights = {"big": 0.5, "small": 0.3, None: 0.2}
    found = source_mix.mix_sources(docs, weights, block_chars=200).orderBy("mix.slot", "mix.offset").collect()
    assert sorted((r.doc_id or -1, r.source or "") for r in found) == sorted((r[0] or -1, r[1] or "") for r in rows)
    chars, total = defaultdict(int), 0
    for row in found[:900]:
        chars[row.source] += len(row.text or "") + 1
        total += len(row.text or "") + 1
        assert all(abs(chars[s] - w * total) < 3 * 240 for s, w in weights.items())
    assert source_mix.mix_sources(docs).count() == len(rows)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_captures_round_trip(spark, scratch):
    html = ["<p>é</p>", None, "", "WARC/1.1\r\n\r\nno record\r\n\r\nWARC/1.1\r\n", "<p>é</p>", "<p>é</p>", "x" * 70_000]
    rows = [(i, None if i == 2 else f"http://a.org/p{i}?q#f\r\nX: y", h) for i, h in enumerate(html)] + [(5, "u", "<p>é</p>"), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc_captures.write_archives(pages, f"{scratch}/warc", "2026-01-01T00:00:00Z")
    found = warc_captures.assemble_captures(warc_captures.read_records(spark, f"{scratch}/warc")).collect()
    assert len(found) == len(rows) and all(r.request and r.metadata for r in found)
    page = lambda r: int(r.metadata.block.split()[1]) if r.metadata.block else None
    named = {r.response.record_id: r for r in found}
    first = {h or "": i for i, _, h in reversed(rows) if i is not None}
    for row in found:
        source = named[row.response.refers_to] if row.response.refers_to else row
        body = bytes(source.response.block).decode()
        assert first[body] == page(source)
        assert row.response.payload_bytes == len(body.encode())
        assert row.response.payload_digest == source.response.payload_digest
        assert (row.response.record_type == "response") == (source is row)
    assert sum(r.response.record_type == "response" for r in found) == 4
    warc_captures.write_archives(pages.limit(0), f"{scratch}/none", "2026-01-01T00:00:00Z")
    assert warc_captures.assemble_captures(warc_captures.read_records(spark, f"{scratch}/none")).count() == 0


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, draw.integers(-9, 9, 7).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[i][1]) for i in range(30)] + [(900, None), (901, [1, None, 1, 1, 1, 1, 1]), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>").repartition(5)
    found = defaultdict(list)
    for row in vector_search.top_k(table, table.where("vec_id % 50 = 0"), k=5).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    usable = [(i, np.array(v)) for i, v in vectors if i is not None and v and None not in v]
    assert sorted(found) == [i for i, _ in usable if i % 50 == 0]
    for query, vector in usable:
        if query % 50 == 0:
            best = sorted((-int(vector @ v), i) for i, v in usable if i != query)[:5]
            assert sorted(found[query]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}


def test_pipeline_stages_return_documents(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir)
        assert kept.schema.names == docs.schema.names and 0.5 * before < kept.count() <= before, name
        assert stage(spark, docs.limit(0), sf_dir).count() == 0
    assert corpus_pipeline.run(spark, sf_dir).where("n_tokens != size(ids)").count() == 0


def test_encoded_documents_keep_the_order_of_the_mix(spark, scratch):
    import corpus_pipeline

    rows = [(i, "big" if i % 4 else "small", f"text {i} " * (1 + i % 9)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(7)
    corpus_pipeline.mix(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    stored = spark.read.parquet(f"{scratch}/mixed")
    found = corpus_pipeline.encode(spark, stored, scratch).orderBy("part", "place").collect()
    mixed = [r.doc_id for r in source_mix.mix_sources(docs).orderBy("mix.slot", "mix.offset").collect()]
    assert [r.doc_id for r in found] == mixed
    assert corpus_pipeline.encode(spark, docs, scratch).where("part is null and place is null").count() == len(rows)


def test_near_duplicates_go_whatever_their_ids(spark, scratch):
    import corpus_pipeline

    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue", "green"))
    rows = [(1, one), (1, two), (5, two), (None, three), (None, three), (7, one), (None, one)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), scratch).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(one, 1), (two, 1), (three, None)])


def test_rows_are_known_again_when_the_table_is_split_in_another_way(spark, scratch, monkeypatch):
    from packrat.llm import repeated_spans

    passage = "One passage that many texts share, word for word. " * 12
    rows = [(i, f"{i} " * (20 + i % 7) + (passage if i % 3 == 0 else "") + f" {i}", "u", f"<p>{i % 40}</p>") for i in range(300)]
    spark.createDataFrame(rows, "page_id bigint, text string, url string, html string").repartition(6).write.parquet(f"{scratch}/t")
    read_splits = {"spark.sql.files.minPartitionNum": "7", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k, None) for k in read_splits}

    table = spark.read.parquet(f"{scratch}/t")
    for key, value in read_splits.items():
        spark.conf.set(key, value)
    try:
        cut = repeated_spans.remove_repeats(table.select("page_id", "text"), threshold=400)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert {r.page_id for r in cut.where("repeats.n_removed >= 600").collect()} == set(range(0, 300, 3))

        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        total = F.sum

        def before_the_second_reading(column):
            spark.conf.set("spark.sql.files.minPartitionNum", "1")
            return total(column)

        monkeypatch.setattr(warc_captures.F, "sum", before_the_second_reading)
        warc_captures.write_archives(table.unionByName(table.where("page_id < 5")), f"{scratch}/warc", "2026-01-01T00:00:00Z")
        monkeypatch.undo()
        found = warc_captures.assemble_captures(warc_captures.read_records(spark, f"{scratch}/warc")).collect()
        assert len(found) == 305 and len({r.response.record_id for r in found}) == 305
        assert sum(r.response.record_type == "revisit" for r in found) == 265
        assert all(r.request and r.metadata for r in found)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
