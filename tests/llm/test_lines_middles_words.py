"""Fill-in-the-middle, common lines and spelling variants against plain Python, on small made-up tables."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from packrat.llm import common_lines, fill_in_middle, queries, spelling_variants

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACE = " \t\n\v\f\r"

# Made up for the test: markers in the text, signs that mean something in patterns, other scripts, a long text.
TEXTS = ["", None, "one", "Two words", "a<S>b", "x" * 5000, "$1 \\2 (a)[b]{3}", "Grüße, 世界! 👍🏽 ok\r\n\tend ", "\n\n", "<<P >S<",
         "The end. " * 4000] + [f"Line {i} has {i % 7} words\nand more-{i}." for i in range(300)]


def _expected_middle(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    drawn = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in drawn[:2])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or drawn[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if drawn[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_are_restored(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], "old"), (None, "no id here", "old"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fim string")
    cut = fill_in_middle.fill_in_middle(docs)
    found = cut.withColumn("again", fill_in_middle.restore_text(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(found) == len(rows) and cut.columns == ["doc_id", "text", "fim"]
    for row in found:
        assert tuple(row.fim) == _expected_middle(row.doc_id, row.text)
        assert row.again == (row.text or "")
    assert {r.fim.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_other_markers(spark):
    markers = ("<|pre$1|>", "<|suf\\|>", "<|mid|>")
    docs = spark.createDataFrame([(i, f"some <| text {i} |>") for i in range(50)], "doc_id bigint, text string")
    cut = fill_in_middle.fill_in_middle(docs, plain_percent=0, markers=markers)
    found = cut.select("text", "fim.output", fill_in_middle.restore_text(F.col("fim.output"), F.col("fim.form"), markers).alias("again"))
    for row in found.collect():
        assert row.again == row.text and all(m in row.output for m in markers)
    for wrong in (("a", "a", "b"), ("<a", "<ab", "<c"), ("xy", "yx", "z"), ("", "a", "b")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(docs, markers=wrong)


def _expected_lines(texts, min_docs, min_chars=1):
    key = lambda line: line.strip(SPACE).translate(TO_LOWER)
    seen = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or seen[key(line)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_common_lines_equal_a_plain_version(spark):
    draw = np.random.default_rng(3)
    # Made-up lines that differ in letter case, white space at their ends, and letters beyond ASCII.
    pool = ["Home", " home\t", "HOME\r", "É menu", "é menu", "", "  ", " home", "Share this page"] + [f"text {i}" for i in range(40)]
    texts = ["\n".join(pool[i] for i in draw.integers(0, len(pool), draw.integers(1, 12))) for _ in range(200)]
    texts += [None, "", "\n", "Home\nhome", "long line " * 20_000, "\n".join(f"Row {i % 50}" for i in range(30_000))] + ["Same row\nHome"] * 12
    rows = [(i if i < 200 else None, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines string").repartition(5)
    for min_docs, min_chars in ((2, 1), (10, 1), (10, 5)):
        found = common_lines.drop_common_lines(docs, min_docs, min_chars).collect()
        assert sorted((r.text or "", tuple(r.lines)) for r in found) == sorted(
            (t or "", e) for t, e in zip(texts, _expected_lines(texts, min_docs, min_chars)))
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


def _expected_variants(counts, ratio=5):
    letters = {c for w in counts for c in w}
    found = {}
    for word, n in counts.items():
        edits = {word[:i] + word[i + 1:] for i in range(len(word))}
        edits |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
        edits |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
        near = [w for w in edits - {word} if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = n, len(near), best if best and counts[best] >= ratio * n else None
    return found


@pytest.mark.parametrize("part_cells", [spelling_variants.PART_CELLS, 50])
def test_variants_equal_a_plain_version(spark, part_cells):
    draw = np.random.default_rng(5)
    words = {"".join(draw.choice(list("abé"), draw.integers(1, 7))) for _ in range(500)}
    # A chain of ever more frequent words, a very long word, equal letters in a row, and letters beyond the basic plane.
    words |= {"z" * i for i in range(10, 40)} | {"q" * 3000, "q" * 2999 + "r", "𝒳yz", "𝒳y", "xyz"}
    counts = {w: int(5 ** (len(w) / 4) if w[0] == "z" else draw.integers(1, 60)) for w in sorted(words)}
    counts |= {"z" * i: 5 ** (i - 10) for i in range(10, 30)}
    rows = [*counts.items(), (None, 3), ("", 9)]
    table = spark.createDataFrame(rows + [(w, 0) for w in list(counts)[:20]], "word string, n bigint").repartition(3)
    expected = _expected_variants(counts)
    found = spelling_variants.variant_forms(table, part_cells=part_cells).collect()
    assert len(found) == len(counts)
    for row in found:
        n, n_near, form = expected[row.word]
        root = row.word
        while expected[root][2]:
            root = expected[root][2]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (n, n_near, form, counts.get(form), root)


def test_no_words_and_no_ratio(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling_variants.variant_forms(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.variant_forms(empty, ratio=1)


def test_whole_tables(spark, sf_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    middles = queries.middles_last(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in middles) == sorted(docs)
    for row in middles:
        n, form, prefix, middle, output = _expected_middle(row.doc_id, docs[row.doc_id])
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, sha(output), sha(docs[row.doc_id]))
    expected = {i: (i, n, gone, sha(kept)) for i, (n, gone, kept) in zip(docs, _expected_lines(list(docs.values()), 10))}
    assert {r.doc_id: tuple(r) for r in queries.without_common_lines(spark, sf_dir).collect()} == expected
    counts = Counter()
    for i, text in docs.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = run.translate(TO_LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = _expected_variants(counts)
    assert {r.word: (r.n, r.n_near, r.form) for r in queries.word_variants(spark, sf_dir).collect()} == expected
