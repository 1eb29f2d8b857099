"""Corpus operators on small made-up texts, against plain single-machine versions."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from packrat.llm import byte_bpe, line_labels, main_text, neighbour_quality, repeated_spans, simhash_groups, token_planes
from packrat.llm.piece_memo import PieceMemo
from packrat.llm.queries import SPLIT_PATTERN

SCHEMA = "doc_id bigint, text string, source string, ids string, repeats int"


def texts() -> list[str | None]:
    """Made-up texts: copies, shared passages, odd white space, no words, null, one long text."""
    draw = random.Random(5)
    words = ["the", "and", "Éclair", "naïve", "中文", "x", "don't", "2024", "😀", "of"]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = prose(40)
    return [None, "", " \n\t ", "one", "a\x1cb \x85c", prose(60), shared, f"{prose(9)} {shared} {prose(7)}",
            f"{shared}\n{prose(30)}\n{shared}", prose(60) + "  two  spaces\r\n", "same text " * 30, "same text " * 30,
            "<|endoftext|> is text", "a" * 500, prose(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "clash", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [(3, "one", None, None, None), (None, "no id", "s1", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_memo_gives_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    memo = PieceMemo(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), max_bytes=10_000)
    draw = random.Random(1)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "1", "½", "中", "😀", "\x1c", "\x85", "\xa0", ".", "!!", "\r", "tion"]
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)] + [t or "" for t in texts()]:
        assert memo.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_round_trip(plane_bits):
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1001).astype("<u4")
    assert (token_planes.from_planes(token_planes.to_planes(ids, plane_bits), len(ids), plane_bits) == ids).all()


def test_token_store_holds_all_ids_in_order(spark, docs, nothing, scratch):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    token_planes.write_token_store(docs, f"{scratch}/store", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = token_planes.read_token_store(spark, f"{scratch}/store").orderBy("start").collect()
    expected = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    assert len(found) == len(expected)
    for row, doc in zip(found, expected):
        ids = [*whole.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_planes.write_token_store(nothing, f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_planes.read_token_store(spark, f"{scratch}/none").count() == 0


def test_byte_bpe_equals_plain_encoding_and_decodes(docs, nothing):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    ids = docs.select("doc_id", "text", byte_bpe.encode_ids("text", ranks, SPLIT_PATTERN).alias("ids"))
    rows = ids.select("*", byte_bpe.decode_bytes("ids", ranks).alias("data"), byte_bpe.decode_text("ids", ranks).alias("back"),
                      byte_bpe.token_offsets("ids", ranks).alias("offsets"), byte_bpe.ids_sha256("ids").alias("digest")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        data = (row.text or "").encode()
        assert row.ids == plain.encode_ordinary(row.text or "") and bytes(row.data) == data and row.back == (row.text or "")
        assert b"".join(data[o.first:o.past] for o in row.offsets) == data
        assert row.digest == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
    assert nothing.select(byte_bpe.encode_ids("text", ranks, SPLIT_PATTERN)).collect() == []


def test_parts_of_characters_at_the_ends_are_left_out():
    data = "é中😀".encode()
    assert byte_bpe.whole_characters(data) == "é中😀"
    assert byte_bpe.whole_characters(data[1:-1]) == "中"
    assert byte_bpe.whole_characters(b"") == byte_bpe.whole_characters(b"\x98\x80") == ""


@pytest.mark.parametrize("threshold", [40, 400])
def test_repeated_spans_equal_brute_force(docs, nothing, threshold):
    rows = docs.collect()
    data = [(r.text or "").encode() for r in rows]
    times = Counter(d[i:i + threshold] for d in data for i in range(len(d) - threshold + 1))
    expected = Counter()
    for row, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - threshold + 1):
            if times[d[i:i + threshold]] > 1:
                gone[i:i + threshold] = True
        expected[row.doc_id, len(d), int(gone.sum()), np.frombuffer(d, np.uint8)[~gone].tobytes()] += 1
    cut = repeated_spans.remove_repeats(docs, threshold)
    assert cut.columns == ["doc_id", "text", "source", "ids", "repeats"]
    found = Counter((r.doc_id, r.repeats.n_bytes, r.repeats.n_removed, bytes(r.repeats.kept)) for r in cut.collect())
    assert found == expected
    assert repeated_spans.remove_repeats(nothing, threshold).count() == 0


def test_hashing_long_texts_takes_little_memory():
    data = np.full(3 << 20, 0xFF, np.uint8)
    data[400:-400] = np.random.default_rng(2).integers(97, 123, len(data) - 800)
    tracemalloc.start()
    found = sum(len(place) for place, *_ in repeated_spans.anchors(data, 400, 100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > len(data) // 400
    assert peak < 60 << 20


def test_repeated_spans_leave_only_the_spans_behind(spark, docs, monkeypatch):
    made = []
    name = repeated_spans.scratch_dir
    monkeypatch.setattr(repeated_spans, "scratch_dir", lambda *a: made.append(name(*a)) or made[-1])
    repeated_spans.remove_repeats(docs, 40).count()
    left = {os.path.basename(path).split("-")[0] for path in made if os.path.exists(path.removeprefix("file:"))}
    assert len(made) > 4 and left == {"spans"}


def test_whole_characters_stay_valid(docs):
    for row in repeated_spans.remove_repeats(docs, 40, whole_characters=True).collect():
        bytes(row.repeats.kept).decode()


def test_near_duplicates_equal_all_pairs(spark, docs, nothing):
    near = [(100 + i, f"{'same words in a long text ' * 9} {'end' if i % 2 else 'stop'}", None, None, None) for i in range(6)]
    docs = docs.unionByName(spark.createDataFrame(near, SCHEMA))
    rows = docs.collect()
    prints = [simhash_groups.fingerprint(r.text, 3) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, f"{x:016x}", least[g]) for r, x, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash_groups.near_duplicate_groups(docs).collect())) == expected
    assert simhash_groups.near_duplicate_groups(nothing).count() == 0


def test_all_links_are_found_among_close_fingerprints(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)}
    prints |= {p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for p in prints}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash_groups.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 3)
    assert {tuple(r) for r in found.collect()} == expected


def test_thresholds_keep_the_pigeonhole_sum():
    both = np.full((64, 64), 25.0) + np.eye(64) * 25
    for parts in (1, 2, 3, 4):
        groups = simhash_groups.group_bits(100, both, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        assert sum(simhash_groups.allocate(100, both, groups, 3)[1]) == 3 - parts + 1


def test_line_labels(spark, docs, nothing):
    prose = "\n".join(" ".join(f"{chr(97 + i)}ar{chr(97 + j)}en" for j in range(9)) for i in range(12))
    junk = "\n".join(f"BUY### NOW*** {i}$$$ CHEAP&&& DEALS%%%" for i in range(12))
    rows = [(i, prose if i % 2 else junk) for i in range(40)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    model = line_labels.fit_line_model(known, labels)
    judged = known.select("doc_id", line_labels.quality_rules("text", model).alias("rules")).collect()
    assert all(r.rules.kept == bool(r.doc_id % 2) for r in judged)
    odd = {r.doc_id: r.rules for r in docs.select("doc_id", line_labels.quality_rules("text", model).alias("rules")).collect()}
    assert (odd[0].n_words, odd[2].n_words, odd[0].kept) == (0, 0, False)
    assert odd[10].n_repeat_words == odd[10].n_words == 60 and odd[10].base_failed
    unlearned = line_labels.fit_line_model(nothing, labels.limit(0))
    assert known.select(line_labels.quality_rules("text", unlearned).alias("r")).where("r.content_share = 1").count() == 40


def test_viterbi_finds_the_best_chain():
    draw = np.random.default_rng(2)
    for _ in range(50):
        model = line_labels.LineModel(draw.normal(size=7), draw.normal(size=(2, 2)))
        lines = draw.normal(size=(6, 7))
        worth = lambda labels: (sum(lines[i] @ model.weights for i in range(6) if labels[i])
                                + sum(model.transitions[a, b] for a, b in zip(labels, labels[1:])))
        chains = [[n >> i & 1 for i in range(6)] for n in range(64)]
        assert worth(model.label(lines).astype(int)) == pytest.approx(max(map(worth, chains)))


def test_neighbour_quality_on_held_out_labels(spark, sf_dir, nothing):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = neighbour_quality.fit_neighbours(docs, labels.where("crc32(cast(doc_id as string)) % 5 != 0"))
    scored = (docs.select("doc_id", neighbour_quality.quality_score("text", model).alias("score")).join(labels, "doc_id")
              .where("crc32(cast(doc_id as string)) % 5 = 0").collect())
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.9
    unlearned = neighbour_quality.fit_neighbours(nothing, labels.limit(0))
    assert {r[0] for r in docs.limit(5).select(neighbour_quality.quality_score("text", unlearned)).collect()} == {0.5}


def test_main_text(spark):
    menu = "<div><a href='/'>Home</a> <b>News</b></div>"
    pages = [(i, "http://a.org/%d" % i, f"<body>{menu}<div>Page {i} &amp; more<br>text<p>next {i}</div></body>") for i in range(12)]
    odd = [(20, None, None), (21, "http://b.org", ""), (22, "http://b.org", menu), (22, "http://b.org", menu),
           (23, "http://a.org/x", "<nav>menu</nav><article><h1>Title</h1><p>One  two<p>three <i>f</i>our<div class='ad'>buy</div>"
                                  "<form>x</form><!-- no --><script>var a='</p>'</script>4 < 5</article><footer>end</footer"),
           (24, "http://a.org/y", "<div class='comments'>me too</div><p id=cookie-notice>ok?</p><main>all</main> rest")]
    found = main_text.main_text(spark.createDataFrame(pages + odd, "page_id bigint, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == 18 and all(r.n_chars == len(r.text) for r in found)
    assert all(text[i] == f"Page {i} & more text next {i}" for i in range(12))
    assert (text[20], text[21], text[22]) == ("", "", "Home News")
    assert text[23] == "Title One two three four 4 < 5" and text[24] == "all"
    assert main_text.main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def page_text(source: str) -> str:
    return " ".join(block["text"] for block in main_text.read_page(source)[0])


def test_main_text_goes_on_behind_an_open_svg():
    assert page_text("<p>one <svg class='i' /> two</p><p>three</p><svg><text>label</text></svg>") == "one two three"
    assert page_text("<svg/><p>one</p>") == page_text("<div><svg viewBox=0/><path d='M0'/></div><p>one</p>") == "one"
    assert page_text("<p>one</p><svg><title>icon</title><path><p>two</p><svg></svg><p>three") == "one two three"
    assert page_text("<svg><foreignObject><div>label</div></foreignObject><svg></svg><text>x</text></svg><p>one") == "one"


def test_main_text_drops_whole_names_only():
    for name in ("content no-sidebar", "post comments-open", "social-science", "has-header"):
        assert page_text(f"<div class='{name}'>one</div>") == page_text(f"<article class='{name}'>one</article>") == "one"
    for name in ("x sidebar", "cookie-bar", "related_posts", "ad-2"):
        assert page_text(f"<div class='{name}'>buy</div><p>one</p>") == "one"


def test_main_text_keeps_the_article_under_a_name_of_furniture():
    assert page_text("<div class='widget'>ad<main>one<p class='ad'>buy</p></main></div><p>menu</p>") == "one"
    assert page_text("<div class='banner'><article class='promo'>one</article></div>") == "one"
    assert page_text("<main><div class='widget'><article>one</article></div></main>") == "one"
    comments = "<div class='comments'><article>a long comment on it</article></div>"
    assert page_text(f"<article>one</article>{comments}") == page_text(f"<main><article>one</article>{comments}</main>") == "one"
    assert page_text(f"<p>{'word ' * 9}</p>{comments}") == ("word " * 9).strip()


def test_main_text_keeps_copies_and_what_few_pages_of_a_large_host_share(spark):
    rows = [(i, "http://copies.org/%d" % i, "<div>One text<p>in full</div>") for i in range(15)]
    rows += [(100 + i, "http://large.org/%d" % i, f"<div>Menu</div><p>text {i}</p>" + "<p>Thanks!</p>" * (i < 26)) for i in range(320)]
    text = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(text[i] == "One text in full" for i in range(15))
    assert all(text[100 + i] == f"text {i}" + " Thanks!" * (i < 26) for i in range(320))


def test_main_text_drops_what_recurs_inside_articles(spark):
    related = "<div class='x7'><p>Read on</p><ul><li>One</li><li>Two</li></ul></div>"
    rows = [(i, "http://a.org/%d" % i, f"<{tag}><p>text {i}</p>{related}<p>end {i}</p></{tag}>")
            for i in range(30) for tag in [("article", "main")[i % 2]]]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 30 and all(r.text == f"text {r.page_id} end {r.page_id}" for r in found)


def test_main_text_ends_dropped_inline_elements_where_they_close():
    assert page_text("<p>one <span class='ad'>buy now</span> two</p>") == "one two"
    assert page_text("<p>one <span hidden><span>x</span> y</span> two</p><p>three</p>") == "one two three"
    assert page_text("<p>one<b>two</b></p>") == "onetwo"


def test_main_text_reads_quotes_only_as_values():
    assert page_text("<p title=it's>one</p><p>don't go</p>") == "one don't go"
    assert page_text("<p title=\"a hidden > gem\">one</p><p title = 'x>y'>two</p>") == "one two"
