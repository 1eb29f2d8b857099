"""Main text of web pages: site templates and page furniture removed.

Pages of one site repeat their menus, banners and notices. Every element
subtree, inside a page's article too, is hashed; Spark counts on how many pages of a
host each hash occurs, and subtrees that a large share of them hold are deleted.
Pages of a host with the same text count as one, so copies do not delete each other.
Elements whose tag, role or class says that they are no article text go in any case.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packrat.session import scratch_dir

# Elements that never hold article text.
FURNITURE_TAGS = frozenset("""head nav header footer aside form script style noscript template iframe object svg
    canvas button select textarea dialog menu title""".split())
# Names in an element's class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo
    promotion banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside
    complementary contentinfo search cookie cookies consent gdpr notice notices notification alert popup modal dialog
    overlay newsletter subscribe signup login comment comments respond disqus share sharing social related
    recommended widget toolbar pagination pager""".split())
# Words that such names are combined with, as in "cookie-bar". Others change the meaning: "no-sidebar", "social-science".
FURNITURE_PARTS = frozenset("""area articles bar block box button buttons container icons inner item items links list posts
    section site wrap wrapper""".split())
BLOCK_TAGS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
                       ) | FURNITURE_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("script style noscript template iframe textarea title".split())
# An opening tag ends an open element of these tags, up to the nearest of the limits.
CLOSES = {tag: ({"p"}, {"td", "th", "button"}) for tag in BLOCK_TAGS - {"html", "body"}} | {
    "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr"}), "th": ({"td", "th", "p"}, {"tr"})}

# A quote opens an attribute's value only right after the equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)
    ((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?)*+)(?:>|\Z)""", re.S | re.X)
# Start and end tags that end an open svg element; svg has titles, styles and scripts of its own.
_ENDS_SVG = BLOCK_TAGS - {"title", "style", "script"} | set(
    "b big br code em embed i img ruby s small span strike strong sub sup tt u var".split())
# A slash before the closing bracket, unless it ends an unquoted value.
_SELF_CLOSED = re.compile(r"""(?:^|\s|["']|(?:^|[\s"'])[^\s"'=]+)/\Z""")
_FOREIGN_END = re.compile(r"</foreignobject(?=[\s/>])[^>]*>?", re.I)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAMING = frozenset(("class", "id", "role", "hidden"))

# How an element left the text: by its class, id or role, or by its tag or for being hidden.
_BY_NAME, _BY_TAG = 1, 2
# These hold all of a page's text, so different pages cannot share them.
_WHOLE_PAGE = ("", "html", "body")


def _names_furniture(name: str) -> bool:
    words = [w for w in re.split("[-_]+", name) if w and not w.isdigit()]
    return not FURNITURE_NAMES.isdisjoint(words) and all(w in FURNITURE_NAMES or w in FURNITURE_PARTS for w in words)


def _furniture(tag: str, attributes: str) -> int:
    if tag in FURNITURE_TAGS:
        return _BY_TAG
    if not attributes or tag in ("html", "body"):
        return 0
    found = [(name.lower(), value) for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in _NAMING]
    if any(name == "hidden" for name, _ in found):
        return _BY_TAG
    return _BY_NAME if any(_names_furniture(n) for _, value in found for n in value.strip("\"'").lower().split()) else 0


def _svg_end(source: str, at: int) -> int:
    """Where the svg element opened before ``at`` ends: behind its end tag, or before the first HTML tag outside foreign objects."""
    depth = 1
    while token := _TOKEN.search(source, at):
        at = token.end()
        ending, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if tag == "svg":
            depth += -1 if ending else not _SELF_CLOSED.search(attributes)
            if not depth:
                return at
        elif tag == "foreignobject" and not ending:
            end = _FOREIGN_END.search(source, at)
            at = end.end() if end else at
        elif tag in _ENDS_SVG:
            return token.start()
    return len(source)


class _Element:
    __slots__ = ("tag", "dropped", "article", "spared", "parts", "number", "nested")

    def __init__(self, tag, dropped, article, spared, number):
        self.tag, self.dropped, self.article, self.spared = tag, dropped, article, spared
        self.parts, self.number = [], number
        # Open elements of the same tag right inside an inline element.
        self.nested = 0


def read_page(source: str | None) -> tuple[list[dict], list[int]]:
    """A page's text blocks in order, and the hashes of its other element subtrees.

    Each block has its ``text`` and ``inside``, the hashes of the subtrees below
    the body that hold it. Where a page has an ``article`` or ``main`` element, only blocks in
    such elements count as text. A ``main`` counts whatever the names around it. An
    ``article`` under a name of page furniture may be a comment or a teaser: it counts
    if the page has no other article and less text elsewhere. Unclosed and misnested elements end where a
    browser would end them; a tag cut off at the end of the page is no text.
    """
    import xxhash

    source = source or ""
    root = _Element("", 0, False, 0, 0)
    stack, closed = [root], {}
    blocks: list[tuple[str, list[int], bool, int]] = []
    words: list[str] = []
    count, has_main, has_article = 0, False, False

    def flush():
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            top = stack[-1]
            for e in stack:
                if e.tag not in _WHOLE_PAGE:
                    e.parts.append(text)
            if not top.dropped:
                blocks.append((text, [e.number for e in stack if e.tag not in _WHOLE_PAGE], top.article, top.spared))

    def close(depth: int):
        while len(stack) > depth:
            e = stack.pop()
            if e.parts:
                key = xxhash.xxh64_intdigest(f"{e.tag}\n" + "\n".join(e.parts))
                closed[e.number] = key - (1 << 64) if key >= 1 << 63 else key

    at = 0
    while at < len(source):
        token = _TOKEN.search(source, at)
        if not token:
            words.append(html.unescape(source[at:]))
            break
        if token.start() > at:
            words.append(html.unescape(source[at:token.start()]))
        at = token.end()
        ending, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            words.append(" ")
            continue
        if tag in BLOCK_TAGS:
            flush()
        if ending:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    if tag not in BLOCK_TAGS and any(e.tag in BLOCK_TAGS for e in stack[depth + 1:]):
                        break
                    if stack[depth].nested:
                        stack[depth].nested -= 1
                        break
                    flush()
                    close(depth)
                    break
            continue
        if tag in CLOSES:
            ends, limits = CLOSES[tag]
            depth = len(stack)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in limits:
                    break
                if stack[i].tag in ends:
                    depth = i
            close(depth)
        if tag in VOID_TAGS:
            continue
        if tag == "svg":
            at = at if _SELF_CLOSED.search(attributes) else _svg_end(source, at)
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        above = stack[-1]
        dropped, spared = max(above.dropped, _furniture(tag, attributes)), above.spared
        if dropped == _BY_NAME and tag == "main" and not above.article:
            dropped = spared = 0
        elif dropped == _BY_NAME and tag == "article" and not spared:
            dropped, spared = 0, count + 1
        article = above.article or (not dropped and not spared and tag in ("article", "main"))
        has_main |= article
        has_article |= tag == "article" and not dropped and not spared
        if tag == above.tag and tag not in BLOCK_TAGS:
            above.nested += 1
        elif tag in BLOCK_TAGS or dropped != above.dropped:
            if tag not in BLOCK_TAGS:
                flush()
            count += 1
            stack.append(_Element(tag, dropped, article, spared, count))
    flush()
    close(1)
    elsewhere, lengths = 0, Counter()
    for text, _, article, spared in blocks:
        if spared:
            lengths[spared] += len(text)
        elif article or not has_main:
            elsewhere += len(text)
    counted = {n for n, length in lengths.items() if length > elsewhere and not has_article}
    kept = [{"text": text, "inside": [closed[n] for n in inside if n in closed]}
            for text, inside, article, spared in blocks
            if (spared in counted if spared else article or not has_main)]
    return kept, sorted(set(closed.values()).difference(*(b["inside"] for b in kept)))


def main_text(pages: DataFrame, min_pages: int = 10, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html", min_share: float = 0.2) -> DataFrame:
    """One row per page: its id and url, ``text`` and ``n_chars``.

    Blocks are joined by one space, in page order; white space inside a block
    becomes one space. A subtree goes when at least ``min_pages`` different pages
    of its host hold it, and at least ``min_share`` of them. Pages without a url
    form one host; null html gives an empty text; repeated rows are kept, each with its text.
    """
    @F.arrow_udf("blocks array<struct<text: string, inside: array<bigint>>>, subtrees array<bigint>")
    def read(sources: pa.Array) -> pa.Array:
        kind = pa.struct([("blocks", pa.list_(pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int64()))]))),
                          ("subtrees", pa.list_(pa.int64()))])
        found = (read_page(s.as_py()) for s in sources)
        return pa.array([{"blocks": blocks, "subtrees": subtrees} for blocks, subtrees in found], kind)

    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    path = scratch_dir(spark, "pages")
    (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                  read.asNondeterministic()(html_col).alias("page"))
          .select("id", "url", "host", "page.*", F.xxhash64("page.blocks.text").alias("content"))
          .write.parquet(path))
    parsed = spark.read.parquet(path)
    subtrees = F.array_union(F.flatten("blocks.inside"), "subtrees")
    different = parsed.groupBy("host", "content").agg(F.min(subtrees).alias("subtrees"))
    hosts = parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    shared = (different.select("host", F.explode("subtrees").alias("subtree"))
              .groupBy("host", "subtree").count().where(F.col("count") >= min_pages))
    # The share bounds a host's list, however many pages it has. Stored, the lists have a known
    # size, and as long as they are small the pages meet them without a shuffle.
    path = scratch_dir(spark, "templates")
    (shared.join(hosts, "host").where(F.col("count") >= min_share * F.col("n_pages"))
     .groupBy("host").agg(F.collect_list("subtree").alias("template")).write.parquet(path))
    removed = F.array_intersect(F.flatten("blocks.inside"), "template")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["inside"], F.col("removed")), F.lit(False)))
    return (parsed.join(spark.read.parquet(path), "host", "left").withColumn("removed", removed)
            .select("id", "url", kept.alias("blocks"))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col),
                    F.array_join(F.transform("blocks", lambda b: b["text"]), " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
