"""Exact repeated byte strings in a corpus, by a depth-limited radix sort of its suffixes.

A byte is repeated when a string of ``threshold`` bytes that covers it also
starts elsewhere, in the same text or another. Ordering all suffixes through
``threshold`` bytes would put equal strings side by side; only the groups
matter, not their order, so each pass deals suffixes out by a hash of their next
digit, and a group of one is dropped at once.

Suffixes are dealt in bundles. Of all the strings of ``gram`` bytes in a window
of ``threshold`` bytes, the one with the smallest hash is the window's anchor:
equal windows have equal anchors at equal places. The windows around an anchor
form the first bundle. All windows of a bundle share its core, and its hull
holds them all. Where cores differ, no window is repeated; where hulls agree,
every window is. Only bundles with equal cores and different hulls are split,
and their parts are dealt again, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packrat.fs import SessionFs
from packrat.llm.piece_memo import once_per_worker
from packrat.session import scratch_dir

# Bytes hashed at a time: each takes 8 bytes in every array of hashes. UTF-8 texts never hold the byte between them.
_PIECE = 1 << 18
_GAP = 0xFF


class SubstringHashes:
    """Hashes of any substrings of ``data``: equal strings have equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        values, powers, inverse = once_per_worker(("substring hashes",), _tables)
        if len(data) >= len(powers):
            powers, inverse = _powers(len(data) + 1)
        self.inverse = inverse
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def __call__(self, first: np.ndarray, past: np.ndarray) -> np.ndarray:
        return (self.sums[past] - self.sums[first]) * self.inverse[first]

    def all_of(self, size: int) -> np.ndarray:
        """Of every substring of ``size`` bytes."""
        found = self.sums[size:] - self.sums[:-size]
        found *= self.inverse[:len(found)]
        return found


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    return values, *_powers(_PIECE + (1 << 13))


def _least_places(grams: np.ndarray, reach: int) -> np.ndarray:
    """For each run of ``reach + 1`` grams (last axis), the place of the leftmost with the least hash."""
    size = grams.shape[-1]
    keys = (grams >> np.uint64(22) << np.uint64(22)) | np.arange(size, dtype=np.uint64)
    # A run spans the end of one block of its own length and the start of the next.
    span = reach + 1
    blocks = -(-size // span)
    padded = np.full((*grams.shape[:-1], blocks * span), np.iinfo(np.uint64).max)
    padded[..., :size] = keys
    padded = padded.reshape(*grams.shape[:-1], blocks, span)
    ahead = np.minimum.accumulate(padded, axis=-1).reshape(*grams.shape[:-1], -1)
    behind = np.minimum.accumulate(padded[..., ::-1], axis=-1)[..., ::-1].reshape(*grams.shape[:-1], -1)
    runs = size - reach
    return (np.minimum(behind[..., :runs], ahead[..., reach:reach + runs]) & np.uint64((1 << 22) - 1)).astype(np.int64)


def _whole(data: np.ndarray, threshold: int) -> np.ndarray:
    """Whether each window of ``threshold`` bytes lies within one text."""
    gaps = np.concatenate(([0], np.cumsum(data == _GAP, dtype=np.int64)))
    return gaps[threshold:] == gaps[:-threshold]


def anchors(data: np.ndarray, threshold: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of texts parted by gap bytes: place, offsets of the last and first window, core and hull hash.

    An offset is the anchor's distance from a window's start. The anchor's windows
    are those between the two.
    """
    reach = threshold - gram
    for start in range(0, len(data), _PIECE):
        low = max(0, start - reach)
        part = data[low:start + _PIECE + threshold]
        if len(part) < threshold:
            continue
        hashes = SubstringHashes(part)
        grams = hashes.all_of(gram)
        windows = np.nonzero(_whole(part, threshold))[0]
        place = _least_places(grams, reach)[windows]
        mine = (place + low >= start) & (place + low < start + _PIECE)
        windows, place = windows[mine], place[mine]
        if not len(place):
            continue
        first = np.nonzero(np.concatenate(([True], place[1:] != place[:-1])))[0]
        last = np.append(first[1:], len(place)) - 1
        place, far, near = place[first], place[first] - windows[first], place[first] - windows[last]
        yield place + low, near, far, grams[place], hashes(place - far, place - near + threshold)


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [value or b"" for value in batch.column(column).to_pylist()]


def _gapped(texts: list[bytes], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts after one another with gaps around each, and where each begins."""
    gap = bytes([_GAP]) * threshold
    starts = np.cumsum([threshold, *(len(t) + threshold for t in texts[:-1])]) if texts else np.zeros(0, np.int64)
    return np.frombuffer(gap + gap.join(texts) + gap, np.uint8), starts


_BUNDLES = "row bigint, place bigint, near int, far int, core bigint, hull bigint"
# A bundle that is split gives this many.
_PARTS = 7


def _bundle_batch(row, place, near, far, number, core, hull) -> pa.RecordBatch:
    # Equal strings at other distances from their anchors are not equal bundles.
    core = core + number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    hull = hull + far.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return pa.RecordBatch.from_arrays(
        [pa.array(row, pa.int64()), pa.array(place, pa.int64()), pa.array(near, pa.int32()), pa.array(far, pa.int32()),
         pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
        names=["row", "place", "near", "far", "core", "hull"])


def _first_bundles(texts: DataFrame, threshold: int, gram: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = batch.column("row").to_numpy(), pc.binary_length(batch.column("data")).to_pylist()
            at = 0
            while at < len(sizes):
                end, size = at + 1, sizes[at]
                while end < len(sizes) and size + sizes[end] <= _PIECE // 2:
                    size += sizes[end]
                    end += 1
                data, starts = _gapped(_texts(batch.slice(at, end - at), "data"), threshold)
                for place, near, far, core, hull in anchors(data, threshold, gram):
                    text = np.searchsorted(starts, place, "right") - 1
                    yield _bundle_batch(rows[at:end][text], place - starts[text], near, far, near * 0, core, hull)
                at = end

    return texts.where(F.octet_length("data") >= threshold).mapInArrow(find, _BUNDLES)


def _split_bundles(contexts: DataFrame, threshold: int, reach: int, width: int) -> DataFrame:
    """Bundles of up to ``width`` windows out of larger ones of ``width * _PARTS``.

    ``context`` holds the bytes from ``reach`` before the anchor to ``threshold``
    after it. Windows in it that have another anchor are left to that one.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = reach + threshold
        step = max(1, _PIECE // size)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                data = np.frombuffer(b"".join(_texts(batch, "context")), np.uint8)
                hashes = SubstringHashes(data)
                starts = np.arange(batch.num_rows)[:, None] * size
                every = starts + np.arange(2 * reach + 1)
                own = _least_places(hashes(every, every + threshold - reach), reach) == reach
                own &= _whole(np.append(data, np.full(threshold, _GAP, np.uint8)), threshold)[starts + np.arange(reach + 1)]
                # Windows by their distance from the anchor: the first and last of a run of own ones.
                own = own[:, ::-1]
                own_near, own_far = own.argmax(axis=1)[:, None], reach - own[:, ::-1].argmax(axis=1)[:, None]
                parent = batch.column("near").to_numpy().astype(np.int64) // (width * _PARTS)
                number = parent[:, None] * _PARTS + np.arange(_PARTS)
                low, high = number * width, np.minimum(number * width + width - 1, reach)
                near, far = np.maximum(low, own_near), np.minimum(high, own_far)
                there = (near <= far) & own.any(axis=1)[:, None]
                spread = lambda values: np.broadcast_to(values, number.shape)[there]
                anchor = spread(starts + reach)
                row, place = (spread(batch.column(c).to_numpy()[:, None]) for c in ("row", "place"))
                near, far, low, high = near[there], far[there], low[there], high[there]
                yield _bundle_batch(row, place, near, far, number[there], hashes(anchor - low, anchor - high + threshold),
                                    hashes(anchor - far, anchor - near + threshold))

    return contexts.mapInArrow(split, _BUNDLES)


def repeated_spans(docs: DataFrame, threshold: int, text_col: str = "text") -> DataFrame:
    """The spans of repeated bytes of each text, as ``row, spans`` (arrays of ``first`` and ``past``, unmerged).

    ``row`` is the ``row_key`` of the text's row in ``docs``. Rows that are equal in
    all columns share one, and their texts repeat each other.
    """
    spark = docs.sparkSession

    fs, folders = SessionFs(spark), {}

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = scratch_dir(spark, label)
        rows.write.parquet(path)
        # Each pass needs only the newest rows of a kind, but the spans of all.
        if label in folders:
            fs.delete_own(folders.pop(label))
        if label != "spans":
            folders[label] = path
        return spark.read.schema(rows.schema).parquet(path)

    gram = threshold // 4
    reach = threshold - gram
    width = 1
    while width < reach + 1:
        width *= _PARTS
    texts = numbered(docs, text_col)
    bundles, spans, contexts = _first_bundles(texts, threshold, gram), None, None
    while True:
        bundles = stored(bundles, "bundles")
        classes = bundles.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min(F.struct("row", "place", "near")).alias("one"))
        if width > 1:
            classes = stored(classes, "classes")
        found = (bundles.join(classes.where("n > 1").select("hull").distinct(), "hull", "left_semi")
                 .select("row", (F.col("place") - F.col("far")).cast("int").alias("first"),
                         (F.col("place") - F.col("near") + threshold).cast("int").alias("past")))
        spans = stored(found, "spans") if spans is None else spans.unionByName(stored(found, "spans"))
        if width == 1:
            for path in folders.values():
                fs.delete_own(path)
            return spans.groupBy("row").agg(F.collect_set(F.struct("first", "past")).alias("spans"))
        # One bundle of each hull, where a core has several hulls.
        several = classes.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1").select("core")
        mixed = classes.join(several, "core", "left_semi").select("one.*")
        contexts = stored(_contexts(texts, mixed, threshold, reach) if contexts is None
                          else mixed.join(contexts.drop("near").distinct(), ["row", "place"]), "contexts")
        width //= _PARTS
        bundles = _split_bundles(contexts, threshold, reach, width)


def row_key(docs: DataFrame) -> Column:
    """A hash of a row's values, which stays the same however the rows are split when they are read again.

    Columns with maps, which Spark does not hash, are left out.
    """
    return F.xxhash64(*(F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind))


def numbered(docs: DataFrame, text_col: str = "text", *columns: str) -> DataFrame:
    """The texts' bytes as ``data`` (null: none) with their ``row``, and further columns."""
    return docs.select(row_key(docs).alias("row"),
                       F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("data"), *columns)


def _contexts(texts: DataFrame, mixed: DataFrame, threshold: int, reach: int) -> DataFrame:
    """The bytes around each anchor of ``mixed``, with gap bytes beyond the ends of its text."""
    wanted = mixed.groupBy("row").agg(F.collect_set("place").alias("places"))
    gap = F.lit(bytes([_GAP]) * threshold)
    padded = F.concat(gap, F.col("data"), gap)
    around = lambda place: F.struct(
        place.alias("place"), F.lit(0).alias("near"),
        F.substring(F.col("padded"), (place + (threshold - reach + 1)).cast("int"), F.lit(reach + threshold)).alias("context"))
    return (texts.join(wanted, "row").select("row", "places", padded.alias("padded"))
            .select("row", F.explode(F.transform("places", around)).alias("found")).select("row", "found.*"))


def merge_spans(spans: list[dict] | None, size: int, threshold: int) -> list[tuple[int, int]]:
    """Sorted maximal runs of overlapping or touching spans, cut to a text of ``size`` bytes.

    Spans of which less than ``threshold`` bytes lie in the text hold no repeated string.
    """
    runs: list[list[int]] = []
    for first, past in sorted((max(0, s["first"]), min(size, s["past"])) for s in spans or []):
        if past - first < threshold:
            continue
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], past)
        else:
            runs.append([first, past])
    return [(a, b) for a, b in runs]


def remove_repeats(docs: DataFrame, threshold: int = 400, text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with a struct ``repeats``: ``n_bytes``, ``n_removed``, ``runs`` and ``kept``, the bytes left.

    Every byte covered by a string of ``threshold`` bytes that also starts
    elsewhere goes, at each place where it occurs. With ``whole_characters`` a
    character goes only if all its bytes do, so ``kept`` stays valid UTF-8. Null
    texts count as empty; shorter texts than ``threshold`` stay whole. A column
    named ``repeats`` is replaced.
    """
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                      ("runs", pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))), ("kept", pa.binary())])

    @F.arrow_udf("n_bytes bigint, n_removed bigint, runs array<struct<first: bigint, past: bigint>>, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data, runs, at, kept = text.as_py(), [], 0, []
            for first, past in merge_spans(found.as_py(), len(data), threshold):
                if whole_characters:
                    while first < past and data[first] & 0xC0 == 0x80:
                        first += 1
                    while past > first and past < len(data) and data[past] & 0xC0 == 0x80:
                        past -= 1
                if first < past:
                    runs.append({"first": first, "past": past})
                    kept.append(data[at:first])
                    at = past
            kept.append(data[at:])
            out.append({"n_bytes": len(data), "n_removed": sum(r["past"] - r["first"] for r in runs), "runs": runs,
                        "kept": b"".join(kept)})
        return pa.array(out, kind)

    docs = docs.drop("repeats")
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("others")
    rows = docs.select(row_key(docs).alias("row"), F.col(text_col).alias("text"), others)
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    return (rows.join(repeated_spans(docs, threshold, text_col), "row", "left")
            .withColumn("repeats", cut.asNondeterministic()(data, "spans"))
            .select(*(F.col("text").alias(c) if c == text_col else F.col(f"others.`{c}`") for c in docs.columns), "repeats"))
