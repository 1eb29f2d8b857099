"""Group the spellings of words: each word leads to a far more frequent word one letter away.

Words are near if one inserted, deleted or replaced letter turns one into the other.
Instead of comparing words, each task generates the edits of its words and probes
them against Bloom filters of the vocabulary, one filter per word length. Only
edits that pass are shuffled to the vocabulary, whose exact join removes those
that passed by chance. Near words are found from one of their two sides (the longer
word, or the one with the smaller letter), and each pair then counts for both.

The filters are broadcast in parts of at most ``part_cells`` 64-bit cells. A larger
vocabulary is probed part by part, so no broadcast grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packrat.session import stored

# Filter cells per word, bits set per word, and cells that one row of a filter holds.
_CELLS_PER_WORD, _BITS, _SLAB = 0.25, 5, 4_096
# Edits that a task holds at once.
_EDITS = 1 << 16
PART_CELLS = 1 << 24


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64 bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_hash(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A 64-bit number for a letter at a place; a word's hash is the exclusive or of its letters'."""
    return _mix((place.astype(np.uint64) << np.uint64(21)) + letter.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _cell(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """The filter cell of each hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(n_cells)) >> np.uint64(32)).view(np.int64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that each hash sets in its cell."""
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the numbers of its words and their letters as a matrix."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        if length:
            at = np.flatnonzero(lengths == length)
            rows = max(1, _EDITS // length)
            for some in np.split(at, range(rows, len(at), rows)):
                letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), "<u4")
                yield some, letters.reshape(len(some), length)


def _filter_part(words: DataFrame, shards: dict[int, tuple[int, int]], first: int, size: int) -> np.ndarray:
    """Cells ``first`` to ``first + size`` of the filters, which lie one after another by word length."""
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = [], []
            for _, letters in _by_length(batch["word"].to_pylist()):
                start, count = shards[letters.shape[1]]
                hashes = np.bitwise_xor.reduce(letter_hash(np.arange(letters.shape[1]), letters), axis=1)
                cells.append(_cell(hashes, count) + (start - first))
                bits.append(_bits(hashes))
            cell, mask = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (cells, bits))
            inside = (cell >= 0) & (cell < size)
            yield pa.RecordBatch.from_arrays([pa.array(cell[inside].astype(np.int64)), pa.array(mask[inside].view(np.int64))],
                                             ["cell", "bits"])

    def gather(slab: pa.Table) -> pa.Table:
        cells = np.zeros(_SLAB, np.uint64)
        np.bitwise_or.at(cells, slab["cell"].to_numpy() % _SLAB, slab["bits"].to_numpy().view(np.uint64))
        return pa.table({"slab": slab["slab"][:1], "cells": pa.array([cells.tobytes()], pa.binary())})

    low, high = (min(n for n, (start, count) in shards.items() if start + count > first),
                 max(n for n, (start, _) in shards.items() if start < first + size))
    slabs = (words.where(F.length("word").between(low, high)).select("word")
             .mapInArrow(set_bits, "cell bigint, bits bigint")
             .withColumn("slab", F.floor(F.col("cell") / _SLAB)).groupBy("slab").applyInArrow(gather, "slab bigint, cells binary"))
    part = np.zeros(-(-size // _SLAB) * _SLAB, np.uint64)
    for row in slabs.toArrow().to_pylist():
        part[row["slab"] * _SLAB:(row["slab"] + 1) * _SLAB] = np.frombuffer(row["cells"], np.uint64)
    return part


def _shortened(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, place and hash for every letter that can be deleted from equally long words.

    Of equal letters in a row only the first is deleted, so no result comes twice.
    """
    places = np.arange(letters.shape[1])
    own = letter_hash(places, letters)
    before = np.bitwise_xor.accumulate(own, axis=1) ^ own
    moved = np.zeros_like(own)
    moved[:, 1:] = letter_hash(places[:-1], letters[:, 1:])
    after = np.bitwise_xor.reduce(moved, axis=1)[:, None] ^ np.bitwise_xor.accumulate(moved, axis=1)
    fresh = np.ones(letters.shape, bool)
    fresh[:, 1:] = letters[:, 1:] != letters[:, :-1]
    word, place = np.nonzero(fresh)
    return word, place, (before ^ after)[word, place]


class _FilterPart:
    """A range of the filters' cells, to look up hashes of words of one length."""

    def __init__(self, cells: np.ndarray, shards: dict[int, tuple[int, int]], first: int, size: int):
        self.cells, self.shards, self.first, self.size = cells, shards, first, size

    def holds(self, length: int) -> bool:
        start, count = self.shards.get(length, (0, 0))
        return count > 0 and start < self.first + self.size and start + count > self.first

    def hits(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` may belong to words of this length; most others fail on their first bit."""
        start, count = self.shards[length]
        cell = _cell(hashes, count)
        cell += start - self.first
        if start < self.first or start + count > self.first + self.size:
            outside = (cell < 0) | (cell >= self.size)
            cell[outside] = 0
            found = (self.cells[cell] >> (hashes & np.uint64(63))) & np.uint64(1) & ~outside
        else:
            found = (self.cells[cell] >> (hashes & np.uint64(63))) & np.uint64(1)
        some = np.flatnonzero(found)
        bits = _bits(hashes[some])
        return some[self.cells[cell[some]] & bits == bits]


def _edits(letters: np.ndarray, alphabet: np.ndarray, part: _FilterPart) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word, place and new letter (0: deleted) of the edits that the filters may hold.

    Words are shortened by a letter, or a letter gives way to a greater one.
    """
    length = letters.shape[1]
    if part.holds(length - 1):
        word, place, hashes = _shortened(letters)
        hit = part.hits(length - 1, hashes)
        yield word[hit], place[hit], np.zeros(len(hit), np.uint32)
    if part.holds(length) and len(alphabet):
        own = letter_hash(np.arange(length), letters)
        rest = np.bitwise_xor.reduce(own, axis=1)[:, None] ^ own
        step = max(1, _EDITS // (len(letters) * len(alphabet)))
        for start in range(0, length, step):
            some = np.arange(start, min(start + step, length))
            hashes = rest[:, some, None] ^ letter_hash(some[:, None], alphabet[None, :])[None]
            word, place, new = np.unravel_index(part.hits(length, hashes.ravel()), hashes.shape)
            greater = alphabet[new] > letters[word, some[place]]
            yield word[greater], some[place[greater]], alphabet[new[greater]]


def _probe(words: DataFrame, part, alphabet: np.ndarray) -> DataFrame:
    """``word, n, edit`` for all edits that the filter part holds, and some that it only seems to hold."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
            for at, letters in _by_length(words):
                rows = max(1, _EDITS // (letters.shape[1] * max(1, len(alphabet))))
                for begin in range(0, len(at), rows):
                    for word, place, new in _edits(letters[begin:begin + rows], alphabet, part.value):
                        source = at[begin + word].tolist()
                        edits = [words[w][:p] + (chr(c) if c else "") + words[w][p + 1:]
                                 for w, p, c in zip(source, place.tolist(), new.tolist())]
                        yield pa.RecordBatch.from_arrays([pa.array([words[w] for w in source], pa.string()), pa.array(counts[source]),
                                                          pa.array(edits, pa.string())], ["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(probe, "word string, n bigint, edit string")


def near_pairs(words: DataFrame, part_cells: int = PART_CELLS) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of words one letter apart, each from both sides.

    ``words`` has different words, none null, and their counts as ``word, n``.
    """
    spark = words.sparkSession
    sizes = sorted((r[0], r[1]) for r in words.where("word != ''").groupBy(F.length("word")).count().collect())
    shards, total = {}, 0
    for length, count in sizes:
        shards[length] = total, max(1, round(count * _CELLS_PER_WORD))
        total += shards[length][1]
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect()
                               if r[0]), np.uint32)
    found = words.select("word", "n", F.col("word").alias("edit")).where("false")
    for first in range(0, total, part_cells):
        size = min(part_cells, total - first)
        part = spark.sparkContext.broadcast(_FilterPart(_filter_part(words, shards, first, size), shards, first, size))
        found = found.unionByName(_probe(words, part, alphabet))
    exact = found.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    sides = F.array(F.struct("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
                    F.struct(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return exact.select(F.inline(sides))


def variant_forms(words: DataFrame, ratio: int = 5, part_cells: int = PART_CELLS) -> DataFrame:
    """For every word ``word, n, n_near, form, form_n, root``.

    ``words`` has words and their counts as ``word, n``; rows of one word add up,
    and null or empty words are left out. ``form`` is the near word with the largest
    count (the first of several in code-point order) if it occurs at least
    ``ratio`` (over 1) times as often, else null. ``root`` is where the forms lead
    from word to word: the word itself if it has none.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could lead in a circle")
    words = stored(words.where("word != ''").groupBy("word").agg(F.sum("n").cast("bigint").alias("n")), "words")
    best = near_pairs(words, part_cells).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    strong = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(strong, F.col("best.near")).alias("form"),
        F.when(strong, -F.col("best.less")).cast("bigint").alias("form_n")), "forms")
    # Each round doubles the steps taken; counts grow by the ratio at every step, so a few rounds reach all roots.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            break
    return (formed.join(links, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
