"""Near-duplicate documents by SimHash fingerprints, with a generalised pigeonhole search.

Fingerprints within a maximum bit distance are linked. The 64 bits are divided
into partitions of correlated bits, and each partition gets a threshold of its
own. If the thresholds add up to the maximum distance less the number of
partitions plus one, two linked fingerprints agree within the threshold in at
least one partition; so looking up each partition's nearby values finds every
link, and comparing the whole fingerprints leaves no false one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packrat.llm.components import connected_components
from packrat.session import checkpoint_root

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Candidate pairs cost less than the rows that look them up, which are shuffled.
_PAIR_COST = 0.2


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles (XXH64 of their UTF-8 bytes), 0 without words.

    A-Z count as lower case; words are runs of characters other than the space
    and U+0009 to U+000D. A text with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), seed)
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = [xxh64_intdigest(data[a:b], seed) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of up to 255 bits fit into one byte, which adds fastest.
    whole = len(bits) // 255 * 255
    ones = (bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
            + bits[whole:].sum(axis=0, dtype=np.int64))
    return int(np.packbits(2 * ones > len(bits), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as the bigint with the same 64 bits."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return hashed.asNondeterministic()(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set, over all rows of ``fp``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((64, 64))
        for batch in batches:
            octets = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            rows, both = rows + len(bits), both + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(4097)), pa.array(np.append(both.ravel(), rows))],
                                         names=["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros(4097)
    for row in cells.collect():
        total[row["cell"]] = row["n"]
    return int(total[-1]), total[:-1].reshape(64, 64)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of like size, correlated bits together."""
    share = both / max(1, rows)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    free, groups = set(range(64)), []
    for left in range(parts, 0, -1):
        size, group = -(-len(free) // left), []
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: related[b, group or sorted(free)].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(rows: int, both: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """Thresholds of least estimated cost for the groups, by dynamic programming; -1 skips a group.

    A group's cost is the values looked up for each fingerprint and the
    candidates expected among them, from how often each bit differs.
    """
    ones = np.diag(both) / max(1, rows)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        at_distance = np.array([1.0])
        for bit in group:
            differs = 2 * ones[bit] * (1 - ones[bit])
            at_distance = np.convolve(at_distance, [1 - differs, differs])
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, thresholds) in best.items():
            for t in range(-1, max_bits + 1):
                values = sum(comb(len(group), d) for d in range(t + 1))
                more = cost + values + _PAIR_COST * rows / 2 * at_distance[:t + 1].sum()
                if used + t not in after or more < after[used + t][0]:
                    after[used + t] = (more, [*thresholds, t])
        best = after
    return best[max_bits - len(groups) + 1]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a < b`` of different fingerprints (distinct rows of ``fp``) within ``max_bits`` bits."""
    rows, both = bit_statistics(prints)
    plans = []
    for parts in range(1, max_bits + 2):
        groups = group_bits(rows, both, parts)
        plans.append((*allocate(rows, both, groups, max_bits), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    signed = lambda value: value - (1 << 64) if value >= 1 << 63 else value
    own, near = [], []
    for part, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        value = F.col("fp").bitwiseAND(F.lit(signed(sum(1 << b for b in group))))
        flips = [signed(sum(1 << b for b in some)) for d in range(threshold + 1) for some in combinations(group, d)]
        own.append(F.struct(F.lit(part).alias("part"), value.alias("value")))
        near.append(F.transform(F.array(*map(F.lit, flips)),
                                lambda flip: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(flip).alias("value"))))
    index = prints.select(F.col("fp").alias("b"), F.explode(F.array(*own)).alias("key")).select("b", "key.*")
    probes = prints.select(F.col("fp").alias("a"), F.explode(F.flatten(F.array(*near))).alias("key")).select("a", "key.*")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (probes.join(index, (probes["part"] == index["part"]) & (probes["value"] == index["value"])
                        & (F.col("a") < F.col("b")) & close).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Links may lead over other documents. Equal fingerprints count once in the
    search, so exact copies cost nothing there. Texts without words share the
    fingerprint 0. Every input row gives a row, repeated ids included; a null id
    is never the smallest unless a group has no other.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).cast("bigint").alias("id"), simhash(text_col, shingle_words).alias("fp")).checkpoint()
    least = prints.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(linked_fingerprints(least.select("fp"), max_bits))
    least = least.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(smallest, "component").select("fp", "component_id")
    return (prints.join(named, "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
