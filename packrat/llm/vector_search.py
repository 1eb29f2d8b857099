"""Exact top-k search by inner product, pruned by multi-resolution segment statistics.

A vector is divided into segments; of each, the mean and the deviation are kept.
They bound how near a pair of vectors can be: by Cauchy-Schwarz, a segment adds
at most ``n * (mean * mean + deviation * deviation)`` to the inner product. Few
long segments give a coarse bound, more short ones a finer one. Pairs whose
bound falls below a query's k-th best score are dropped, from coarse to fine;
only survivors are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESOLUTIONS = (1, 4, 16)
CANDIDATE_BLOCK = 2_048
QUERY_BLOCK = 8_192


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that a dot product of two rows is the bound."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = np.sqrt([part.shape[1] for part in parts])
    return np.concatenate([np.stack([p.mean(axis=1) for p in parts], axis=1) * scale,
                           np.stack([p.std(axis=1) for p in parts], axis=1) * scale], axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


class BlockSearch:
    """Keeps the k best candidates of each query while blocks of candidates pass by.

    Components are whole numbers; scores are exact as long as they fit into 53 bits.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [_statistics(vectors, n) for n in RESOLUTIONS]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        needed = self.scores[:, -1]
        slack = 1e-9 * (1 + np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
        rows, columns = np.arange(len(self.ids)), np.arange(len(ids))
        for own, segments in zip(self.levels, RESOLUTIONS):
            # Whole queries and candidates without a surviving pair leave the block.
            alive = own[rows] @ _statistics(vectors[columns], segments).T >= (needed - slack)[rows, None]
            rows, columns = rows[alive.any(axis=1)], columns[alive.any(axis=0)]
            if not len(rows):
                return
        scores = self.vectors[rows] @ vectors[columns].T
        scores[self.ids[rows, None] == ids[None, columns]] = -np.inf
        better = scores >= needed[rows, None]
        for at in np.nonzero(better.any(axis=1))[0]:
            row, new = rows[at], np.nonzero(better[at])[0]
            if len(new) > 4 * self.k:
                floor = -np.partition(-scores[at, new], self.k - 1)[self.k - 1]
                new = new[scores[at, new] >= floor]
            both = _best(np.append(self.scores[row], scores[at, new])[None],
                         np.append(self.found[row], ids[columns[new]])[None], self.k)
            self.scores[row], self.found[row] = both[0][0], both[1][0]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner product, itself left out.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id. Both
    tables hold an id and an array of whole numbers of one common length. Queries
    are sent to all tasks in blocks of ``QUERY_BLOCK``, so memory does not grow
    with their number; each block reads the vectors once. Rows with a null id,
    or a vector that is null or holds a null, take no part. A repeated id is a
    candidate as often as it occurs, but never for its own id; as a query it has its smallest vector.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where("id is not null and vector is not null and size(vector) > 0 "
                       "and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"))

    def arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = batch.column(0).to_numpy()
        flat = pa.concat_arrays(batch.column(1).chunks) if isinstance(batch, pa.Table) else batch.column(1)
        return ids, flat.flatten().to_numpy().reshape(len(ids), -1)

    def search(block: tuple[np.ndarray, np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = BlockSearch(*block, k)
            for batch in batches:
                for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                    state.add(*arrays(batch.slice(at, CANDIDATE_BLOCK)))
            there = np.isfinite(state.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(state.ids, k).reshape(-1, k)[there]), pa.array(state.found[there]),
                 pa.array(state.scores[there].astype(np.int64))], names=["query_id", "vec_id", "score"])
        return run

    candidates, found = usable(vectors), None
    # Blocks of queries by ranges of a hash, as many as their count asks for.
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = asked.count() // QUERY_BLOCK + 1
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        if len(block):
            part = candidates.mapInArrow(search(arrays(block)), "query_id bigint, vec_id bigint, score bigint")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
