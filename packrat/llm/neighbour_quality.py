"""Quality scores by nearest-neighbour voting among labelled latent-semantic vectors.

Terms are pairs of neighbouring character classes and repeated words. A
truncated singular value decomposition of the labelled documents' weighted
terms gives the latent space; every document is compared with every labelled
vector, and its nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _character_classes() -> np.ndarray:
    """32 classes of UTF-8 bytes: white space, digits, capitals, single marks, letters in groups."""
    table = np.full(256, 15, np.int64)
    table[32], table[10], table[[9, 11, 12, 13]] = 0, 1, 2
    table[48:58], table[65:91] = 3, 4
    for i, mark in enumerate(b"#*$%&|!.,"):
        table[mark] = 5 + i
    table[list(b"<>")] = 14
    table[97:123] = 16 + np.arange(26) % 12
    table[128:160], table[160:192], table[192:224], table[224:] = 28, 29, 30, 31
    return table


_CLASS = _character_classes()
N_TERMS = 32 * 32 + 2


def term_counts(text: str | None) -> np.ndarray:
    """Counts of class pairs, of words equal to the word before, and of lines seen before."""
    data = (text or "").encode()
    classes = _CLASS[np.frombuffer(data, np.uint8)]
    counts = np.bincount(classes[:-1] * 32 + classes[1:], minlength=N_TERMS) if len(data) > 1 else np.zeros(N_TERMS)
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    counts[-2] = 4 * sum(a == b for a, b in zip(words, words[1:]))
    counts[-1] = 40 * (len(lines) - len(set(lines)))
    return counts


def term_shares(text: str | None) -> np.ndarray:
    counts = term_counts(text)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class NeighbourModel:
    """``project`` maps term shares to the latent space, where ``vectors`` are the labelled documents."""
    mean: np.ndarray
    project: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, shares: np.ndarray) -> np.ndarray:
        found = (shares - self.mean) @ self.project
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, shares: np.ndarray, neighbours: int = 15) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        near = self.latent(shares) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** 2 + 1e-6
        return (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, dimensions: int = 32) -> NeighbourModel:
    """Learn from at most ``max_rows`` labelled documents (``doc_id``, ``quality`` of 0 or 1).

    The rows with the smallest hashed ids are taken. The bound keeps the model,
    which every executor gets, near ``max_rows * dimensions * 4`` bytes. Without
    labelled rows every score is 0.5.
    """
    @F.arrow_udf("array<float>")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([term_shares(t.as_py()) for t in texts], pa.list_(pa.float32()))

    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", shares("text").alias("terms")).toArrow())
    if not len(rows):
        empty = np.zeros((0, dimensions), np.float32)
        return NeighbourModel(np.zeros(N_TERMS, np.float32), np.zeros((N_TERMS, dimensions), np.float32), empty,
                              np.zeros(0))
    terms = rows.column("terms").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), N_TERMS)
    mean = terms.mean(axis=0)
    _, vectors = np.linalg.eigh(((terms - mean).T @ (terms - mean)).astype(np.float64))
    model = NeighbourModel(mean, vectors[:, ::-1][:, :dimensions].astype(np.float32), np.zeros(0), np.zeros(0))
    return NeighbourModel(mean, model.project, model.latent(terms), rows.column("quality").to_numpy().astype(float))


def quality_score(text: Column | str, model: NeighbourModel, block: int = 256) -> Column:
    """A score from 0 to 1 for each text, higher for likelier quality; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for at in range(0, len(texts), block):
            out.append(model.score(np.stack([term_shares(t.as_py()) for t in texts[at:at + block]])))
        return pa.array(np.clip(np.concatenate(out), 0, 1))

    return score.asNondeterministic()(text)
