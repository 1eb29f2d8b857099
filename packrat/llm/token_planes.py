"""Token-id stores: byte or bit planes of fixed-size id blocks, with a chunk index.

``write_token_store`` encodes texts with a byte-level tokenizer and writes their
ids in document order; ``read_token_store`` returns them. One row of the store
(Parquet, so that Spark commits and finds the files on any filesystem) is a
segment of whole documents:

* ``shard``, ``shard_start``: the output part and the ids before this segment in it;
* ``doc_ids``, ``doc_tokens``: the segment's documents and their id counts;
* ``blocks``: the chunk index, one entry per block of up to ``BLOCK_IDS`` ids
  with its first id's position, its id count and its planes.

A block's ids, as unsigned 32-bit integers, are transposed: plane 0 holds every
id's lowest byte (or bit), plane 1 the next, and so on. Each plane is one
zstandard frame; planes of zeros shrink to a few bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packrat.llm.piece_memo import PieceMemo, once_per_worker

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20

_STORE = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("plane_bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("first", pa.int64()), ("n_ids", pa.int32()),
                                   ("planes", pa.list_(pa.binary()))])))])
_STORE_DDL = ("shard int, shard_start bigint, n_tokens bigint, plane_bits int, doc_ids array<bigint>, "
              "doc_tokens array<bigint>, blocks array<struct<first: bigint, n_ids: int, planes: array<binary>>>")


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids, lowest first."""
    octets = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if plane_bits == 8:
        return [plane.tobytes() for plane in octets]
    bits = np.unpackbits(octets.reshape(4, -1, 1), axis=2, bitorder="little")
    return [np.packbits(bits[b // 8, :, b % 8]).tobytes() for b in range(32)]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """Reverse ``to_planes``."""
    if plane_bits == 8:
        octets = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=n_ids) for p in planes], axis=1)
        octets = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


def _segment(shard: int, start: int, docs: list[tuple[int | None, bytes]], plane_bits: int) -> dict:
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    ids = np.frombuffer(b"".join(one for _, one in docs), "<u4")
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at:at + BLOCK_IDS]
        blocks.append({"first": at, "n_ids": len(part), "planes": [pack(p) for p in to_planes(part, plane_bits)]})
    return {"shard": shard, "shard_start": start, "n_tokens": len(ids), "plane_bits": plane_bits,
            "doc_ids": [i for i, _ in docs], "doc_tokens": [len(one) // 4 for _, one in docs], "blocks": blocks}


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", plane_bits: int = 8) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending ``id_col`` order.

    Documents are dealt to output parts by ranges of ``id_col``, so parts follow
    each other in document order and no part needs to know the others. A null
    text counts as an empty one; rows without an id come first; rows that share
    an id are all written, ordered by text. Other columns are not read.
    """
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits is 1 (bit planes) or 8 (byte planes)")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        memo = once_per_worker(("tokenizers", tokenizer_file),
                               lambda: PieceMemo(Tokenizer.from_file(tokenizer_file)))
        end = np.array([end_id], "<u4").tobytes()
        shard, start, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = memo.encode(text.as_py() or "") + end
                held.append((doc_id.as_py(), ids))
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([_segment(shard, start, held, plane_bits)], _STORE)
                    start, held, size = start + size, [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_segment(shard, start, held, plane_bits)], _STORE)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, F.col("id").asc_nulls_first())
         .sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
         .mapInArrow(encode, _STORE_DDL)
         .write.option("compression", "none").parquet(path))


def read_token_store(spark: SparkSession, path: str, id_name: str = "doc_id") -> DataFrame:
    """The documents of a store: their id, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. An empty store gives no rows.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([from_planes([unpack(p) for p in b["planes"]], b["n_ids"], row["plane_bits"])
                                      for b in row["blocks"]]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["shard_start"]), pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["shard", "id", "start", "n_tokens", "ids"])

    store = spark.read.schema(_STORE_DDL).parquet(path)
    # One row per output part: what the parts before it hold.
    before = (store.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before")))
    docs = store.mapInArrow(decode, "shard int, id bigint, start bigint, n_tokens bigint, ids binary")
    return (docs.join(F.broadcast(before), "shard")
            .select(F.col("id").alias(id_name), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def default_tokenizer(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
