"""Byte-level BPE over columns: texts to token ids with offsets, and ids back to bytes and text.

The vocabulary is a rank file: a base64 token and its rank on each line. It is
turned into a tokenizer of the tokenizers library, which works on printable
characters that stand for bytes (``piece_memo.byte_characters``).
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from packrat.llm.piece_memo import PieceMemo, byte_characters, once_per_worker


# Memory for known words and number of ids decoded at once, in each Python worker.
_MEMO_BYTES, _DECODED_IDS = 64 << 20, 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that join last when ``token`` is built from bytes by ascending rank."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(pairs)
        if best >= ranks[token]:
            return None
        at = pairs.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def build_tokenizer(ranks: dict[bytes, int], pattern: str):
    """A tokenizer that encodes each match of ``pattern`` by itself and has no special tokens."""
    from tokenizers import Regex, Tokenizer
    from tokenizers.models import BPE
    from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

    characters = byte_characters()
    shown = lambda token: "".join(characters[b] for b in token)
    merges = [m for token in sorted(ranks, key=ranks.get) if (m := merge_of(token, ranks))]
    model = BPE(vocab={shown(t): r for t, r in ranks.items()},
                merges=[(shown(a), shown(b)) for a, b in merges], ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = Sequence([Split(Regex(pattern), "isolated"),
                                        ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def _int_lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(one) // 4 for one in ids])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_ids(text: Column | str, rank_file: str, pattern: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text counts as empty and has none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        memo = once_per_worker((rank_file, pattern),
                               lambda: PieceMemo(build_tokenizer(read_ranks(rank_file), pattern), _MEMO_BYTES))
        return _int_lists([memo.encode(t.as_py() or "") for t in texts])

    return encode.asNondeterministic()(text)


def _token_lengths(rank_file: str) -> tuple[list[bytes], np.ndarray]:
    ranks = read_ranks(rank_file)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table, np.array([len(t) for t in table], np.int64)


def decode_bytes(ids: Column | str, rank_file: str) -> Column:
    """The bytes that an ``array<int>`` of token ids stands for; null ids count as none."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        table, _ = once_per_worker(("tokens", rank_file), lambda: _token_lengths(rank_file))
        token = table.__getitem__
        flat, at, out = lists.flatten().to_numpy(zero_copy_only=False), 0, []
        for n in lists.value_lengths().fill_null(0).to_pylist():
            # Only so many ids at once become Python integers, each several times as large as in the array.
            parts = (flat[part:min(part + _DECODED_IDS, at + n)].tolist() for part in range(at, at + n, _DECODED_IDS))
            out.append(b"".join(b"".join(map(token, part)) for part in parts))
            at += n
        return pa.array(out, pa.binary())

    return decode.asNondeterministic()(ids)


def decode_text(ids: Column | str, rank_file: str) -> Column:
    """The text of an ``array<int>`` of token ids.

    Tokens may hold a part of a character. Where ids are cut out of a longer
    list, characters whose other bytes are missing at either end are left out;
    other bytes that form no character become U+FFFD.
    """
    @F.arrow_udf("string")
    def trim(values: pa.Array) -> pa.Array:
        return pa.array([None if v.as_py() is None else whole_characters(v.as_py()) for v in values], pa.string())

    return trim(decode_bytes(ids, rank_file))


def whole_characters(data: bytes) -> str:
    """Decode UTF-8, without the parts of characters at the two ends."""
    start = 0
    while start < min(3, len(data)) and data[start] & 0xC0 == 0x80:
        start += 1
    end = len(data)
    for back in range(1, min(3, end - start) + 1):
        lead = data[end - back]
        if lead & 0xC0 != 0x80:
            if lead >= 0xC0 and back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                end -= back
            break
    return data[start:end].decode("utf-8", "replace")


def token_offsets(ids: Column | str, rank_file: str) -> Column:
    """For each token of an ``array<int>``, its first byte and the byte after its last in the text."""
    @F.arrow_udf("array<struct<first: bigint, past: bigint>>")
    def offsets(lists: pa.Array) -> pa.Array:
        _, sizes = once_per_worker(("tokens", rank_file), lambda: _token_lengths(rank_file))
        out = []
        for one in lists:
            past = np.cumsum(sizes[np.array(one.as_py() or [], np.int64)])
            first = np.concatenate(([0], past[:-1])) if len(past) else past
            out.append([{"first": a, "past": b} for a, b in zip(first.tolist(), past.tolist())])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())])))

    return offsets(ids)


def ids_sha256(ids: Column | str) -> Column:
    """SHA-256 (lowercase hex) of token ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        import hashlib

        flat, at, out = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), 0, []
        for n in lists.value_lengths().fill_null(0).to_pylist():
            out.append(hashlib.sha256(flat[at:at + n].tobytes()).hexdigest())
            at += n
        return pa.array(out, pa.string())

    return digest(ids)
