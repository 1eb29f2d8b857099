"""Body digests: byte length and SHA-256, computed on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_bytes(content) -> Column:
    """Byte length of a binary column, as bigint."""
    c = F.col(content) if isinstance(content, str) else content
    return F.length(c).cast("bigint")


def sha256_hex(content) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    c = F.col(content) if isinstance(content, str) else content
    return F.sha2(c, 256)
