"""An index from words to the archived text files that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.operators.archives import latest_records

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII letters and digits and all characters beyond ASCII form words.
_WORD = r"([a-z0-9[^\x00-\x7F]]+)"
# Rows in a Parquet row group's page statistics are sorted, so a lookup skips all groups without its word.
_GROUP_BYTES = 8 * 1024 * 1024


def word_counts(files: DataFrame) -> DataFrame:
    """``word, path, n_occurrences`` of all text files among ``path, content`` rows with different paths.

    Bodies that are not valid UTF-8 or hold a zero byte are no text. Only ASCII letters are lower-cased.
    """
    text = F.col("content").cast("string")
    is_text = F.is_valid_utf8(text) & ~F.contains(F.col("content"), F.lit(b"\x00"))
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD))
    return (files.where(is_text).select("path", F.explode(words).alias("word"))
            .groupBy("word", "path").agg(F.count(F.lit(1)).alias("n_occurrences")))


def write_text_index(records: DataFrame, out: str) -> None:
    """Index the newest version of every archived path in the new folder ``out``, sorted by word.

    Files hold ranges of words and paths, so a word that most files hold is spread over several of them.
    """
    (word_counts(latest_records(records).select("path", "content"))
     .repartitionByRange("word", "path").sortWithinPartitions("word", "path")
     .write.option("parquet.block.size", _GROUP_BYTES).parquet(out))


def files_with_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """``path, n_occurrences`` of the files that hold ``word``; reads only the row groups that can hold it."""
    wanted = "".join(c.lower() if c in _UPPER else c for c in word)
    return spark.read.parquet(index).where(F.col("word") == wanted).select("path", "n_occurrences")
