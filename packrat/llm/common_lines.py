"""Remove lines that many documents share, such as menus, notices and signatures.

Lines are compared by a key: without white space at both ends, in lower case
for A to Z. Each document's different keys are exploded and counted by their
hash; lines over the threshold are found again by position, and every text that
holds some is rebuilt from the positions that stay. Only hashes and positions are
shuffled for the lines, never their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines the same."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _hashes(name: str, *values: Column | str) -> list[Column]:
    """128 bits in two columns, so that different values meet in practice never."""
    return [F.xxhash64(*values).alias(f"{name}_a"), F.xxhash64(F.lit(name), *values).alias(f"{name}_b")]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    r"""All rows with ``lines``, a struct ``n_lines, n_dropped, kept``.

    Texts are split at ``\n``; a line goes, wherever it stands, if its key has at
    least ``min_chars`` characters and occurs in at least ``min_docs`` rows. The
    others stay as they are. A null or empty text is one empty line. Every row
    counts as a document of its own, also where ids or whole rows repeat. A column
    named ``lines`` is replaced.
    """
    docs = docs.drop("lines")
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*_hashes("doc", F.col(id_col), text), F.split(text, "\n").alias("all"))
    long_enough = F.length("key") >= min_chars
    common = (split.select(F.explode(F.array_distinct(F.transform("all", line_key))).alias("key")).where(long_enough)
              .groupBy(*_hashes("line", "key")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).drop("n"))
    placed = (split.select("doc_a", "doc_b", F.posexplode("all").alias("at", "line"))
              .select("doc_a", "doc_b", "at", line_key(F.col("line")).alias("key")).where(long_enough)
              .select("doc_a", "doc_b", "at", *_hashes("line", "key")))
    # A set, since rows that repeat share their hashes: it never outgrows one document's lines.
    dropped = placed.join(common, ["line_a", "line_b"]).groupBy("doc_a", "doc_b").agg(F.collect_set("at").alias("_lines_gone"))
    found = (docs.select("*", *(c.alias(f"_lines_{side}") for side, c in zip("ab", _hashes("doc", F.col(id_col), text))))
             .join(dropped.withColumnsRenamed({"doc_a": "_lines_a", "doc_b": "_lines_b"}), ["_lines_a", "_lines_b"], "left")
             .withColumn("_lines_all", F.split(text, "\n")))
    every, gone = F.col("_lines_all"), F.col("_lines_gone")
    # The split lines are used twice below, so the optimizer keeps them as a column and doesn't split again for each line.
    stay = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), gone)
    kept = F.when(gone.isNull(), text).otherwise(F.array_join(F.transform(stay, lambda at: F.get(every, at)), "\n"))
    return found.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
        F.size(every).cast("bigint").alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("bigint").alias("n_dropped"), kept.alias("kept")).alias("lines"))
