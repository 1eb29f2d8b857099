"""From raw documents to token ids: quality rules, near duplicates, repeated passages, mixing, encoding.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``; ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.llm import byte_bpe, line_labels, repeated_spans, simhash_groups, source_mix, token_planes
from packrat.llm.queries import SPLIT_PATTERN
from packrat.session import scratch_dir
from packrat.sources.tables import load_table

# Shorter than 50 words in any of the corpus's languages.
REPEATED_BYTES = 200


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    known = load_table(spark, folder, "documents")
    model = line_labels.fit_line_model(known, load_table(spark, folder, "labels"))
    judged = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                         line_labels.quality_rules("text", model).alias("rules"))
    return judged.where("rules.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    They are stored with it, as a second reading could number them otherwise.
    """
    path = scratch_dir(spark, "numbered")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    groups = simhash_groups.near_duplicate_groups(rows.select("row", "doc.text"), shingle_words=3, max_bits=3, id_col="row")
    first = (groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")).select("first.row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of all texts; ``n_chars`` follows the new text."""
    cut = repeated_spans.remove_repeats(docs, threshold=REPEATED_BYTES, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.decode("repeats.kept", "UTF-8"))
    changed = F.col("repeats.n_removed") > 0
    return (cut.withColumn("text", text)
            .withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that every stretch has the sources' weights."""
    return source_mix.mix_sources(docs).orderBy("mix.slot", "mix.offset").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; sorted by ``part, place`` they stand in the order of the mix.

    Readers do not keep the order of stored rows, so each row carries its file's
    number and its place in that file. Both are null for rows that come from no file.
    """
    ranks = token_planes.default_tokenizer("byte_bpe_50k.tiktoken")
    try:
        stored = docs.metadataColumn("_metadata")
        part, place = F.regexp_extract(stored["file_name"], r"part-(\d+)", 1).try_cast("int"), stored["row_index"]
    except AnalysisException:
        part, place = F.lit(None).cast("int"), F.lit(None).cast("bigint")
    return (docs.select("doc_id", "source", part.alias("part"), place.alias("place"),
                        byte_bpe.encode_ids("text", ranks, SPLIT_PATTERN).alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("bigint")))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
