"""The operators of this package applied to whole tables, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packrat.llm import (byte_bpe, common_lines, fill_in_middle, line_labels, main_text, neighbour_quality, repeated_spans,
                         simhash_groups, source_mix, spelling_variants, token_planes, vector_search, warc_captures)
from packrat.session import scratch_dir
from packrat.sources.tables import load_table

# How the byte-level rank files split texts before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without site templates and page furniture."""
    return main_text.main_text(load_table(spark, folder, "pages"))


def token_store_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as byte planes, read them back and digest each document's ids."""
    path = scratch_dir(spark, "token-store")
    token_planes.write_token_store(load_table(spark, folder, "documents"), path,
                                   token_planes.default_tokenizer("byte_bpe_50k.json"), END_ID)
    return (token_planes.read_token_store(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte string of 400 bytes that occurs more than once in the documents."""
    cut = repeated_spans.remove_repeats(load_table(spark, folder, "documents"), threshold=400)
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed",
                      F.size("repeats.runs").cast("bigint").alias("n_spans"),
                      F.sha2("repeats.kept", 256).alias("kept_sha256"),
                      # Removal works on bytes and may leave a part of a character.
                      F.make_valid_utf8(F.col("repeats.kept").cast("string")).alias("text"))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix in which each stretch has the sources' tempered weights."""
    docs = load_table(spark, folder, "documents")
    return source_mix.mix_sources(docs).select("doc_id", "source", "mix.slot", "mix.offset")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC captures, read the archives back and report each capture."""
    path = scratch_dir(spark, "warc")
    warc_captures.write_archives(load_table(spark, folder, "pages"), path, date="2026-10-01T00:00:00Z")
    captures = warc_captures.assemble_captures(warc_captures.read_records(spark, path, payloads=False))
    page_id = F.regexp_extract(F.col("metadata.block").cast("string"), r"page-id: (-?\d+)", 1)
    found = (captures.select("response.record_id", "response.refers_to", "response.payload_bytes",
                             "response.payload_digest", "response.record_type",
                             F.when(page_id != "", page_id.cast("bigint")).alias("page_id")).checkpoint())
    first = found.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    return (found.join(first, "refers_to", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_page").alias("refers_to")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by its nearest labelled neighbours.

    A fifth of the labels, chosen by a checksum of the id, is held out from learning.
    """
    docs = load_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = neighbour_quality.fit_neighbours(docs, load_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        neighbour_quality.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts of every document and whether its content lines keep it."""
    docs = load_table(spark, folder, "documents")
    model = line_labels.fit_line_model(docs, load_table(spark, folder, "labels"))
    return docs.select("doc_id", line_labels.quality_rules("text", model).alias("rules")).select("doc_id", "rules.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    return simhash_groups.near_duplicate_groups(load_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product, in steps of 1/256."""
    vectors = load_table(spark, folder, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return vector_search.top_k(whole, whole.where("vec_id % 50 = 0"), k=5)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids, and digest both."""
    ranks = token_planes.default_tokenizer("byte_bpe_50k.tiktoken")
    docs = load_table(spark, folder, "documents").select("doc_id", byte_bpe.encode_ids("text", ranks, SPLIT_PATTERN).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), byte_bpe.ids_sha256("ids").alias("ids_sha256"),
                       F.sha2(byte_bpe.decode_bytes("ids", ranks), 256).alias("decoded_sha256"))


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for filling in its middle, and rebuild its text from the result."""
    cut = fill_in_middle.fill_in_middle(load_table(spark, folder, "documents"))
    restored = fill_in_middle.restore_text(F.col("fim.output"), F.col("fim.form"))
    return cut.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                      F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines that at least ten documents share."""
    cut = common_lines.drop_common_lines(load_table(spark, folder, "documents"), min_docs=10)
    return cut.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lead rare spellings to the frequent words one letter away.

    In about one of 199 pairs of a document and a word, the word loses a letter, so that
    the result can be held against known misspellings.
    """
    found = load_table(spark, folder, "documents").select("doc_id", F.explode(
        F.regexp_extract_all("text", F.lit("([A-Za-z\u00C0-\u00FF]{6,})"))).alias("found"))
    lower = found.select("doc_id", F.translate("found", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("run"))
    drawn = lower.select("run", F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = drawn.select(F.when(F.col("h") % 199 == 0, cut).otherwise(F.col("run")).alias("word")).where("length(word) >= 6")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n >= 5")
    return spelling_variants.variant_forms(counts).select("word", "form", "root", "n", "n_near", "form_n")
