"""Jobs ``job(spark, tables_dir) -> DataFrame`` that apply each corpus operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import (exact_search, host_quality, importance, language_id, license_scan, mixing, near_duplicates, piece_lattice,
                         repeated_passages, sharding, token_files, web_archive)
from tagflow.llm.tables import GAP_PATTERN, read
from tagflow.session import new_work_dir


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets, lengths and checksums of every document in the corpus's token files."""
    return token_files.token_index(spark, read(spark, tables_dir, "documents"), token_files.tokenizer_path(),
                                   new_work_dir(spark, "token-files"))


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of every document; its source is its host."""
    judged = host_quality.host_quality(read(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "host_rate")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return exact_search.top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mixing.mix_sources(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its capture in the web archives that hold all pages."""
    archives = web_archive.write_archives(read(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    captures = web_archive.assemble(web_archive.read_archives(archives))
    page = F.regexp_extract("capture.record_id", r":(-?\d+):", 1)
    origin = F.regexp_extract("capture.refers_to", r":(-?\d+):", 1)
    return captures.select(
        page.try_cast("long").alias("page_id"), "capture.payload_bytes", "capture.payload_digest", "capture.record_type", origin.try_cast("long").alias("refers_to"),
        "capture.target_uri", "request", "metadata", "n_concurrent")


def found_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices in the documents."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("text", "doc_id", held_out.alias("held_out")), model, ("doc_id", "held_out"))
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs, 50)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP_PATTERN), "")
    return left.select("doc.doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document into SentencePiece pieces."""
    return piece_lattice.segment(read(spark, tables_dir, "documents"), token_files.tokenizer_path(name="piece_bpe_32k.model"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 percent similar."""
    like = near_duplicates.Similarity(words=3, percent=85, bands=36, rows=10)
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), like)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in sixteen shards of near-equal bytes."""
    placed = sharding.shard_documents(read(spark, tables_dir, "documents"))
    return placed.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts; the others have no rank."""
    drawn = importance.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
