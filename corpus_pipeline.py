"""Prepare a corpus for training: five stages, each written as Parquet and read by the next.

``run(spark, tables_dir)`` applies all stages to the table ``documents``. Every stage takes the session, the
documents that are left and the folder of tables, and returns documents with the same columns; the last
one returns token ids, several segmentations of each document.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import language_id, mixing, near_duplicates, piece_lattice, repeated_passages
from tagflow.llm.tables import read
from tagflow.llm.token_files import tokenizer_path
from tagflow.session import stored

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
#: Segmentations of each document, so that training can vary how a text is cut into pieces.
SEGMENTATIONS = 3
#: Bytes in which each task remembers segmented words.
WORD_MEMORY = 64 << 20
#: Documents that are sent to Python together.
ROWS_PER_BATCH = 1_000


def _small_batches(spark: SparkSession) -> None:
    """Texts can be long, so fewer rows than usual travel to Python and back at a time; that holds for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``doc`` with a key of its own, ``row``, as ids can be null or repeated. Written, so that the keys stay."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed-documents")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; a missing label is filled in.

    Rows are judged by their text alone: a null text, or one without letters, goes. Null and repeated ids don't matter.
    """
    _small_batches(spark)
    model = language_id.train(docs)
    found = next(name for n in count() if (name := f"found_{n}") not in docs.columns)
    known = docs.withColumn(found, language_id.identified(F.col("text"), model)).where(F.col(f"{found}.score") >= MIN_LANGUAGE_SCORE)
    return known.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(*[f"`{c}`" for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id (null last).

    Of equal rows one stays. Rows that share an id but not their text are documents of their own. Texts without words all stay.
    """
    _small_batches(spark)
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("component"))
    ranked = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return rows.join(ranked, "row", "left_semi").select("doc.*")


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that one with a smaller id holds.

    Rows that share an id count as one document and keep what they share; rows with a null id keep everything.
    """
    _small_batches(spark)
    left = repeated_passages.remove_repeated_passages(docs)
    return left.select("doc.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; every row counts and is taken by itself."""
    rows = _keyed(docs)
    copies = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source"))
    taken = rows.join(copies.where("copies > 0").select(F.col("doc_id").alias("row"), "copies"), "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The best segmentations of each document into pieces, ranked from 1.

    A null text counts as empty; repeated rows are segmented each. A text that has fewer segmentations gives all of them.
    """
    _small_batches(spark)
    return piece_lattice.segment(docs, tokenizer_path(name="piece_bpe_32k.model"), n=SEGMENTATIONS, memory=WORD_MEMORY)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", weighted_sources),
    ("segmentation", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
