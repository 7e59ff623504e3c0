"""Landed read extracts: declared-schema scan, name normalisation and quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.schemas import TAG_READS

OBSERVATION_COLUMNS = (
    "obs_id", "species", "spawn_yr", "tag_code", "site_code", "antenna_id", "obs_time", "event_type_name",
    "trans_status", "file_id", "mark_site", "mark_date", "mark_rear_type_name", "rel_site", "rel_date",
    "length", "flags", "extract_id", "landed_at",
)


def failure_reason(tag_code: Column | str = "tag_code", obs_time: Column | str = "obs_time",
                   site_code: Column | str = "site_code") -> Column:
    """Why a read cannot be used, or NULL when it passes."""
    tag, t, site = (F.col(c) if isinstance(c, str) else c for c in (tag_code, obs_time, site_code))
    return (
        F.when(tag.isNull(), F.lit("missing tag_code"))
        .when(tag.rlike(r"^\s*$"), F.lit("blank tag_code"))
        .when(t.isNull(), F.lit("missing obs_time"))
        .when(site.isNull(), F.lit("missing site_code"))
    )


def read_extracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed extracts under the declared read schema (never inferred)."""
    reader = spark.read.schema(TAG_READS)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def split_valid(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid reads with ``spawn_yr``, failing reads with a ``reason``). Repeated rows are kept."""
    r = reads.withColumnRenamed("spawn_year", "spawn_yr") if "spawn_year" in reads.columns else reads
    r = r.withColumn("_reason", failure_reason())
    valid = r.where(F.col("_reason").isNull()).select(*OBSERVATION_COLUMNS)
    bad = r.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def scan_observations(spark: SparkSession, path: str, species: str | None = config.SPECIES,
                      seasons: Sequence[int] | None = None, quarantine_dir: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Valid reads of one species and the chosen seasons; failing rows go to ``quarantine_dir``.

    The species and season filters are plain predicates on the scan, so Parquet
    statistics (or partition folders) prune what is read.
    """
    reads = read_extracts(spark, path, fmt)
    if species is not None:
        reads = reads.where(F.col("species") == species)
    if seasons is not None:
        reads = reads.where(F.col("spawn_year").isin([int(s) for s in seasons]))
    valid, bad = split_valid(reads)
    if quarantine_dir is not None:
        bad.write.mode("append").parquet(quarantine_dir)
    return valid
