"""Exports: a bare tag list for tag-history requests and stamped result tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators.detections import normalise_read_names


def marked_tag_codes(reads: DataFrame, species: str = config.SPECIES, season: int = config.CURRENT_SEASON,
                     mark_sites: Sequence[str] = config.MARK_SITES) -> DataFrame:
    """Distinct non-NULL tag codes of reads of one species and season marked at the listed sites."""
    r = normalise_read_names(reads)
    return (r.where((F.col("species") == species) & (F.col("spawn_yr") == season)
                    & F.col("mark_site").isin(list(mark_sites)) & F.col("tag_code").isNotNull())
            .select("tag_code").distinct())


def export_tag_list(spark: SparkSession, tags: DataFrame, path: str) -> DataFrame:
    """Write tag codes as one plain text file (one code per line, no header, no quotes).

    Returns the list read back from the file. The list is a small distinct set
    (one line per marked fish of a season), so it is written by one task to give
    the single file a tag-history service expects.
    """
    tags.select(F.col("tag_code").alias("value")).repartition(1).write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("tag_code"))


def export_results(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, update_dttm) -> DataFrame:
    """Write each named table to ``root/<name>`` with an ``update_dttm`` column.

    Returns one row per written table with the number of rows read back.
    """
    counts = []
    for name, df in tables.items():
        out = f"{root.rstrip('/')}/{name}"
        df.withColumn("update_dttm", update_dttm).write.mode("overwrite").parquet(out)
        counts.append((name, spark.read.parquet(out).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
