"""Antennas that report tags but are missing from the antenna map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.operators.detections import dedupe_reads, valid_reads


def audit_antennas(reads: DataFrame, antennas: DataFrame) -> DataFrame:
    """One row per season and antenna with reads that the map does not list, for all species.

    Reads there get the bare site code as their node, which the estimates may not know. ``tags_lost`` counts the
    tags that no listed antenna of the site read that season, so that only the unlisted one knows of their passing.
    ``site_known`` tells whether the map lists other antennas of the site. Copies of a read count once.

    Reads are reduced to one row per tag and antenna first; the window then holds at most one row per antenna of a site.
    """
    listed = antennas.select("site_code", "antenna_id", F.lit(True).alias("_listed")).distinct()
    sites = antennas.select("site_code", F.lit(True).alias("_site_listed")).distinct()
    at_antenna = (dedupe_reads(valid_reads(reads).select("obs_id", "extract_id", "landed_at", "spawn_yr", "site_code", "antenna_id", "tag_code", "obs_time"))
                  .groupBy("spawn_yr", "site_code", "antenna_id", "tag_code")
                  .agg(F.count("*").alias("_reads"), F.min("obs_time").alias("_first"), F.max("obs_time").alias("_last")))
    tag_at_site = Window.partitionBy("spawn_yr", "site_code", "tag_code")
    return (
        at_antenna.join(listed, ["site_code", "antenna_id"], "left")
        .withColumn("_read_elsewhere", F.count("_listed").over(tag_at_site) > 0)
        .where("_listed is null")
        .groupBy("spawn_yr", "site_code", "antenna_id")
        .agg(F.sum("_reads").alias("n_reads"), F.count("*").alias("n_tags"), F.count_if(~F.col("_read_elsewhere")).alias("tags_lost"),
             F.min("_first").alias("first_read"), F.max("_last").alias("last_read"))
        .join(sites, "site_code", "left")
        .select("spawn_yr", "site_code", "antenna_id", F.col("_site_listed").isNotNull().alias("site_known"),
                "n_reads", "n_tags", "tags_lost", "first_read", "last_read")
    )
