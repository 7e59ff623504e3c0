"""The visit store: Parquet partitioned by species and season.

Writes replace whole partitions and nothing else. A refresh replaces the listed
seasons one partition at a time with a static ``INSERT OVERWRITE``, which is
Spark's own way to replace (or, for an empty result, remove) one partition while
leaving every other file of the store untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators.detections import ingest_visits, normalise_read_names
from tagflow.schemas import VISIT_COLUMNS, VISITS
from tagflow.session import delete_path, list_dir, new_work_dir, path_exists

PARTITION_COLUMNS = ("species", "spawn_yr")
DATA_COLUMNS = tuple(c for c in VISIT_COLUMNS if c not in PARTITION_COLUMNS)


def write_seasons(visits: DataFrame, store_dir: str) -> None:
    """Write visits by species and season, replacing only the partitions present in ``visits``.

    The rows of a season are gathered first, in parts of even size, so a season is a few
    files and a large one still has several writers.
    """
    (visits.select(*VISIT_COLUMNS).hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(store_dir))


def scan_seasons(spark: SparkSession, store_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Every stored visit as one table; columns matched by name, missing ones NULL.

    Seasons written at different times may carry different columns, so the files'
    schemas are merged. A season filter prunes partition folders.
    """
    df = spark.read.option("mergeSchema", True).parquet(store_dir)
    if seasons is not None:
        df = df.where(F.col("spawn_yr").isin([int(s) for s in seasons]))
    cols = []
    for field in VISITS.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def season_manifest(reads: DataFrame, store_dir: str, current_season: int = config.CURRENT_SEASON,
                    refresh: Sequence[int] | None = None) -> DataFrame:
    """The seasons a store holds or will hold, with their folders and which ones to refresh.

    One row per species and season from the species' first season in ``reads`` to
    ``current_season`` (or its last season in the reads, if later), so a season
    without reads is listed too. ``n_reads`` counts the season's raw reads,
    ``partition_path`` is the store folder the season is written to, and
    ``refresh`` marks the seasons in ``refresh`` (by default the current season
    only), which :func:`refresh_seasons` takes.

    The reads are reduced to one count per species and season (combined map-side)
    before anything else, so the manifest costs one scan of two columns.
    """
    refresh = [current_season] if refresh is None else sorted({int(s) for s in refresh})
    counts = (normalise_read_names(reads).where(F.col("species").isNotNull() & F.col("spawn_yr").isNotNull())
              .groupBy("species", "spawn_yr").agg(F.count(F.lit(1)).alias("n_reads")))
    seasons = (
        counts.groupBy("species").agg(F.min("spawn_yr").alias("_first"), F.max("spawn_yr").alias("_last"))
        .select("species", F.explode(F.sequence(
            "_first", F.greatest(F.col("_last"), F.lit(int(current_season))))).alias("spawn_yr"))
    )
    root = store_dir.rstrip("/")
    return (
        seasons.join(counts, ["species", "spawn_yr"], "left")
        .select(
            "species", F.col("spawn_yr").cast("int").alias("spawn_yr"),
            F.coalesce(F.col("n_reads"), F.lit(0)).alias("n_reads"),
            F.concat(F.lit(f"{root}/species="), F.col("species"), F.lit("/spawn_yr="),
                     F.col("spawn_yr").cast("string")).alias("partition_path"),
            F.col("spawn_yr").isin(refresh).alias("refresh"),
        )
    )


def stored_partitions(spark: SparkSession, store_dir: str) -> list[tuple[str, int]]:
    """(species, season) partitions present in the store, from its folder names."""
    out = []
    for sp in list_dir(spark, store_dir):
        if not sp.startswith("species="):
            continue
        for yr in list_dir(spark, f"{store_dir.rstrip('/')}/{sp}"):
            if yr.startswith("spawn_yr="):
                out.append((sp.split("=", 1)[1], int(yr.split("=", 1)[1])))
    return out


def _create_store_table(spark: SparkSession, store_dir: str) -> str:
    name = f"visit_store_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in VISITS.fields
                     if f.name not in PARTITION_COLUMNS)
    spark.sql(f"CREATE TABLE {name} ({cols}, species string, spawn_yr int) USING parquet "
              f"PARTITIONED BY (species, spawn_yr) LOCATION '{store_dir}'")
    if path_exists(spark, store_dir):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_seasons(spark: SparkSession, reads: DataFrame, antennas: DataFrame, store_dir: str,
                    seasons: Sequence[int], **ingest_options) -> None:
    """Recompute the listed seasons from ``reads`` and replace exactly those partitions.

    The listed seasons are ingested in one job into a staging folder made for this
    run; partitions with rows then replace their stored copies (dynamic
    overwrite), and each listed (species, season) partition that came out empty is
    removed with a static ``INSERT OVERWRITE`` of no rows. Other seasons are not
    read or written. Running it twice gives the same store.
    """
    seasons = sorted({int(s) for s in seasons})
    season_reads = reads.where(F.col("spawn_year").isin(seasons))
    staging = new_work_dir(spark, "refresh-staging")
    write_seasons(ingest_visits(season_reads, antennas, **ingest_options), staging)
    present = set(stored_partitions(spark, staging))
    if present:
        write_seasons(scan_seasons(spark, staging), store_dir)
    empty = sorted(p for p in stored_partitions(spark, store_dir) if p[1] in seasons and p not in present)
    if empty:
        table = _create_store_table(spark, store_dir)
        try:
            cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in VISITS.fields
                             if f.name not in PARTITION_COLUMNS)
            for species, season in empty:
                spark.sql(f"INSERT OVERWRITE {table} PARTITION (species={_sql_string(species)}, spawn_yr={season}) "
                          f"SELECT {cols} WHERE false")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    delete_path(spark, staging)
