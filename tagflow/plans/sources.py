"""Jobs that read or write through the sources: scans, store, snapshots and exports.

Jobs that write take their output folder under the shared checkpoint folder of
the session (``spark.checkpoint.dir``), one fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators import expansion
from tagflow.operators.detections import ingest_visits
from tagflow.plans.inputs import Inputs
from tagflow.session import new_work_dir
from tagflow.sources import exports, observations, rate_sheets, site_config, snapshots, store, tag_history
from tagflow.sources.tables import table_path


def scan_observations(spark: SparkSession, tables_dir: str, species: str = config.SPECIES,
                      seasons=None) -> DataFrame:
    """Valid reads of the species; failing rows are written to a quarantine folder."""
    quarantine = new_work_dir(spark, "quarantine")
    return observations.scan_observations(spark, table_path(tables_dir, "tag_reads"), species=species,
                                          seasons=seasons, quarantine_dir=quarantine)


def scan_site_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated antenna-to-node map (the site network is validated too)."""
    antennas, _ = site_config.scan_site_config(spark, table_path(tables_dir, "site_antennas"),
                                               table_path(tables_dir, "site_edges"))
    return antennas


def scan_rate_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag rate sheet with normalised headers and typed columns."""
    tags, _ = rate_sheets.scan_rate_sheet(spark, table_path(tables_dir, "tag_rates"),
                                          table_path(tables_dir, "hatchery_releases"))
    return tags


def scan_tag_history(spark: SparkSession, export_dir: str, spawn_year: int | None = None) -> DataFrame:
    """Reads of a tag-history export folder (CSV with headers) under the read extracts' columns."""
    return tag_history.scan_tag_history(spark, export_dir, spawn_year=spawn_year)


def season_manifest(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                    refresh=(config.CURRENT_SEASON,)) -> DataFrame:
    """Seasons of every species from its first season in the reads to the current one, with
    their read counts, store folders and the seasons to refresh. Without a store, one is written first."""
    reads = observations.read_extracts(spark, table_path(tables_dir, "tag_reads"))
    return store.season_manifest(reads, store_dir or _new_store(spark, tables_dir), refresh=refresh)


def _new_store(spark: SparkSession, tables_dir: str) -> str:
    """A new visit store with the visits of every season."""
    reads = observations.read_extracts(spark, table_path(tables_dir, "tag_reads"))
    out = new_work_dir(spark, "visits")
    store.write_seasons(ingest_visits(reads, Inputs(spark, tables_dir).antennas), out)
    return out


def ingest_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every season's reads into a visit store and return the stored visits."""
    return store.scan_seasons(spark, _new_store(spark, tables_dir))


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all current visits as a snapshot and return its manifest entry."""
    i = Inputs(spark, tables_dir)
    return snapshots.publish_snapshot(spark, ingest_visits(i.reads, i.antennas), new_work_dir(spark, "snapshots"))


def compare_snapshots(spark: SparkSession, tables_dir: str, earlier: dt.datetime = config.COMPARED_LOCAL_TIME,
                      later: dt.datetime = config.SNAPSHOT_LOCAL_TIME, zone: str = config.SNAPSHOT_ZONE) -> DataFrame:
    """Publish the visits as they stood at ``earlier``, from the reads landed before it, and as they stand now, and
    return the tags that came in or changed in between.

    Only seasons with reads landed since are computed again; the later snapshot shares all others with the earlier one.
    """
    i = Inputs(spark, tables_dir)
    root = new_work_dir(spark, "snapshots")
    landed = F.coalesce(F.col("landed_at") < snapshots.instant(earlier, zone), F.lit(False))
    first = snapshots.publish_snapshot(spark, ingest_visits(i.reads.where(landed), i.antennas), root, earlier, zone).first().snapshot_id
    seasons = [r.spawn_year for r in i.reads.where(~landed).select("spawn_year").distinct().collect()]
    touched = F.col("spawn_year").isin([s for s in seasons if s is not None]) | (F.col("spawn_year").isNull() & F.lit(None in seasons))
    second = snapshots.publish_snapshot(spark, ingest_visits(i.reads.where(touched), i.antennas), root, later, zone, seasons).first().snapshot_id
    return snapshots.compare_snapshots(spark, root, first, second)


def export_tag_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write this season's marked tag codes as a bare text list and return it."""
    tags = exports.marked_tag_codes(Inputs(spark, tables_dir).reads)
    return exports.export_tag_list(spark, tags, new_work_dir(spark, "tag_list"))


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the headline, escapement and tag detail tables stamped with the snapshot time."""
    i = Inputs(spark, tables_dir)
    stamp = snapshots.snapshot_time(spark).first().update_dttm
    tables = {
        "adult_escapement_report": i.adult_report,
        "escapement": i.escapement,
        "tag_detail_report": expansion.tag_detail_report(i.expanded),
    }
    return exports.export_results(spark, tables, new_work_dir(spark, "results"), F.lit(stamp).cast("timestamp"))
