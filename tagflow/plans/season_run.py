"""The scheduled in-season run: refresh the season, publish a snapshot, report from that snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators.detections import normalise_read_names
from tagflow.plans.inputs import Inputs
from tagflow.session import path_exists
from tagflow.sources import snapshots, store


def report_from_snapshot(spark: SparkSession, tables_dir: str, snapshot_root: str, snapshot_id: str | None = None) -> DataFrame:
    """The adult report estimated from the visits of a published snapshot (the newest by default),
    with the snapshot's id and time. The tables supply the network and the rate sheets only."""
    visits = snapshots.scan_latest_snapshot(spark, snapshot_root, snapshot_id)
    stamp = visits.select("snapshot_id", "update_dttm").first()
    season = int(stamp.snapshot_id[:4]) if stamp else config.CURRENT_SEASON
    i = Inputs(spark, tables_dir, season=season, visits=visits.drop("snapshot_id", "update_dttm"))
    return i.adult_report.withColumns({"snapshot_id": F.lit(stamp and stamp.snapshot_id),
                                       "update_dttm": F.lit(stamp and stamp.update_dttm).cast("timestamp")})


def inseason_run(spark: SparkSession, tables_dir: str, work_dir: str,
                 local_time: dt.datetime = config.SNAPSHOT_LOCAL_TIME, zone: str = config.SNAPSHOT_ZONE) -> DataFrame:
    """Run the season's update as of ``local_time`` in ``zone`` and return its report.

    ``work_dir`` holds ``visits/`` (a store with the earlier seasons), ``reads/`` (raw reads by
    species and season), ``snapshots/`` and ``reports/``. A run whose snapshot and report exist returns
    the report and writes nothing. Rate sheets are checked first, so a missing column
    stops the run before anything is published.
    """
    root = work_dir.rstrip("/")
    snapshot_id = snapshots.snapshot_time(spark, local_time, zone).first().snapshot_id
    report = f"{root}/reports/snapshot_id={snapshot_id}"
    if not path_exists(spark, f"{report}/_SUCCESS"):
        i = Inputs(spark, tables_dir, season=local_time.year)
        _ = i.tag_rates, i.hatchery_releases
        if snapshots.read_manifest(spark, f"{root}/snapshots").where(F.col("snapshot_id") == snapshot_id).isEmpty():
            season = i.reads.where(F.col("spawn_year") == local_time.year)
            (normalise_read_names(season).hint("rebalance", "species", "spawn_yr").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("species", "spawn_yr").parquet(f"{root}/reads"))
            store.refresh_seasons(spark, i.reads, i.antennas, f"{root}/visits", [local_time.year])
            snapshots.publish_snapshot(spark, store.scan_seasons(spark, f"{root}/visits"), f"{root}/snapshots", local_time, zone)
        report_from_snapshot(spark, tables_dir, f"{root}/snapshots", snapshot_id).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)
