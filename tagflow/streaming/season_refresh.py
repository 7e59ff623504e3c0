"""Keep the visits and the in-season estimate current as extracts land.

Each micro-batch is stored under its batch id, by species and season. A late read can split a visit, move a
first arrival or change an efficiency, so every tag that a batch touches is recomputed from all of its reads landed so
far; the visits of all other tags are taken over from the snapshot before, which keeps the newest one equal to
a batch run. Copies of a read may differ in anything but their species and season. A snapshot is published after every batch: it holds the seasons of the touched tags and names the folders of
all others, so a batch writes only what it touches, and one that dies halfway leaves the snapshot before it in place.

Snapshots are stamped with the latest landing time, or one second after the one before if the batch holds older
extracts only. A replayed batch rewrites the same folders of reads and finds the
snapshot it has published; restarts continue from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow import config
from tagflow.operators.detections import TAG_KEYS, ingest_visits, normalise_read_names, valid_reads
from tagflow.schemas import TAG_READS, VISIT_COLUMNS
from tagflow.session import read_text_file, stored, write_text_file
from tagflow.sources import snapshots
from tagflow.streaming.land_reads import quarantine, run_stream

LANDED_READS = T.StructType([*TAG_READS.fields, T.StructField("batch_id", T.IntegerType())])


def landed_reads(spark: SparkSession, landed_dir: str) -> DataFrame:
    """All landed reads that can be used (copies included) under the raw read schema, with the batch they came in."""
    return spark.read.schema(LANDED_READS).parquet(landed_dir)


def _store_batch(batch: DataFrame, batch_id: int, landed_dir: str, quarantine_dir: str) -> tuple[list[int], int | None]:
    """Store what ingest can use of a batch, set the rest aside; returns the seasons and the latest landing time of the former.

    Each use of ``batch`` reads its files again with all columns, so both are noted while the rest is written.
    """
    usable = valid_reads(batch).withColumnRenamed("spawn_yr", "spawn_year")
    (usable.withColumn("batch_id", F.lit(int(batch_id))).hint("rebalance", "species", "spawn_year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("species", "spawn_year", "batch_id").parquet(landed_dir))
    seen, is_usable = Observation(), F.expr("tag_code is not null and obs_time is not null")
    noted = batch.observe(seen, F.collect_set(F.when(is_usable, F.col("spawn_year"))).alias("seasons"),
                          F.unix_micros(F.max(F.when(is_usable, F.col("landed_at")))).alias("landed"))
    quarantine(noted.where(~is_usable), batch_id, quarantine_dir)
    return sorted(seen.get["seasons"]), seen.get["landed"]


def _stamp(spark: SparkSession, landed: int, batch_id: int, snapshot_root: str, zone: str) -> dt.datetime:
    """The wall-clock time in ``zone`` that names the snapshot of a batch landed at ``landed`` (microseconds): later than all before it."""
    marker = f"{snapshot_root}/batches/{batch_id}"
    if (known := read_text_file(spark, marker)) is not None:
        return dt.datetime.fromisoformat(known)
    stamp = dt.datetime.fromtimestamp(landed / 1e6, ZoneInfo(zone)).replace(microsecond=0, tzinfo=None)
    latest = snapshots.read_manifest(spark, snapshot_root).agg(F.max("snapshot_id")).first()[0]
    if latest is not None:
        stamp = max(stamp, dt.datetime.strptime(latest, "%Y%m%d_%H%M%S") + dt.timedelta(seconds=1))
    write_text_file(spark, marker, stamp.isoformat())
    return stamp


def refreshed_visits(batch: DataFrame, landed: DataFrame, antennas: DataFrame, before: DataFrame | None) -> DataFrame:
    """The visits of all tags in ``landed``, of which only those that ``batch`` touches are computed from reads.

    ``landed`` holds the batch and everything before it, ``before`` the visits of the latter (None at first). A tag is touched
    if the batch has a read of it, or another copy of one of its reads: the first copy stands for a read, and copies may name
    different tags. For the same reason the touched tags' reads are weighed against all of their copies.

    Landed reads are only scanned for their ids and tags, except those of touched tags.
    """
    if before is None:
        return ingest_visits(landed, antennas)
    landed = normalise_read_names(landed)
    touched = stored(landed.join(batch.select("obs_id").distinct(), "obs_id", "left_semi").select(*TAG_KEYS).distinct(), "touched-tags")
    reads_of_touched = landed.join(touched, list(TAG_KEYS), "left_semi").select("obs_id").distinct()
    recomputed = ingest_visits(landed.join(reads_of_touched, "obs_id", "left_semi"), antennas)
    kept = before.join(touched, list(TAG_KEYS), "left_anti")
    return kept.select(*VISIT_COLUMNS).unionAll(recomputed.join(touched, list(TAG_KEYS), "left_semi").select(*VISIT_COLUMNS))


def refresh_after_batch(spark: SparkSession, batch: DataFrame, batch_id: int, antennas: DataFrame,
                        landed_dir: str, quarantine_dir: str, snapshot_root: str,
                        zone: str = config.SNAPSHOT_ZONE) -> str | None:
    """Store the batch, recompute the tags it touched, publish a snapshot and return its id."""
    touched, latest = _store_batch(batch, batch_id, landed_dir, quarantine_dir)
    if not touched:
        return None
    first = snapshots.read_manifest(spark, snapshot_root).isEmpty()
    before = None if first else snapshots.scan_latest_snapshot(spark, snapshot_root).where(F.col("spawn_yr").isin(touched))
    landed = landed_reads(spark, landed_dir).where(F.col("spawn_year").isin(touched))
    visits = refreshed_visits(landed.where(F.col("batch_id") == batch_id), landed, antennas, before)
    stamp = _stamp(spark, latest, batch_id, snapshot_root, zone)
    entry = snapshots.publish_snapshot(spark, visits, snapshot_root, local_time=stamp, zone=zone, seasons=touched)
    return entry.first().snapshot_id


def stream_season_refresh(spark: SparkSession, source_dir: str, antennas: DataFrame, work_dir: str,
                          max_files_per_trigger: int = 1,
                          estimate: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Run the in-season refresh over every landed extract; returns the folder of its snapshots.

    ``work_dir`` holds ``landed/``, ``quarantine/``, ``snapshots/`` and
    the stream ``checkpoint/``; reuse it to resume. With ``estimate``, a function from visits to a
    report, the report of every snapshot is written to ``reports/snapshot_id=<id>``.
    """
    root = work_dir.rstrip("/")
    landed, set_aside = f"{root}/landed", f"{root}/quarantine"
    snap_root = f"{root}/snapshots"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = refresh_after_batch(spark, batch, batch_id, antennas, landed, set_aside, snap_root)
        if estimate is not None and snapshot is not None:
            visits = snapshots.scan_latest_snapshot(spark, snap_root, snapshot)
            estimate(visits.drop("snapshot_id", "update_dttm")).write.mode("overwrite").parquet(f"{root}/reports/snapshot_id={snapshot}")

    run_stream(spark, source_dir, f"{root}/checkpoint", on_batch, max_files_per_trigger)
    return snap_root
