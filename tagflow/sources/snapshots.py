"""Immutable, timestamped snapshots of the visits, a manifest and a latest pointer.

Layout under the snapshot root::

    data/written=<id>-<run>/spawn_yr=<year>/    one season's visits, written once and never changed
    manifest/snapshot_id=<id>/                  one manifest row, written after the data is complete
    LATEST                                      text file naming the newest snapshot id

A manifest row lists the season folders that make up its snapshot. A snapshot that differs from
the one before in a few seasons only writes those and names the other folders again. A run that dies
before its manifest row leaves folders that no snapshot names, and every published snapshot whole.
A snapshot id that already has a manifest entry is never written again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators.changes import visit_changes
from tagflow.schemas import VISIT_COLUMNS, VISITS
from tagflow.session import list_dir, path_exists, read_text_file, write_text_file

MANIFEST_SCHEMA = ("snapshot_id string, update_dttm timestamp, n_visits bigint, "
                   "seasons array<struct<spawn_yr: int, folder: string, n_visits: bigint>>")


def instant(local_time: dt.datetime, zone: str) -> Column:
    """The moment at which clocks in ``zone`` show ``local_time``, whatever the session's time zone."""
    t = local_time
    return F.make_timestamp(F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour), F.lit(t.minute), F.lit(t.second), F.lit(zone))


def snapshot_time(spark: SparkSession, local_time: dt.datetime = config.SNAPSHOT_LOCAL_TIME,
                  zone: str = config.SNAPSHOT_ZONE) -> DataFrame:
    """One row: the retrieval instant of a wall-clock time in ``zone`` and its snapshot id."""
    ident = F.date_format(F.lit(local_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"), config.SNAPSHOT_ID_FORMAT)
    return spark.range(1).select(ident.alias("snapshot_id"), instant(local_time, zone).alias("update_dttm"))


def _manifest_dir(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def _data_dir(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def _entries(spark: SparkSession, root: str) -> DataFrame:
    m = _manifest_dir(root)
    if not list_dir(spark, m):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(m)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per published snapshot: its id, retrieval time and number of visits."""
    return _entries(spark, root).select("snapshot_id", "update_dttm", "n_visits")


def _entry(spark: SparkSession, root: str, snapshot_id: str | None = None) -> Row | None:
    """The manifest row of a snapshot, by default the newest; None when there is none."""
    entries = _entries(spark, root)
    if snapshot_id is not None:
        entries = entries.where(F.col("snapshot_id") == snapshot_id)
    return entries.orderBy(F.desc("snapshot_id")).first()


def _write_seasons(spark: SparkSession, visits: DataFrame, root: str, snapshot_id: str) -> list[tuple[int, str, int]]:
    """Write each season of ``visits`` to a folder of its own; returns season, folder and number of visits."""
    run = f"written={snapshot_id}-{uuid.uuid4().hex[:12]}"
    path = f"{_data_dir(root)}/{run}"
    visits.select(*VISIT_COLUMNS).hint("rebalance", "spawn_yr").write.partitionBy("spawn_yr").parquet(path)
    counts = spark.read.schema(VISITS).parquet(path).groupBy("spawn_yr").count().collect()
    return [(r.spawn_yr, f"{run}/spawn_yr={'__HIVE_DEFAULT_PARTITION__' if r.spawn_yr is None else r.spawn_yr}", r["count"]) for r in counts]


def publish_snapshot(spark: SparkSession, visits: DataFrame, root: str,
                     local_time: dt.datetime = config.SNAPSHOT_LOCAL_TIME,
                     zone: str = config.SNAPSHOT_ZONE, seasons: Collection[int] | None = None) -> DataFrame:
    """Publish ``visits`` as snapshot ``yyyyMMdd_HHmmss`` of ``local_time`` in ``zone``.

    With ``seasons``, ``visits`` holds these seasons only, and the newest snapshot's folders stand for all
    others; a listed season without visits is empty from now on.

    Data first, then the manifest row (so a reader never sees an entry without
    complete data), then the latest pointer. Publishing an id that is already in
    the manifest writes nothing. Returns the manifest entry.
    """
    stamp = snapshot_time(spark, local_time, zone).first()
    sid = stamp.snapshot_id
    entry_dir = f"{_manifest_dir(root)}/snapshot_id={sid}"
    if not path_exists(spark, f"{entry_dir}/_SUCCESS"):  # an entry that was cut off does not count
        before = None if seasons is None else _entry(spark, root)
        kept = [tuple(s) for s in before.seasons if s.spawn_yr not in seasons] if before else []
        parts = kept + _write_seasons(spark, visits, root, sid)
        entry = spark.createDataFrame([(sid, stamp.update_dttm, sum(n for _, _, n in parts), parts)], MANIFEST_SCHEMA)
        entry.drop("snapshot_id").coalesce(1).write.mode("overwrite").parquet(entry_dir)
        latest = read_text_file(spark, f"{root.rstrip('/')}/LATEST")
        if latest is None or latest.strip() < sid:
            write_text_file(spark, f"{root.rstrip('/')}/LATEST", sid)
    return read_manifest(spark, root).where(F.col("snapshot_id") == sid)


def _read_folders(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], VISITS)
    data = _data_dir(root)
    return spark.read.schema(VISITS).option("basePath", data).parquet(*[f"{data}/{f}" for f in folders]).select(*VISIT_COLUMNS)


def _published(spark: SparkSession, root: str, snapshot_id: str | None) -> Row:
    entry = _entry(spark, root, snapshot_id)
    if entry is None:
        raise FileNotFoundError(f"no snapshot published under {root}" if snapshot_id is None
                                else f"snapshot {snapshot_id} is not in the manifest under {root}")
    return entry


def scan_latest_snapshot(spark: SparkSession, root: str, snapshot_id: str | None = None) -> DataFrame:
    """Visits of the newest snapshot in the manifest (or of ``snapshot_id``), with its id and time."""
    entry = _published(spark, root, snapshot_id)
    return (_read_folders(spark, root, [s.folder for s in entry.seasons]).withColumn("snapshot_id", F.lit(entry.snapshot_id))
            .withColumn("update_dttm", F.lit(entry.update_dttm).cast("timestamp")))


def compare_snapshots(spark: SparkSession, root: str, earlier_id: str, later_id: str) -> DataFrame:
    """The tags whose visits differ between two published snapshots (see :func:`visit_changes`).

    Season folders that both snapshots name hold the same visits and are not read.
    """
    earlier, later = ([s.folder for s in _published(spark, root, sid).seasons] for sid in (earlier_id, later_id))
    return visit_changes(_read_folders(spark, root, [f for f in earlier if f not in later]),
                         _read_folders(spark, root, [f for f in later if f not in earlier]))
