"""Snapshots that share season folders, their comparison, and the audit of the antenna map."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from tagflow import config
from tagflow.operators import antenna_audit
from tagflow.operators.changes import visit_changes
from tagflow.operators.detections import ingest_visits
from tagflow.plans import sources
from tagflow.plans.inputs import Inputs
from tagflow.schemas import SITE_ANTENNAS, TAG_READS
from tagflow.sources import snapshots
from tagflow.sources.tables import read_table
from tests import brute

VISIT = ["species", "spawn_yr", "tag_code", "slot"]


def _folders(root: str) -> set[str]:
    return {base for base, _, files in os.walk(f"{root}/data") if "spawn_yr=" in base and any(f.endswith(".parquet") for f in files)}


def test_a_snapshot_writes_only_the_seasons_it_changes(spark, sf0001, tmp_path):
    visits = ingest_visits(read_table(spark, sf0001, "tag_reads"), read_table(spark, sf0001, "site_antennas"))
    root = str(tmp_path / "snaps")
    snapshots.publish_snapshot(spark, visits, root, dt.datetime(2026, 8, 1, 9))
    before = _folders(root)
    fewer = visits.where("spawn_yr = 2026 and slot = 1")
    entry = snapshots.publish_snapshot(spark, fewer, root, dt.datetime(2026, 8, 2, 9), seasons=[2025, 2026]).first()
    assert [f.rsplit("/", 1)[1] for f in _folders(root) - before] == ["spawn_yr=2026"]
    want = visits.where("spawn_yr < 2025").unionAll(fewer)
    got = snapshots.scan_latest_snapshot(spark, root).drop("snapshot_id", "update_dttm")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and entry.n_visits == want.count()
    # A run that died after writing data and before its manifest row leaves the snapshots as they are.
    snapshots._write_seasons(spark, visits.limit(5), root, "20260803_090000")
    assert snapshots.scan_latest_snapshot(spark, root).count() == entry.n_visits
    first, second = "20260801_090000", "20260802_090000"
    assert snapshots.scan_latest_snapshot(spark, root, first).count() == visits.count()
    assert snapshots.compare_snapshots(spark, root, first, first).count() == 0
    changes = snapshots.compare_snapshots(spark, root, first, second)
    assert {r.spawn_yr for r in changes.collect()} == {2025, 2026}
    assert {r.change for r in changes.where("spawn_yr = 2025").collect()} == {"removed"}


def test_changes_between_landings_equal_a_row_by_row_comparison(spark, sf0001):
    reads, antennas = (pd.read_parquet(f"{sf0001}/{t}.parquet") for t in ("tag_reads", "site_antennas"))
    cut = pd.Timestamp(config.COMPARED_LOCAL_TIME).tz_localize(config.SNAPSHOT_ZONE)
    sides = []
    for part in (reads[reads.landed_at < cut], reads):
        visits = brute.ingest(part, antennas).astype(object)
        visits = visits.where(visits.notna(), None)
        by_tag: dict[tuple, dict] = {}
        for row in visits.sort_index(axis=1).to_dict("records"):
            by_tag.setdefault(tuple(row[c] for c in VISIT[:3]), {})[tuple(row.values())] = row["min_det"]
        sides.append(by_tag)
    before, after = sides
    want = set()
    for tag in before.keys() | after.keys():
        a, b = before.get(tag, {}), after.get(tag, {})
        if a.keys() != b.keys():
            since = min((a | b)[k] for k in a.keys() ^ b.keys())
            want.add((*tag, "added" if not a else "removed" if not b else "changed", len(a), len(b), pd.Timestamp(since).to_pydatetime()))
    assert want and {tuple(r) for r in sources.compare_snapshots(spark, sf0001).collect()} == want


def test_a_null_equals_a_null_and_repeated_visits_count(spark):
    kinds = dict(spawn_yr="int", slot="long", n_dets="long", min_det="timestamp_ntz", max_det="timestamp_ntz", duration="double",
                 travel_time="double", mark_date="date", rel_date="date", length="double")

    def visits(rows):
        from tagflow.schemas import VISIT_COLUMNS
        df = spark.createDataFrame(rows, "tag_code string, slot long")
        return df.selectExpr(*[c if c in df.columns else f"cast(null as {kinds.get(c, 'string')}) as {c}" for c in VISIT_COLUMNS])

    got = visit_changes(visits([("a", 1), ("b", 1), ("c", 1)]), visits([("a", 1), ("b", 1), ("b", 1), ("d", 1)])).collect()
    assert {(r.tag_code, r.change, r.visits_before, r.visits_after) for r in got} == {("b", "changed", 1, 2), ("c", "removed", 1, 0), ("d", "added", 0, 1)}


def test_unlisted_antennas_and_the_tags_only_they_saw(spark):
    antennas = spark.createDataFrame([("SFG", "A1", "SFG"), ("SFG", "A2", "SFG")], "site_code string, antenna_id string, node string")
    # t1 was read by a listed antenna too, t2 only in another season; one read landed twice, the later copy at a listed antenna.
    rows = [(1, 2024, "t1", "SFG", "C9", 1), (2, 2024, "t1", "SFG", "A1", 1), (3, 2024, "t2", "SFG", "C9", 1), (3, 2024, "t2", "SFG", "A1", 2),
            (4, 2025, "t2", "SFG", "A2", 1), (5, 2024, "t2", "SFG", "C9", 1), (6, 2024, "t1", "TRP", "1", 1), (7, 2024, None, "TRP", "1", 1),
            (8, 2024, "t3", "SFG", "c9", 1)]
    reads = spark.createDataFrame([(*r[:5], dt.datetime(2024, 6, r[0]), r[5], dt.datetime(2024, 7, r[5])) for r in rows],
                                  "obs_id long, spawn_year int, tag_code string, site_code string, antenna_id string, obs_time timestamp_ntz, "
                                  "extract_id long, landed_at timestamp")
    got = {tuple(r) for r in antenna_audit.audit_antennas(reads, antennas).collect()}
    day = [dt.datetime(2024, 6, d) for d in range(1, 10)]
    assert got == {(2024, "SFG", "C9", True, 3, 2, 1, day[0], day[4]), (2024, "TRP", "1", False, 1, 1, 1, day[5], day[5]),
                   (2024, "SFG", "c9", True, 1, 1, 1, day[7], day[7])}
    assert antenna_audit.audit_antennas(reads.where("antenna_id like 'A_'"), antennas).count() == 0


def test_snapshot_jobs_compute_only_what_changed_and_write_visits_once(spark, tmp_path, monkeypatch):
    times = [(2025, dt.datetime(2025, 7, 1)), (2026, dt.datetime(2026, 7, 1)), (2026, dt.datetime(2026, 8, 1))]
    rows = [dict(obs_id=k, species="Chinook", spawn_year=year, tag_code="A", site_code="SFG", antenna_id="1", obs_time=t,
                 event_type_name="Observation", extract_id=k, landed_at=t) for k, (year, t) in enumerate(times)]
    reads = spark.createDataFrame([tuple(r.get(f.name) for f in TAG_READS.fields) for r in rows], TAG_READS)
    reads.write.parquet(f"{tmp_path}/tag_reads.parquet")
    spark.createDataFrame([("SFG", "1", "SFG")], SITE_ANTENNAS).write.parquet(f"{tmp_path}/site_antennas.parquet")
    seasons = []

    def ingest(landed, antennas):
        seasons.append({r.spawn_year for r in landed.select("spawn_year").distinct().collect()})
        return ingest_visits(landed, antennas)

    monkeypatch.setattr(sources, "ingest_visits", ingest)
    monkeypatch.setattr(Inputs, "_ingested", None)  # visits are written to the snapshot, not set aside first
    (change,) = sources.compare_snapshots(spark, str(tmp_path)).collect()
    assert (change.spawn_yr, change.change, change.visits_before, change.visits_after) == (2026, "changed", 1, 1)
    assert seasons == [{2025, 2026}, {2026}]
    assert sources.publish_snapshot(spark, str(tmp_path)).first().n_visits == 2
