"""Sources and sinks: read back what was written and check what must stay untouched."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tagflow.operators.detections import ingest_visits
from tagflow.sources import exports, observations, rate_sheets, snapshots, store
from tagflow.sources.site_config import ConfigError, check_antennas
from tagflow.sources.tables import read_table


def _tree_digest(root: str, skip: str | None = None) -> dict[str, str]:
    out = {}
    for base, _, files in os.walk(root):
        if skip and skip in base:
            continue
        for f in files:
            p = os.path.join(base, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, root)] = hashlib.md5(fh.read()).hexdigest()
    return out


@pytest.fixture(scope="module")
def small(spark, sf0001):
    reads = read_table(spark, sf0001, "tag_reads")
    antennas = read_table(spark, sf0001, "site_antennas")
    return reads, antennas, ingest_visits(reads, antennas)


def test_refresh_replaces_only_listed_seasons(spark, small, tmp_path):
    reads, antennas, visits = small
    root = str(tmp_path / "store")
    store.write_seasons(visits, root)
    before = _tree_digest(root, skip="spawn_yr=2026")
    store.refresh_seasons(spark, reads, antennas, root, [2026])
    assert _tree_digest(root, skip="spawn_yr=2026") == before
    got = store.scan_seasons(spark, root)
    assert got.exceptAll(visits).count() == 0 and visits.exceptAll(got).count() == 0
    store.refresh_seasons(spark, reads, antennas, root, [2026])
    again = store.scan_seasons(spark, root)
    assert again.exceptAll(visits).count() == 0 and visits.exceptAll(again).count() == 0
    assert _tree_digest(root, skip="spawn_yr=2026") == before


def test_refresh_removes_season_with_empty_result(spark, small, tmp_path):
    reads, antennas, visits = small
    root = str(tmp_path / "store")
    store.write_seasons(visits, root)
    no_2026 = reads.where(F.col("spawn_year") != 2026)
    store.refresh_seasons(spark, no_2026, antennas, root, [2026])
    got = store.scan_seasons(spark, root)
    assert got.where("spawn_yr = 2026").count() == 0
    assert got.count() == visits.where("spawn_yr != 2026").count()


def test_scan_seasons_merges_columns(spark, small, tmp_path):
    _, _, visits = small
    root = str(tmp_path / "store")
    store.write_seasons(visits.where("spawn_yr = 2025"), root)
    old = visits.where("spawn_yr = 2024").drop("flags")
    old.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("species", "spawn_yr").parquet(root)
    got = store.scan_seasons(spark, root)
    assert got.where("spawn_yr = 2024 AND flags IS NOT NULL").count() == 0
    assert got.count() == visits.where("spawn_yr IN (2024, 2025)").count()


def test_snapshot_publish_is_write_once(spark, small, tmp_path):
    _, _, visits = small
    root = str(tmp_path / "snaps")
    first = snapshots.publish_snapshot(spark, visits.where("spawn_yr < 2026"), root,
                                       local_time=dt.datetime(2026, 8, 19, 9, 0, 0))
    entry = snapshots.publish_snapshot(spark, visits, root).first()
    assert entry.snapshot_id == "20260820_140000"
    assert entry.n_visits == visits.count()
    again = snapshots.publish_snapshot(spark, visits.limit(3), root).first()
    assert again.n_visits == visits.count()
    assert snapshots.read_manifest(spark, root).count() == 2
    latest = snapshots.scan_latest_snapshot(spark, root)
    assert latest.count() == visits.count()
    assert latest.select("snapshot_id").distinct().collect()[0][0] == "20260820_140000"
    older = snapshots.scan_latest_snapshot(spark, root, first.first().snapshot_id)
    assert older.count() == visits.where("spawn_yr < 2026").count()
    with open(os.path.join(root, "LATEST")) as fh:
        assert fh.read().strip() == "20260820_140000"


def test_snapshot_time_is_boise_wall_clock(spark):
    row = snapshots.snapshot_time(spark).first()
    spark_utc = spark.sql("SELECT TIMESTAMP '2026-08-20 20:00:00 UTC' AS t").first().t
    assert row.update_dttm == spark_utc


def test_quarantine_keeps_failing_rows_with_reason(spark, tmp_path):
    from tagflow.schemas import TAG_READS
    rows = []
    for obs_id, tag, t, site in [(1, "3DD.1", dt.datetime(2026, 6, 1), "SFG"), (2, "  ", dt.datetime(2026, 6, 1), "SFG"),
                                 (3, None, dt.datetime(2026, 6, 1), "SFG"), (4, "3DD.2", None, "SFG"),
                                 (5, "3DD.3", dt.datetime(2026, 6, 1), None), (1, "3DD.1", dt.datetime(2026, 6, 1), "SFG")]:
        rec = {f.name: None for f in TAG_READS.fields}
        rec.update(obs_id=obs_id, species="Chinook", spawn_year=2026, tag_code=tag, obs_time=t, site_code=site,
                   antenna_id="A1", event_type_name="Observation", extract_id=1, landed_at=dt.datetime(2026, 6, 2))
        rows.append(tuple(rec[f.name] for f in TAG_READS.fields))
    src = str(tmp_path / "reads")
    spark.createDataFrame(rows, TAG_READS).write.parquet(src)
    qdir = str(tmp_path / "quarantine")
    valid = observations.scan_observations(spark, src, quarantine_dir=qdir)
    assert sorted(r.obs_id for r in valid.collect()) == [1, 1]
    reasons = {r.obs_id: r.reason for r in spark.read.parquet(qdir).collect()}
    assert reasons == {2: "blank tag_code", 3: "missing tag_code", 4: "missing obs_time", 5: "missing site_code"}


def test_rate_sheet_headers_and_types(spark, tmp_path):
    path = str(tmp_path / "sheet")
    spark.createDataFrame([("3DD.1", "2019", "KNOXB", "2", "RAL", "43.2"), (None, "2019", "X", "1", None, "1"),
                           ("3DD.2", "n/a", "KNOXB", "x", "RTR", "1")],
                          ["Tag", "Brood Year", "Release Site Code", "OceanAge", "SBY C", "Expansion"]).write.parquet(path)
    hpath = str(tmp_path / "hatch")
    spark.createDataFrame([("McCall (Int)", "2020", "1", "2")],
                          ["Hatchery", "Migr Year", "PIT Release RAL", "Hatch Release"]).write.parquet(hpath)
    tags, hatch = rate_sheets.scan_rate_sheet(spark, path, hpath)
    assert tags.columns == ["tag", "brood_year", "release_site_code", "ocean_age", "sby_c", "exp_rate"]
    got = {r.tag: r for r in tags.collect()}
    assert sorted(got) == ["3DD.1", "3DD.2"]
    assert (got["3DD.1"].brood_year, got["3DD.1"].exp_rate) == (2019, 43.2)
    assert got["3DD.2"].brood_year is None and got["3DD.2"].ocean_age is None
    assert hatch.first().migr_year == 2020


def test_repeated_antenna_keys_are_rejected(spark):
    antennas = spark.createDataFrame([("S", "1", "A"), ("S", "1", "B")], "site_code string, antenna_id string, node string")
    with pytest.raises(ConfigError, match="S/1"):
        check_antennas(antennas)


def test_tag_list_is_bare_text(spark, small, tmp_path):
    reads, _, _ = small
    path = str(tmp_path / "tags")
    back = exports.export_tag_list(spark, exports.marked_tag_codes(reads), path)
    lines = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            with open(os.path.join(path, f)) as fh:
                lines += fh.read().splitlines()
    assert len(lines) == len(set(lines)) == back.count() > 0
    assert all(line.startswith("3") and '"' not in line for line in lines)


def test_season_manifest_lists_every_season(spark, sf0001):
    reads = read_table(spark, sf0001, "tag_reads")
    got = store.season_manifest(reads, "/store/root/", current_season=2026, refresh=[2025, 2026])
    counts = {(r.species, r.spawn_year): r["count"]
              for r in reads.groupBy("species", "spawn_year").count().collect() if r.species and r.spawn_year}
    first = {}
    for sp, yr in counts:
        first[sp] = min(first.get(sp, yr), yr)
    want = sorted((sp, yr, counts.get((sp, yr), 0), f"/store/root/species={sp}/spawn_yr={yr}", yr >= 2025)
                  for sp, y0 in first.items() for yr in range(y0, 2027))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_tag_history_scan_reads_headers_and_text_dates(spark, tmp_path):
    from tagflow.sources.tag_history import scan_tag_history

    # Made-up export lines for the test; headers in another case and spacing.
    path = tmp_path / "cth.csv"
    path.write_text(
        "TAG CODE,Mark Species Name,Event Site Code Value,antenna id,Event Date Time Value,Event Type Name,"
        "Mark Site Code Value,Mark Date MMDDYYYY,Mark Length MM,Mark Flags,Other Column\n"
        "3D9.1C2D3E4F5A,Chinook,SFG,A1,08/14/2026 01:05:09 PM,Observation,LGRLDR,06/30/2026,612.5,AD AI ,x\n"
        "3D9.1C2D3E4F5A,Chinook,SFG,A1,08/14/2026 01:05:09 PM,Observation,LGRLDR,06/30/2026,612.5,AD AI ,x\n"
        "3D9.1C2D3E4F5B,Chinook,KRS,01,not a time,Observation,,,,,y\n"
    )
    got = scan_tag_history(spark, str(path), spawn_year=2026).orderBy("tag_code").collect()
    assert [r.spawn_year for r in got] == [2026, 2026, 2026]
    first = got[0]
    assert first.obs_time == dt.datetime(2026, 8, 14, 13, 5, 9)
    assert first.mark_date == dt.date(2026, 6, 30) and first.length == 612.5 and first.flags == "AD AI "
    assert got[0].obs_id == got[1].obs_id
    assert got[2].obs_time is None and got[2].mark_site is None and got[2].rel_site is None
