"""Reads to visits: compared with a plain row-by-row version, including forced time slicing."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagflow.operators import detections as D
from tagflow.schemas import TAG_READS
from tagflow.sources.tables import read_table
from tests import brute
from tests.compare import rows_of

VISIT_COLS = ["species", "spawn_yr", "tag_code", "node", "event_type_name", "slot", "n_dets", "min_det", "max_det",
              "duration", "travel_time"]


def _pandas_tables(folder):
    reads = pd.read_parquet(os.path.join(folder, "tag_reads.parquet"))
    reads["landed_at"] = reads["landed_at"].dt.tz_convert("UTC")
    return reads, pd.read_parquet(os.path.join(folder, "site_antennas.parquet"))


@pytest.mark.parametrize("folder,slice_days", [("sf0.001", 1.0), ("sf0.001", 0.01), ("sf0.001", 400.0),
                                               ("odd", 1.0), ("odd", 0.1)])
def test_ingest_matches_row_by_row(spark, data_root, folder, slice_days):
    path = os.path.join(data_root, folder)
    reads, antennas = _pandas_tables(path)
    expected = brute.ingest(reads, antennas)
    got = D.ingest_visits(read_table(spark, path, "tag_reads"), read_table(spark, path, "site_antennas"),
                          slice_days=slice_days)
    cols = VISIT_COLS + ["mark_site", "flags", "length"]
    assert rows_of([r.asDict() for r in got.collect()], cols) == rows_of(
        expected.astype(object).where(expected.notna(), None).to_dict("records"), cols)


def test_gap_limit_splits_long_stays(spark, sf0001):
    reads, antennas = _pandas_tables(sf0001)
    expected = brute.compress(brute.clean(reads, antennas), max_minutes=60)
    got = D.compress_detections(D.clean_reads(read_table(spark, sf0001, "tag_reads"),
                                              read_table(spark, sf0001, "site_antennas")),
                                max_minutes=60, slice_days=0.02)
    assert rows_of([r.asDict() for r in got.collect()], VISIT_COLS) == rows_of(
        expected.astype(object).where(expected.notna(), None).to_dict("records"), VISIT_COLS)


def _reads(spark, rows):
    base = dict(species="Chinook", spawn_year=2026, site_code="SFG", antenna_id="A1", event_type_name="Observation",
                trans_status=None, file_id=None, mark_site="LGRLDR", mark_date=None, mark_rear_type_name="W",
                rel_site="LGRLDR", rel_date=None, length=700.0, flags=None, extract_id=1,
                landed_at=dt.datetime(2026, 9, 1))
    data = []
    for r in rows:
        rec = dict(base, **r)
        data.append(tuple(rec.get(f.name) for f in TAG_READS.fields))
    return spark.createDataFrame(data, TAG_READS)


def test_small_worked_example(spark):
    t0 = dt.datetime(2026, 6, 1, 8, 0)
    antennas = spark.createDataFrame([("SFG", "A1", "SFG"), ("KRS", "A1", "KRS_D")], "site_code string, antenna_id string, node string")
    reads = _reads(spark, [
        dict(obs_id=1, tag_code="T1", obs_time=t0),
        dict(obs_id=2, tag_code="T1", obs_time=t0 + dt.timedelta(hours=5)),
        # the same read landed again later, with other mark values: the first landing wins
        dict(obs_id=2, tag_code="T1", obs_time=t0 + dt.timedelta(hours=5), extract_id=9,
             landed_at=dt.datetime(2026, 9, 9), flags="AD"),
        dict(obs_id=3, tag_code="T1", obs_time=t0 + dt.timedelta(days=2), site_code="KRS"),
        dict(obs_id=4, tag_code="T1", obs_time=t0 + dt.timedelta(days=3)),
        dict(obs_id=5, tag_code=None, obs_time=t0),
        dict(obs_id=6, tag_code="T2", obs_time=None),
        # an antenna missing from the map keeps its site code as node
        dict(obs_id=7, tag_code="T3", obs_time=t0, site_code="XYZ", antenna_id="Q"),
    ])
    got = {(r.tag_code, r.slot): r for r in D.ingest_visits(reads, antennas).collect()}
    assert sorted(got) == [("T1", 1), ("T1", 2), ("T1", 3)]
    v1, v2, v3 = got[("T1", 1)], got[("T1", 2)], got[("T1", 3)]
    assert (v1.node, v1.n_dets, v1.duration, v1.travel_time) == ("SFG", 2, 5 / 24, None)
    assert (v2.node, v2.n_dets, v2.travel_time) == ("KRS_D", 1, 2 - 5 / 24)
    assert (v3.node, v3.travel_time) == ("SFG", 1.0)
    assert v1.flags is None and v3.mark_site == "LGRLDR"


def test_first_mark_ignores_later_reads(spark):
    t0 = dt.datetime(2026, 6, 1, 8, 0)
    reads = _reads(spark, [
        dict(obs_id=10, tag_code="T1", obs_time=t0 + dt.timedelta(hours=1), flags="CW"),
        dict(obs_id=11, tag_code="T1", obs_time=t0, flags="AI"),
    ])
    (mark,) = D.first_mark_per_tag(reads).collect()
    assert mark.flags == "AI"


def test_first_detection_breaks_ties_by_slot(spark):
    t = dt.datetime(2026, 6, 1)
    visits = spark.createDataFrame(
        [(2026, "T", "SFG", 3, t), (2026, "T", "SFG", 2, t), (2026, "T", "SFG", 1, None)],
        "spawn_yr int, tag_code string, node string, slot bigint, min_det timestamp_ntz")
    (row,) = D.first_detection(visits).collect()
    assert (row.slot, row.min_det) == (2, t)
    ties = sorted(r.slot for r in D.first_detection_ties(visits).collect())
    assert ties == [2, 3]
    assert D.first_detection_ties(visits, drop_groups_with_null=True).count() == 0


def _scans(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_ingest_reads_the_reads_once(spark, sf0001):
    # Marks and basin membership come from the sequencing pass, so its plan holds one scan of the reads (the
    # antenna sheet is the other scan), and what follows starts from the partial visits that it wrote.
    reads = read_table(spark, sf0001, "tag_reads")
    antennas = read_table(spark, sf0001, "site_antennas")
    parts = D.partial_visits(D.clean_reads(reads, antennas), None, 1.0, D.MARK_COLUMNS, {"basin": F.col("node") == "SFG"})
    assert len(_scans(parts, "tag_reads")) == 1
    assert not _scans(D.ingest_visits(reads, antennas), "tag_reads")


def test_whole_reads_are_shuffled_by_tag_only(spark, sf0001, monkeypatch):
    plans, store = {}, D.stored

    def seen(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(D, "stored", seen)
    D.ingest_visits(read_table(spark, sf0001, "tag_reads"), read_table(spark, sf0001, "site_antennas"))
    assert "hashpartitioning(species" in plans["partial-visits"] and "hashpartitioning(obs_id" not in plans["partial-visits"]


def test_visits_are_put_together_with_one_shuffle_of_slices(spark, sf0001, monkeypatch):
    plans, store = [], D.stored

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(D, "stored", seen)
    D.ingest_visits(read_table(spark, sf0001, "tag_reads"), read_table(spark, sf0001, "site_antennas"))
    assert plans[-1].count("Exchange hashpartitioning(") == 1 and "HashAggregate(keys=[species" in plans[-1]


def test_copies_that_name_another_tag_or_time_count_once(spark):
    t, later = dt.datetime(2026, 6, 1, 8), dt.datetime(2026, 9, 9)
    antennas = spark.createDataFrame([("SFG", "A1", "SFG")], "site_code string, antenna_id string, node string")
    reads = _reads(spark, [
        dict(obs_id=1, tag_code="A", obs_time=t, flags="AD"),
        dict(obs_id=1, tag_code="B", obs_time=t, landed_at=later),
        dict(obs_id=2, tag_code="A", obs_time=t - dt.timedelta(minutes=5), landed_at=later, extract_id=3),
        dict(obs_id=2, tag_code="A", obs_time=t + dt.timedelta(minutes=5), landed_at=later, extract_id=2),
        dict(obs_id=3, tag_code="B", obs_time=t, flags="AI", extract_id=None, landed_at=None),
        dict(obs_id=3, tag_code="B", obs_time=t, flags="CW"),
        dict(obs_id=3, tag_code="B", obs_time=t, flags="CW"),
        dict(obs_id=None, tag_code="C", obs_time=t, landed_at=later),
        dict(obs_id=None, tag_code="D", obs_time=t),
    ])
    got = {r.tag_code: (r.n_dets, r.min_det, r.max_det, r.flags) for r in D.ingest_visits(reads, antennas).collect()}
    assert got == {"A": (2, t, t + dt.timedelta(minutes=5), "AD"), "B": (1, t, t, "CW"), "D": (1, t, t, None)}


def test_a_tag_that_alternates_all_day_is_not_gathered(spark, monkeypatch):
    """20,000 reads of one tag within a day, at two arrays in turn: its task gets one row per slice."""
    start = dt.datetime(2026, 6, 1)
    reads = spark.range(20_000).selectExpr(
        "id as obs_id", "'Chinook' as species", "2026 as spawn_yr", "'T' as tag_code", "'Observation' as event_type_name",
        f"timestamp_ntz'{start}' + make_dt_interval(0, 0, 0, id * 4) as obs_time", "if(id % 2 = 0, 'SFG', 'KRS_D') as node")
    gathered, places = [], D._slice_places

    def seen(parts, *args):
        gathered.append(parts.groupBy("_slice").count().agg(F.count("*"), F.max("count")).first())
        return places(parts, *args)

    monkeypatch.setattr(D, "_slice_places", seen)
    visits = D.compress_detections(reads)
    assert tuple(gathered[0]) == (23, 900)
    got = visits.agg(F.count("*"), F.min("slot"), F.max("slot"), F.sum("n_dets"), F.count_distinct("slot"), F.count("travel_time")).first()
    assert tuple(got) == (20_000, 1, 20_000, 20_000, 20_000, 19_999)
    assert visits.where("node != if(slot % 2 = 1, 'SFG', 'KRS_D') or abs(travel_time * 86400 - 4) > 1e-6").isEmpty()


def test_the_first_part_of_a_slice_tells_of_the_whole_slice(spark):
    t = dt.datetime(2026, 7, 1, 8)
    reads = _reads(spark, [dict(obs_id=k, tag_code="A", site_code=site, obs_time=t + dt.timedelta(minutes=k))
                           for k, site in enumerate(["SFG", "KRS", "KRS", "STR"])])
    named = D.valid_reads(reads).withColumn("node", F.col("site_code"))
    rows = D.partial_visits(named, None, 1.0, any_flags={"krs": F.col("node") == "KRS"}).orderBy("_part").collect()
    assert [(r._part, r._parts, r._tail and r._tail.node, r._krs) for r in rows] == [(0, 3, "STR", True), (1, None, None, None), (2, None, None, None)]


def test_marks_hold_the_columns_asked_for(spark):
    reads = _reads(spark, [dict(obs_id=1, tag_code="A", obs_time=dt.datetime(2026, 7, 1), flags="AD")])
    (mark,) = D.first_mark_per_tag(reads, ["flags"]).collect()
    assert mark.asDict() == dict(species="Chinook", spawn_yr=2026, tag_code="A", flags="AD")
