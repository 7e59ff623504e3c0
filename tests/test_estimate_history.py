"""The estimate by landing day: against reports on truncated reads, and as a stream in odd orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators.estimate_history import estimate_history
from tagflow.plans import estimates
from tagflow.plans.inputs import Inputs
from tagflow.schemas import TAG_READS
from tagflow.session import new_work_dir
from tagflow.sources.tables import read_table
from tagflow.streaming.estimate_history import published_history, stream_estimate_history

REPORT = ["node", "rel_group", "n_tags", "eff_pct", "est_tags", "n_tags_exp", "tot_est"]


def rows(df):
    return sorted((tuple(r) for r in df.select("as_of", *REPORT).collect()), key=str)


def test_each_day_equals_a_report_on_what_had_landed(spark, sf001):
    history = estimates.estimate_history(spark, sf001).collect()
    days = sorted({r.as_of for r in history})
    for day in (days[len(days) // 3], days[-1]):
        inputs = Inputs(spark, sf001)
        inputs.__dict__["reads"] = inputs.table("tag_reads").where(F.to_date("landed_at") <= F.lit(day))
        expected = sorted(tuple(r) for r in inputs.adult_report.select(*REPORT).collect())
        assert sorted(tuple(r[c] for c in REPORT) for r in history if r.as_of == day) == expected


def read(obs_id, tag, site, seen, landed, extract=1, rear="W", rel_site="LGRLDR", length=700.0):
    when = dt.datetime(2026, 6, 1) + dt.timedelta(days=seen)
    arrived = dt.datetime(2026, 6, 1, 23, 59, 59, tzinfo=dt.timezone.utc) + dt.timedelta(days=landed)
    values = {"obs_id": obs_id, "species": "Chinook", "spawn_year": 2026, "tag_code": tag, "site_code": site, "antenna_id": "01", "obs_time": when,
              "event_type_name": "Observation", "mark_site": "LGRLDR", "mark_rear_type_name": rear, "rel_site": rel_site, "length": length,
              "rel_date": dt.date(2026, 5, 1), "extract_id": extract, "landed_at": arrived}
    return tuple(values.get(f.name) for f in TAG_READS)


def test_late_reads_change_the_days_since_they_landed(spark):
    """A tag first read as wild; an earlier read that lands on day 5 shows a fish of no group."""
    reads = spark.createDataFrame([
        read(1, "A", "SFG", 1, 1), read(2, "A", "ZEN", 2, 1), read(1, "A", "ZEN", 1, 3, extract=9),
        read(3, "B", "SFG", 2, 2), read(4, "B", "ZEN", 3, 4), read(5, "C", "ZEN", 3, 4),
        read(6, "A", "GRA", 0, 5, rear="H"), read(7, None, "SFG", 0, 7)], TAG_READS)
    antennas = spark.createDataFrame([("SFG", "01", "SFG"), ("ZEN", "01", "ZEN_D"), ("GRA", "01", "GRA")], "site_code string, antenna_id string, node string")
    paths = spark.createDataFrame([("GRA", ["GRA"]), ("SFG", ["GRA", "SFG"]), ("ZEN_D", ["GRA", "SFG", "ZEN_D"])], "node string, path array<string>")
    sheet = spark.createDataFrame([], "tag string, brood_year int, release_site_code string, ocean_age int, sby_c string, expansion double")
    groups = spark.createDataFrame([], "rel_group string, rel_year int, ral_exp_rate double")
    got = {(r.as_of.day, r.node): (r.n_tags, r.eff_pct) for r in estimate_history(reads, antennas, paths, sheet, groups).collect()}
    expected = {(2, "SFG"): (1, 100.0), (2, "ZEN_D"): (1, None), (3, "SFG"): (2, 100.0), (3, "ZEN_D"): (1, None), (4, "SFG"): (2, 100.0), (4, "ZEN_D"): (1, None)}
    expected |= {(5, "SFG"): (2, 67.0), (5, "ZEN_D"): (3, None)} | {(day, node): value for day in (6, 8) for node, value in (("SFG", (1, 67.0)), ("ZEN_D", (2, None)))}
    assert got == expected


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 0, 1]])
def test_stream_gives_the_same_record_in_any_order_and_after_a_stop(spark, sf0001, order):
    reads = read_table(spark, sf0001, "tag_reads").where(F.col("spawn_year") >= config.CURRENT_SEASON - 1)
    landing, work = new_work_dir(spark, "landing"), new_work_dir(spark, "history")

    def estimate(season_reads):
        return estimates.estimate_history(spark, sf0001, season_reads)

    for step, part in enumerate(order):  # the stream stops after each file and goes on from its checkpoint
        reads.where(F.col("extract_id") % 3 == part).coalesce(1).write.parquet(f"{landing}/{step}")
        last = stream_estimate_history(spark, f"{landing}/*/", work, estimate)
        so_far = read_table(spark, sf0001, "tag_reads").where((F.col("extract_id") % 3).isin(order[: step + 1]))
        assert rows(last) == rows(estimate(so_far.where((F.col("species") == "Chinook") & (F.col("spawn_year") == config.CURRENT_SEASON))))
    assert rows(last) == rows(estimates.estimate_history(spark, sf0001)) == rows(stream_estimate_history(spark, f"{landing}/*/", work, estimate))
    assert published_history(spark, work, 0) is not None and published_history(spark, work, 99) is None
