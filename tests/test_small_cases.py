"""Small worked cases of single rules: edges, odd text, time zones, sheets and late extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow.functions.classify import age_class_pooled
from tagflow.functions.columns import strict_sum
from tagflow.operators import expansion, histories, timing
from tagflow.session import new_work_dir
from tagflow.sources import exports, observations, rate_sheets, tag_history
from tagflow.streaming.land_reads import merge_reads

VISITS = ("spawn_yr int, tag_code string, node string, min_det timestamp_ntz, max_det timestamp_ntz, rel_site string, flags string, "
          "mark_rear_type_name string, length double, rel_date date, mark_site string, mark_date date")


def _visit(tag, node, day=1, rel_site="LGRLDR", flags=None, rear="W", length=700.0, mark_site="LGRLDR", mark_date=None, year=2023, rel=2023):
    t = dt.datetime(year, 6, 1) + dt.timedelta(days=day)
    return year, tag, node, t, t, rel_site, flags, rear, length, dt.date(rel, 5, 1), mark_site, mark_date


def test_a_day_on_a_bin_edge_falls_in_the_bin_it_opens(spark):
    first = dt.date(2023, 5, 1)
    rows = [_visit(f"T{d}", "KRS_D", mark_date=first + dt.timedelta(days=d)) for d in (0, 23, 46)]
    got = {r.bin: r.n_tags for r in histories.mark_date_histogram(spark.createDataFrame(rows, VISITS)).collect()}
    assert {b: n for b, n in got.items() if n} == {1: 1, 16: 1, 30: 1}
    same = spark.createDataFrame([_visit("A", "KRS_D", mark_date=first), _visit("B", "KRS_D", mark_date=first)], VISITS)
    assert {r.bin: r.n_tags for r in histories.mark_date_histogram(same).collect() if r.n_tags} == {30: 2}


def test_a_tag_of_white_space_is_blank(spark):
    rows = spark.createDataFrame([("\t",), (" \n",), ("3DD.1",)], "tag_code string").select(
        observations.failure_reason("tag_code", F.lit("t"), F.lit("s")).alias("r"))
    assert [r.r for r in rows.collect()] == ["blank tag_code", "blank tag_code", None]


def test_sheet_headers_decimals_and_missing_columns(spark):
    sheet = spark.createDataFrame([("T1", "2019.0", "LGR", "2", "RAL", "3.5"), ("T2", "2019.5", "LGR", "x", None, None)],
                                  ["Tag", "Brood Year", "Release Site Code", "OceanAge", "sby_c", "EXPANSION"])
    got = rate_sheets.typed(rate_sheets.normalise_headers(sheet), rate_sheets.TAG_SHEET_TYPES)
    assert [tuple(r) for r in got.collect()] == [("T1", 2019, "LGR", 2, "RAL", 3.5), ("T2", None, "LGR", None, None, None)]
    with pytest.raises(rate_sheets.SheetError, match="expansion"):
        rate_sheets.typed(rate_sheets.normalise_headers(sheet.drop("EXPANSION")), rate_sheets.TAG_SHEET_TYPES)


def test_history_ids_tell_shifted_nulls_apart_in_any_time_zone(spark):
    path = new_work_dir(spark, "history")
    headers = ["Tag Code", "Mark Site Code Value", "Release Site Code Value", "Event Date Time Value"]
    # 02:30 on the day when clocks in many zones jump from 02:00 to 03:00.
    time = "03/10/2024 02:30:00 AM"
    rows = [("T", "A", None, time), ("T", None, "A", time), ("T", None, "A", time)]
    spark.createDataFrame(rows, " string, ".join(f"`{h}`" for h in headers) + " string").write.option("header", True).csv(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/Boise"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            got = tag_history.scan_tag_history(spark, path, 2024).collect()
            assert {r.obs_time for r in got} == {dt.datetime(2024, 3, 10, 2, 30)}
            assert sorted(sum(r.obs_id == o.obs_id for o in got) for r in got) == [1, 2, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merged_reads_keep_the_first_landed_copy(spark):
    table = new_work_dir(spark, "merged")
    columns = ("obs_id long, species string, spawn_yr int, tag_code string, site_code string, antenna_id string, obs_time timestamp_ntz, "
               "event_type_name string, extract_id long, landed_at timestamp")

    def read(obs_id, extract, tag):
        day = dt.datetime(2026, 6, extract)
        return obs_id, "Chinook", 2026, tag, "SFG", "A1", day, "Observation", extract, day

    batches = [[read(1, 5, "late"), read(20_000_000, 5, "far")], [read(1, 2, "first"), read(2, 2, "new")], [read(1, 5, "late")]]
    for batch, n in zip(batches, (2, 3, 3), strict=True):
        merge_reads(spark, spark.createDataFrame(batch, columns), table)
        assert spark.read.parquet(table).count() == n
    assert {r.obs_id: r.tag_code for r in spark.read.parquet(table).collect()} == {1: "first", 2: "new", 20_000_000: "far"}


def test_estimate_chain_on_worked_numbers(spark):
    # 3 wild dam-tagged adults at KRS_D (5.56 fish each), 2 hatchery adults with a tag rate of 10.25 and one without a rate.
    hatchery = dict(rel_site="KNOXB", flags="AI", rear="H", mark_site="MCCA", rel=2021)
    rows = [_visit(f"W{k}", "KRS_D") for k in range(3)] + [_visit(f"H{k}", "KRS_D", **hatchery) for k in range(3)]
    rates = spark.createDataFrame([("H0", 2019, "KNOXB", 2, "RAL", 10.25), ("H1", 2019, "KNOXB", 2, "RAL", 10.25), ("H2", 2019, "KNOXB", 2, None, None)],
                                  "tag string, brood_year int, release_site_code string, ocean_age int, sby_c string, expansion double")
    groups = spark.createDataFrame([], "rel_group string, rel_year int, ral_exp_rate double")
    expanded = expansion.expand_by_mark_rate(spark.createDataFrame(rows, VISITS), rates, groups)
    by = {(r.rel_group.split(" - ")[0], r.sby_c): (r.n_tags, r.n_tags_exp) for r in expanded.collect()}
    trap = 1 / expansion.config.LGR_TRAP_RATE
    dam = expansion.config.LGRLDR_GROUP.split(" - ")[0]
    assert by == {(dam, None): (3, round(3 * trap)), ("McCall", "RAL"): (2, 20), ("McCall", None): (1, None)}
    efficiency = spark.createDataFrame([("KRS_D", 0.8)], "node string, eff_est double")
    totals = expansion.escapement(expansion.rollup_expanded_tags(expanded), efficiency)
    report = {r.rel_group.split(" - ")[0]: r for r in expansion.adult_escapement_report(totals).collect()}
    assert report["McCall"].n_tags == 3 and report["McCall"].n_tags_exp == 20 and report["McCall"].tot_est == 25
    assert report["McCall"].eff_pct == 80.0 and {r.est_tags for r in report.values()} == {4}


def test_strict_sum_and_pooled_ages(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, 3.0), (2, 4.0)], "k int, v double")
    assert {r.k: r.s for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()} == {1: None, 2: 7.0}
    ages = spark.createDataFrame([("LGR - NOR", 1), ("McCall - Integrated", 1), ("McCall - Integrated", 2)], "rel_group string, ocean_age int")
    got = [r.a for r in ages.select(age_class_pooled().alias("a")).collect()]
    assert got[1:] == ["Jacks", "Adults"] and got[0] not in ("Jacks", "Adults")


def test_exported_tables_are_stamped_and_counted(spark):
    stamp = dt.datetime(2026, 8, 20, 20, 0)
    root = new_work_dir(spark, "results")
    got = exports.export_results(spark, {"a": spark.range(3), "b": spark.range(0)}, root, F.lit(stamp).cast("timestamp"))
    assert {tuple(r) for r in got.collect()} == {("a", 3), ("b", 0)}
    assert {r.update_dttm for r in spark.read.parquet(f"{root}/a").collect()} == {stamp}


def test_travel_time_starts_at_the_last_visit_to_the_dam(spark):
    rows = [_visit("A", "GRA", 0), _visit("A", "GRA", 3), _visit("A", "SFG", 10), _visit("A", "SFG", 4.5), _visit("A", "GRA", 20),
            _visit("B", "GRA", 0), _visit("B", "SFG", 5), _visit("C", "SFG", 5), _visit("D", "GRA", 9), _visit("D", "SFG", 5)]
    (row,) = timing.travel_from_dam(spark.createDataFrame(rows, VISITS)).collect()
    assert (row.node, row.n_tags, row.p10, row.p50, row.p90) == ("SFG", 2, 1.5, 1.5, 5.0)
