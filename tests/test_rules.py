"""Classification, rounding and rate rules, including the order-sensitive cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagflow.functions.classify import age_class, detailed_release_group, ocean_age_from_length, origin, release_group
from tagflow.functions.columns import round_half_even, sum_or_zero
from tagflow.operators import expansion


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_round_half_even(spark):
    got = _eval(spark, [(0.5,), (1.5,), (2.5,), (3.5,), (-2.5,), (2.6,)], "x double", round_half_even("x"))
    assert got == [0.0, 2.0, 2.0, 4.0, -2.0, 3.0]


@pytest.mark.parametrize("rel_site,flags,rear,expected", [
    ("KNOXB", "AD AI", "H", "McCall - Integrated"),   # both clips: the AI rule comes first
    ("KNOXB", "AI AD", "H", "McCall - Integrated"),
    ("KNOXB", "AD  CW ", "H", "McCall - Segregated"),
    ("KNOXB", None, "W", None),                        # NULL flags never match
    ("LGRLDR", None, "W", "LGRLDR"),
    ("LGRLDR", "CW", "H", "LGRLDR"),
    ("LGRLDR", "cw", "H", None),                       # matching is case-sensitive
    ("LGRLDR", "AD", None, None),
    ("SFKTRP", "AI", "W", None),
    (None, "AI", "W", None),
])
def test_release_group(spark, rel_site, flags, rear, expected):
    got = _eval(spark, [(rel_site, flags, rear)], "rel_site string, flags string, mark_rear_type_name string",
                release_group())
    assert got == [expected]


def test_detailed_groups_and_origin(spark):
    rows = [("LGRLDR", "W", "CW", "LGRLDR"), ("LGRLDR", "H", "CW", "LGRLDR"), ("KNOXB", "W", None, "MCCA"),
            ("SFKTRP", "W", None, "SFKTRP"), ("MCCA", "H", "AD", "MCCA"), ("LGRLDR", None, None, "LGRLDR")]
    schema = "rel_site string, mark_rear_type_name string, flags string, mark_site string"
    assert _eval(spark, rows, schema, detailed_release_group()) == [
        "LGR - NOR", "LGR - HOR", "KNOXB - NOR", "SFKTRP - NOR", None, None]
    assert _eval(spark, rows, schema, origin()) == ["Natural", None, None, None, "Segregated", None]


def test_origin_any_flag_is_integrated(spark):
    rows = [("MCCA", "RF", "H"), ("MCCA", "", "H"), ("MCCA", None, "H"), ("LGRLDR", None, "U")]
    got = _eval(spark, rows, "mark_site string, flags string, mark_rear_type_name string", origin())
    assert got == ["Integrated", "Integrated", None, "Natural"]


def test_ocean_age_and_age_class(spark):
    rows = [("LGRLDR", 579.9, 3), ("LGRLDR", 580.0, None), ("LGRLDR", 815.0, 1), ("LGRLDR", None, 2),
            ("KNOXB", 500.0, 4), ("KNOXB", 900.0, None)]
    schema = "rel_site string, length double, ocean_age int"
    ages = _eval(spark, rows, schema, ocean_age_from_length())
    assert ages == [1, 2, 3, 2, 4, None]
    classes = _eval(spark, [(a,) for a in ages], "ocean_age int", age_class())
    assert classes == ["Jacks", "Adults", "Adults", "Adults", "Adults", None]


def test_group_mark_rates_guard_division(spark):
    rows = [("McCall (Int)", 2020, 68048.0, 475000.0), ("McCall (Int)", 2020, 68048.0, 475000.0),
            ("McCall (Seg)", 2013, 63111.0, 0.0), ("McCall  (Seg)", 2019, 1500.0, 90000.0),
            ("McCall (Seg)", 2017, None, 128000.0), ("Granite Bar", 2020, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "hatchery string, migr_year int, pit_release_ral double, hatch_release double")
    got = [tuple(r) for r in expansion.group_mark_rates(df).select("rel_group", "rel_year", "ral_exp_rate").collect()]
    assert got[0] == got[1] == ("McCall - Integrated", 2020, 1 / (68048.0 / 475000.0))
    assert got[2] == ("McCall - Segregated", 2013, None)
    assert got[3][0] == "McCall  (Seg)"
    assert got[4][2] is None and len(got) == 5


def test_sum_or_zero_of_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "k int, v bigint")
    got = dict((r.k, r.s) for r in df.groupBy("k").agg(sum_or_zero("v").alias("s")).collect())
    assert got == {1: 0, 2: 3}


# Strata of the 2023 single-array report: (rel_year, group, sby_c, rate, n_tags, estimate).
GOLDEN_STRATA = [
    (2020, "Integrated", "RAL", 6.710924, 1, 7), (2020, "Integrated", "RTR", 1.0, 1, 1),
    (2020, "Segregated", "RAL", 50.028692, 1, 50), (2021, "Integrated", "RAL", 6.995739, 56, 392),
    (2021, "Integrated", "RTR", 1.0, 24, 24), (2021, "Segregated", "RAL", 50.761811, 50, 2538),
    (2021, "Segregated", "RTR", 1.0, 28, 28), (2022, "Integrated", "RAL", 8.312441, 12, 100),
    (2022, "Integrated", "RTR", 1.0, 3, 3), (2022, "Integrated", None, None, 4, None),
    (2022, "Segregated", "RAL", 39.299292, 10, 393), (2022, "Segregated", "RTR", 1.0, 5, 5),
    (2022, "Segregated", None, None, 1, None), (2023, "NOR", None, 5.555556, 154, 856),
]


def test_golden_report_arithmetic(spark):
    df = spark.createDataFrame(GOLDEN_STRATA, "rel_year int, grp string, sby_c string, rate double, n_tags int, est int")
    df = df.withColumn("n_tags_exp", round_half_even(F.col("n_tags") * F.col("rate")).cast("long"))
    assert all(r.n_tags_exp == r.est for r in df.collect())
    totals = {r.grp: (r.n, r.e) for r in df.groupBy("grp").agg(F.sum("n_tags").alias("n"),
                                                              sum_or_zero("n_tags_exp").alias("e")).collect()}
    assert totals == {"Integrated": (101, 527), "NOR": (154, 856), "Segregated": (95, 3014)}
    # rounding once at the end would give 526, not the published 527
    once = df.where(F.col("grp") == "Integrated").agg(F.sum(F.col("n_tags") * F.col("rate"))).first()[0]
    assert round(once) == 526
