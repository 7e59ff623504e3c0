"""Intervals of the estimate against resampling the tags of a small season one by one."""

from __future__ import annotations

import numpy as np
import pytest

from tagflow.operators import expansion, intervals

PATHS = [("GRA", ["GRA"]), ("SFG", ["GRA", "SFG"]), ("KRS_D", ["GRA", "SFG", "KRS_D"]), ("KRS_U", ["GRA", "SFG", "KRS_D", "KRS_U"]),
         ("STR", ["GRA", "SFG", "KRS_D", "KRS_U", "STR"]), ("ZEN_D", ["GRA", "SFG", "ZEN_D"])]


@pytest.fixture(scope="module")
def season():
    """Nodes of each of 90 tags, and the fish that some of them stand for."""
    rng = np.random.default_rng(4)
    nodes, fish = {}, {}
    for i in range(90):
        tag = f"t{i}"
        up = rng.choice(["SFG", "KRS_D", "KRS_U", "STR", "ZEN_D"])
        path = dict(PATHS)[up]
        nodes[tag] = {n for n in path if n == up or rng.random() < 0.6}
        if i % 3:
            group, rate = ("LGRLDR", 5.0) if i % 2 else ("McCall - Integrated", float(i % 7) * 3.1)
            fish[tag] = {(n, group): rate for n in nodes[tag] & {"SFG", "KRS_D", "ZEN_D"}}
    return nodes, fish


def plain_resamples(nodes, fish, n_resamples):
    tags = sorted(nodes)
    above = {n: np.array([any(n in p[:-1] for s, p in PATHS if s in nodes[t]) for t in tags]) for n in ("SFG", "KRS_D", "ZEN_D")}
    at = {n: np.array([n in nodes[t] for t in tags]) for n in above}
    cells = sorted({cell for f in fish.values() for cell in f})
    worth = {cell: np.array([fish.get(t, {}).get(cell, 0.0) for t in tags]) for cell in cells}
    drawn = np.random.default_rng(9).integers(len(tags), size=(n_resamples, len(tags)))
    drawn = np.concatenate([np.arange(len(tags))[None, :], drawn])
    with np.errstate(divide="ignore", invalid="ignore"):
        return {c: worth[c][drawn].sum(1) / ((above[c[0]] & at[c[0]])[drawn].sum(1) / above[c[0]][drawn].sum(1)) for c in cells}


def test_bounds_enclose_the_middle_of_plain_resamples(spark, season, monkeypatch):
    monkeypatch.setattr(intervals, "KINDS_PER_TASK", 7)
    nodes, fish = season
    visits = spark.createDataFrame([(t, n) for t, seen in nodes.items() for n in seen for _ in range(2)], "tag_code string, node string")
    rates = spark.createDataFrame([(t, *cell, rate) for t, f in fish.items() for cell, rate in f.items()], "tag_code string, node string, rel_group string, fish double")
    paths = spark.createDataFrame(PATHS, "node string, path array<string>")
    got = {(r.node, r.rel_group): r for r in intervals.escapement_intervals(visits, paths, rates).collect()}
    plain = plain_resamples(nodes, fish, 20_000)
    assert set(got) == set(plain) and {n for n, _ in plain} == {"SFG", "KRS_D", "ZEN_D"}
    for cell, (estimate, *resamples) in plain.items():
        row = got[cell]
        if cell[0] == "ZEN_D":  # nothing lies above it, so it has no efficiency
            assert (row.estimate, row.lower, row.upper) == (None, None, None)
            continue
        values = np.array(resamples)
        values = values[np.isfinite(values)]
        assert row.estimate == pytest.approx(estimate)
        assert (values <= row.lower + 1e-9).mean() >= 0.005 and (values < row.lower - 1e-9).mean() <= 0.05
        assert (values <= row.upper + 1e-9).mean() >= 0.95 and (values < row.upper - 1e-9).mean() <= 0.995


def test_parts_of_a_resample_fit_together(spark, season, monkeypatch):
    monkeypatch.setattr(intervals, "KINDS_PER_TASK", 3)
    rows = [([("SFG", i % 2 == 0)], [("SFG", f"g{i}", 1.0)], i + 1, i * 7919) for i in range(20)]
    kinds = spark.createDataFrame(rows, "seen array<struct<node:string,hit:boolean>>, fish array<struct<node:string,rel_group:string,fish:double>>, n_tags long, code long")
    totals = intervals.resampled_totals(kinds, 30, seed=2).toPandas()
    for _, one in totals.groupby("resample"):
        assert one[one.rel_group.isna()].total.sum() == 210 and one[one.rel_group.notna()].total.sum() == 210


def test_fish_of_a_tag_with_two_rates_and_of_one_without(spark):
    visit = "tag_code string, node string, rel_site string, flags string, mark_rear_type_name string, length double, rel_date date, mark_site string"
    visits = spark.createDataFrame([(t, "SFG", "KNOXB", "AI", "H", None, None, "MCCA") for t in ("two", "none", "jack")], visit)
    sheet = spark.createDataFrame([("two", 2, 3.0), ("two", 3, 4.5), ("two", 3, 4.5), ("none", 2, None), ("jack", 1, 9.0)], "tag string, ocean_age int, expansion double").selectExpr(
        "*", "2020 as brood_year", "'KNOXB' as release_site_code", "'RAL' as sby_c")
    groups = spark.createDataFrame([], "rel_group string, rel_year int, ral_exp_rate double")
    got = {r.tag_code: (r.node, r.rel_group, r.fish) for r in expansion.adult_rates(visits, sheet, groups).collect()}
    assert got == {"two": ("SFG", "McCall - Integrated", 7.5), "none": ("SFG", "McCall - Integrated", 0.0)}
