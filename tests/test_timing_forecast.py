"""Run curves, series diagnostics and forecast arithmetic on small hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagflow.operators import forecast, timing
from tagflow.plans import timing as timing_jobs


def _series(spark, values, node="SFG"):
    start = dt.date(2020, 6, 1)
    rows = [(node, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "node string, julian date, n bigint")


def test_interpolate_by_position(spark):
    got = timing.interpolate_gaps(_series(spark, [None, 2, None, None, 8, None])).orderBy("julian")
    assert [r.n_filled for r in got.collect()] == [None, 2.0, 4.0, 6.0, 8.0, None]


def test_difference_and_autocorrelation(spark):
    filled = _series(spark, [0, 2, 4, 6, 3, 1]).withColumnRenamed("n", "n_filled") \
        .withColumn("n_filled", F.col("n_filled").cast("double"))
    diffs = timing.difference_series(filled).orderBy("julian")
    assert [r.d for r in diffs.collect()] == [2.0, 2.0, 2.0, -3.0, -2.0]
    acf = {r.lag: r.r for r in timing.autocorrelation(diffs).collect()}
    assert sorted(acf) == [0, 1, 2, 3, 4]
    assert acf[0] == pytest.approx(1.0)
    assert acf[1] == pytest.approx(0.312903, abs=1e-6)


def test_autocorrelation_of_constant_series_is_null(spark):
    diffs = _series(spark, [1, 1, 1]).select("node", "julian", F.col("n").cast("double").alias("d"))
    assert all(r.r is None for r in timing.autocorrelation(diffs).collect())


def test_grid_and_cdf(spark):
    counts = spark.createDataFrame(
        [("A", "SFG", 2025, dt.date(2020, 6, 1), 2), ("A", "SFG", 2025, dt.date(2020, 6, 3), 2),
         ("B", "KRS_D", 2026, dt.date(2020, 6, 2), 1)],
        "rel_group string, node string, spawn_yr int, julian date, n bigint")
    grid = timing.complete_grid(counts, ["rel_group", "node", "spawn_yr", "julian"])
    assert grid.count() == 2 * 2 * 2 * 3
    cdf = timing.run_timing_cdf(grid)
    a = [(r.csum, r.cdf) for r in cdf.where("rel_group = 'A' AND node = 'SFG' AND spawn_yr = 2025")
         .orderBy("julian").collect()]
    assert a == [(2, 0.5), (2, 0.5), (4, 1.0)]
    empty = cdf.where("rel_group = 'A' AND node = 'KRS_D'").collect()
    assert empty and all(r.cdf is None for r in empty)
    mean = timing.mean_run_curve(cdf, current_season=2026)
    assert mean.where("cdf IS NOT NULL").count() == 3


def test_timing_cdf_properties(spark, sf001):
    cdf = timing_jobs.run_timing_cdf(spark, sf001)
    bad = cdf.where("cdf < 0 OR cdf > 1").count()
    assert bad == 0
    ends = cdf.groupBy("rel_group", "node", "spawn_yr").agg(F.max_by("cdf", "julian").alias("last"),
                                                           F.sum("n").alias("total"))
    assert ends.where("total > 0 AND abs(last - 1) > 1e-12").count() == 0


def test_outage_days_counted_once(spark):
    rows = [(2023, "KRS_D", "LGRLDR", dt.date(2023, 7, 10), dt.date(2023, 7, 11), 2.0),
            (2023, "KRS_D", "LGRLDR", dt.date(2023, 7, 14), dt.date(2023, 7, 16), 2.0),
            (2023, "KRS_D", "LGRLDR", dt.date(2023, 7, 15), dt.date(2023, 7, 15), None),
            (2023, "KRS_D", "Other", dt.date(2023, 7, 1), dt.date(2023, 7, 1), 4.0)]
    outages = spark.createDataFrame(rows, "spawn_yr int, node string, rel_group string, start_date date, "
                                          "end_date date, tags_per_day double")
    got = {r.rel_group: r for r in forecast.outage_adjustment(spark, outages, {"LGRLDR": 0.18}).collect()}
    assert (got["LGRLDR"].days, got["LGRLDR"].tags, got["LGRLDR"].missed) == (5, 10.0, 56)
    assert got["Other"].missed is None


def test_projection_and_conversion(spark):
    report = spark.createDataFrame([("NOR", "KRS_D", 656), ("NOR", "SFG", 700), ("Int", "SFG", 0)],
                                   "rel_group string, node string, tot_est bigint")
    missed = spark.createDataFrame([(2026, "KRS_D", "NOR", 5, 10.0, 56)],
                                   "spawn_yr int, node string, rel_group string, days bigint, tags double, missed bigint")
    curve = spark.createDataFrame([("NOR", "KRS_D", dt.date(2020, 8, 19), 0.75), ("NOR", "KRS_D", dt.date(2020, 8, 21), 0.9)],
                                  "rel_group string, node string, julian date, cdf double")
    proj = {(r.rel_group, r.node): r for r in forecast.season_projection(report, missed, curve).collect()}
    assert proj[("NOR", "KRS_D")].projected == 949
    assert proj[("NOR", "SFG")].projected is None and proj[("NOR", "SFG")].missed == 0
    conv = {r.rel_group: r for r in forecast.conversion_and_totals(report).collect()}
    assert conv["NOR"].conversion == pytest.approx(656 / 700)
    assert conv["Int"].conversion is None
    assert (conv["All"].sfg, conv["All"].krs) == (700, 656)
    first = forecast.mean_passage_date(curve, 0.8).first()
    assert first.julian_p == dt.date(2020, 8, 21)


def test_loess_reproduces_a_quadratic_and_smooths_noise():
    import numpy as np

    from tagflow.operators.smoothing import loess_fit
    x = np.arange(30, dtype=float)
    y = 2 + 0.5 * x - 0.02 * x ** 2
    assert np.allclose(loess_fit(x, y), y)
    noisy = y + np.where(np.arange(30) % 2 == 0, 1.0, -1.0)
    assert np.abs(loess_fit(x, noisy) - y).max() < 1.0


def test_band_of_the_trend_equals_a_direct_computation():
    import numpy as np

    from tagflow.operators.smoothing import loess_band
    rng = np.random.default_rng(8)
    x = np.sort(rng.choice(60, 24, replace=False)).astype(float)
    y = rng.poisson(5, 24).astype(float)
    hat = []  # each row by the normal equations of its local fit, over the 18 nearest days
    for x0 in x:
        d = np.abs(x - x0)
        w = np.diag(np.clip(1 - (d / np.sort(d)[17]) ** 3, 0, None) ** 3)
        design = np.column_stack([np.ones(24), x, x**2])
        hat.append(np.array([1, x0, x0**2]) @ np.linalg.solve(design.T @ w @ design, design.T @ w))
    hat = np.array(hat)
    spread = (np.eye(24) - hat) @ (np.eye(24) - hat).T
    sigma = np.sqrt(((y - hat @ y) ** 2).sum() / np.trace(spread))
    fitted, error, lower, upper = loess_band(x, y)
    assert np.allclose(fitted, hat @ y) and np.allclose(error, sigma * np.sqrt(np.diag(hat @ hat.T)))
    assert np.trace(spread) ** 2 / np.trace(spread @ spread) == pytest.approx(19.66, abs=0.5)
    assert np.allclose((upper - fitted) / error, 2.09, atol=0.01) and np.allclose(upper - fitted, fitted - lower)
    assert np.isnan(loess_band(x[:2], y[:2])[1]).all()


def test_exact_points_equal_a_full_sort(spark):
    import random

    from tagflow.operators.timing import exact_points
    rng = random.Random(3)
    rows = [(group, rng.choice([7, 7, 7, rng.randrange(1000)])) for group, n in (("a", 1), ("b", 10), ("c", 997)) for _ in range(n)]
    got = {r.g: (r.n, r.p10, r.p50, r.p90) for r in exact_points(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", (1, 5, 9), 50).collect()}
    expected = {}
    for group in "abc":
        values = sorted(v for g, v in rows if g == group)
        expected[group] = (len(values), *(values[-(-t * len(values) // 10) - 1] for t in (1, 5, 9)))
    assert got == expected


def test_smooth_daily_counts_job(spark, sf001):
    got = timing_jobs.smooth_daily_counts(spark, sf001)
    rows = got.collect()
    assert rows and all(r.fitted is not None for r in rows)
    assert got.columns == ["rel_group", "node", "julian", "n", "fitted", "std_error", "lower", "upper"]
    assert all(r.lower <= r.fitted <= r.upper for r in rows if r.std_error is not None)
