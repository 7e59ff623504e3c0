"""Jobs of run timing, its older variants and the series diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators import smoothing, timing
from tagflow.plans.inputs import Inputs
from tagflow.session import stored


def _arrivals(i: Inputs) -> DataFrame:
    return timing.first_arrivals(timing.timing_fish(i.species_visits))


def typical_run(i: Inputs, nodes: Sequence[str] = config.TIMING_NODES) -> DataFrame:
    """Mean cumulative share per day over past seasons past ``nodes``, from the visits of ``i``."""
    arrivals = timing.first_arrivals(timing.timing_fish(i.species_visits, nodes=nodes))
    grid = timing.complete_grid(timing.daily_counts(arrivals), ["rel_group", "node", "spawn_yr", "julian"])
    return timing.mean_run_curve(timing.run_timing_cdf(grid))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrivals per release group, array, season and day."""
    return timing.daily_counts(_arrivals(Inputs(spark, tables_dir)))


def complete_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals filled with zeros over every observed group, array, season and day."""
    # Written once: the grid and what is made of it use the counts several times.
    counts = stored(daily_counts(spark, tables_dir), "daily-counts")
    return timing.complete_grid(counts, ["rel_group", "node", "spawn_yr", "julian"])


def run_timing_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and cumulative share of the run per group, array and season."""
    return timing.run_timing_cdf(complete_grid(spark, tables_dir))


def mean_run_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cumulative share per day over past seasons."""
    return typical_run(Inputs(spark, tables_dir))


def run_fraction_as_of(spark: SparkSession, tables_dir: str, as_of=config.AS_OF_DATE) -> DataFrame:
    """Mean share of the run past each array by a calendar day, all seasons."""
    return timing.run_fraction_as_of(run_timing_cdf(spark, tables_dir), as_of)


def arrival_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival distribution per season and group, timing arrays pooled."""
    return timing.arrival_ecdf(_arrivals(Inputs(spark, tables_dir)))


def run_timing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past, mean and current run curves as one labelled table."""
    cdf = stored(run_timing_cdf(spark, tables_dir), "run-curves")
    return timing.run_timing_series(cdf, timing.mean_run_curve(cdf))


def _pooled_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.pooled_first_arrivals(Inputs(spark, tables_dir).species_visits)


def run_timing_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older run curves with origins pooled and tied first detections kept."""
    return timing.run_timing_pooled(_pooled_first(spark, tables_dir))


def passage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag count and passage percentiles per array and season."""
    return timing.passage_quantiles(_pooled_first(spark, tables_dir))


def passage_quantiles_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passage percentiles, one row per percentile."""
    return timing.passage_quantiles_long(passage_quantiles(spark, tables_dir))


def complete_grid_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This season's daily first arrivals per array with unseen days left as gaps."""
    return timing.complete_grid_gaps(_pooled_first(spark, tables_dir))


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of each daily series filled by linear interpolation."""
    return timing.interpolate_gaps(complete_grid_gaps(spark, tables_dir))


def difference_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-to-day differences of each interpolated series."""
    return timing.difference_series(interpolate_gaps(spark, tables_dir))


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of each differenced series up to the default maximum lag."""
    return timing.autocorrelation(difference_series(spark, tables_dir))


def smooth_daily_counts(spark: SparkSession, tables_dir: str, season: int = config.CURRENT_SEASON) -> DataFrame:
    """LOESS trend of this season's daily first arrivals per release group and array."""
    counts = daily_counts(spark, tables_dir).where(F.col("spawn_yr") == season)
    # Zeros are filled in over the days observed this season; later days are not known yet.
    return smoothing.smooth_daily_counts(timing.complete_grid(counts, ["rel_group", "node", "spawn_yr", "julian"]))


def travel_from_dam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that fish take from the dam to each detection point, per season and release group."""
    return timing.travel_from_dam(Inputs(spark, tables_dir).species_visits)
