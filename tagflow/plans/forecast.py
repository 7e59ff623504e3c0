"""Jobs of the end-of-season forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow import config
from tagflow.operators import forecast
from tagflow.plans.inputs import Inputs
from tagflow.plans.timing import run_timing_cdf, typical_run


def outage_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fish missed while arrays were down, per season, array and group."""
    return forecast.outage_adjustment(spark, Inputs(spark, tables_dir).outages)


def mean_passage_date(spark: SparkSession, tables_dir: str, p: float = 0.75) -> DataFrame:
    """First day the typical run reaches a share ``p`` at each array."""
    return forecast.mean_passage_date(typical_run(Inputs(spark, tables_dir)), p)


def season_projection(spark: SparkSession, tables_dir: str, as_of=config.AS_OF_DATE) -> DataFrame:
    """Final season total per group and reported array."""
    i = Inputs(spark, tables_dir)
    missed = forecast.outage_adjustment(spark, i.outages)
    curve = typical_run(i)  # ingests all seasons, this one included
    return forecast.season_projection(i.adult_report, missed, curve, season=i.season, as_of=as_of)


def season_projection_all_arrays(spark: SparkSession, tables_dir: str, as_of=config.AS_OF_DATE) -> DataFrame:
    """Final season total per group at all reported arrays, the two on tributaries included."""
    i = Inputs(spark, tables_dir)
    missed = forecast.outage_adjustment(spark, i.outages)
    curve = typical_run(i, config.REPORT_NODES)  # ingests all seasons, this one included
    return forecast.season_projection(i.adult_report, missed, curve, season=i.season, as_of=as_of)


def conversion_and_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion from SFG to KRS_D per group and all groups together."""
    return forecast.conversion_and_totals(Inputs(spark, tables_dir).adult_report)


def projection_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every past season from its arrivals so far, against its actual total."""
    return forecast.projection_backtest(run_timing_cdf(spark, tables_dir))
