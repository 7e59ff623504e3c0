"""End-of-season forecasts built from the estimates and the typical run curve."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import align_calendar, round_half_even, safe_div


def outage_adjustment(spark: SparkSession, outages: DataFrame,
                      tag_rates: Mapping[str, float] = config.OUTAGE_TAG_RATES) -> DataFrame:
    """Fish missed while an array was down: missed tags divided by the group's tag rate.

    Overlapping reports of one outage count each day once; a day's tags are the
    largest rate reported for it. Groups without a tag rate get NULL missed fish.
    """
    keys = ["spawn_yr", "node", "rel_group"]
    days = (outages.select(*keys, "tags_per_day",
                           F.explode(F.sequence("start_date", "end_date")).alias("day"))
            .groupBy(*keys, "day").agg(F.max("tags_per_day").alias("_tpd")))
    per = days.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.coalesce(F.sum("_tpd"), F.lit(0.0)).cast("double").alias("tags"))
    rates = spark.createDataFrame([(k, float(v)) for k, v in tag_rates.items()], "rel_group string, _rate double")
    return (per.join(F.broadcast(rates), "rel_group", "left")
            .withColumn("missed", round_half_even(safe_div("tags", "_rate")).cast("long"))
            .select(*keys, "days", "tags", "missed"))


def mean_passage_date(mean_curve: DataFrame, p: float = 0.75) -> DataFrame:
    """First day on which the typical run curve reaches share ``p``, per group and array."""
    return mean_curve.groupBy("rel_group", "node").agg(
        F.min(F.when(F.col("cdf") >= F.lit(p), F.col("julian"))).alias("julian_p"))


def season_projection(report: DataFrame, missed: DataFrame, mean_curve: DataFrame,
                      season: int = config.CURRENT_SEASON, as_of=config.AS_OF_DATE) -> DataFrame:
    """Final season total per group and array: (estimate so far + missed fish) / share of run passed.

    The share is the typical curve at the latest day on or before ``as_of``.
    """
    day = align_calendar(F.lit(as_of))
    share = (mean_curve.where(F.col("julian") <= day)
             .groupBy("rel_group", "node").agg(F.max_by("cdf", "julian").alias("share")))
    m = (missed.where(F.col("spawn_yr") == season)
         .groupBy("rel_group", "node").agg(F.sum("missed").alias("_missed")))
    return (
        report.select("rel_group", "node", F.col("tot_est").alias("est"))
        .join(m, ["rel_group", "node"], "left")
        .join(share, ["rel_group", "node"], "left")
        .withColumn("missed", F.coalesce(F.col("_missed"), F.lit(0)).cast("long"))
        .withColumn("projected", round_half_even(safe_div(F.col("est") + F.col("missed"), F.col("share"))).cast("long"))
        .select("rel_group", "node", "est", "missed", "share", "projected")
    )


def conversion_and_totals(report: DataFrame, downstream: str = "SFG", upstream: str = "KRS_D") -> DataFrame:
    """Fish at the downstream and upstream array per group, their ratio, and an all-groups row."""
    per = report.groupBy("rel_group").agg(
        F.coalesce(F.sum(F.when(F.col("node") == downstream, F.col("tot_est"))), F.lit(0)).cast("long").alias("sfg"),
        F.coalesce(F.sum(F.when(F.col("node") == upstream, F.col("tot_est"))), F.lit(0)).cast("long").alias("krs"),
    )
    total = per.agg(F.lit("All").alias("rel_group"),
                    F.coalesce(F.sum("sfg"), F.lit(0)).cast("long").alias("sfg"),
                    F.coalesce(F.sum("krs"), F.lit(0)).cast("long").alias("krs"))
    return per.unionByName(total).withColumn("conversion", safe_div("krs", "sfg"))


def projection_backtest(cdf: DataFrame, current_season: int = config.CURRENT_SEASON) -> DataFrame:
    """How far forecasts of past seasons would have been off, per group, array and day of the run.

    ``cdf`` is the run curve of every season. Each past season with arrivals is forecast from its
    arrivals so far and the mean curve of the other seasons; the ratio is forecast to actual total.
    Days before any arrival of the others give no forecast.
    """
    series = Window.partitionBy("rel_group", "node", "spawn_yr")
    past = cdf.where(F.col("spawn_yr") != current_season).withColumn("total", F.max("csum").over(series))
    season = F.when(F.col("total") > 0, F.struct("spawn_yr", "csum", "total", "cdf"))
    days = past.groupBy("rel_group", "node", "julian").agg(F.sort_array(F.collect_list(season)).alias("seasons"))  # one entry per season

    def ratio(own: Column) -> Column:
        others = F.transform(F.filter("seasons", lambda s: s["spawn_yr"] != own["spawn_yr"]), lambda s: s["cdf"])
        share = F.aggregate(others, F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size(others), F.lit(0))
        return own["csum"] / F.nullif(share, F.lit(0.0)) / own["total"]

    each = days.withColumn("ratio", F.explode_outer(F.transform("seasons", ratio)))
    return each.groupBy("rel_group", "node", "julian").agg(
        F.count("ratio").alias("n_seasons"), F.avg("ratio").alias("mean_ratio"), F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"))
