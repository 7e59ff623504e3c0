"""The season's adult estimate as it stood at the end of every day on which reads landed.

Estimating anew for each day would read the season once per day. Instead every tag is followed through the few
days on which something new about it landed: the nodes that have seen it only become more, and its marks change only
when an earlier read of it lands. That gives days on which a tag enters or leaves a stratum, then days on which a
stratum's expanded fish change, and their sums over time are the estimates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import round_half_even, safe_div
from tagflow.operators.detections import clean_reads, recoded
from tagflow.operators.expansion import STRATUM, escapement, expanded_marks, join_group_rates, reported_adults, resolve_rate
from tagflow.schemas import MARK_COLUMNS
from tagflow.session import stored

ROLLUP = ("rel_group", "rel_year", "ocean_age", "node")


def landing_day() -> Column:
    """The UTC date of ``landed_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86_400).cast("int"))


def _seen_from(first_reads: DataFrame, basin_nodes: Sequence[str]) -> DataFrame:
    """The day from which each tag counts at each node: both it and the basin have seen it by then."""
    seen = first_reads.groupBy("tag_code", "node").agg(F.min("day").alias("seen"))
    basin = seen.where(F.col("node").isin(list(basin_nodes))).groupBy("tag_code").agg(F.min("seen").alias("basin"))
    return seen.join(basin, "tag_code").select("tag_code", "node", F.greatest("seen", "basin").alias("since"))


def _mark_versions(first_reads: DataFrame) -> DataFrame:
    """The marks of each tag's first read, with the days from and until which that read is the first."""
    by_day = first_reads.groupBy("tag_code", "day").agg(F.min("first").alias("first"))
    days = Window.partitionBy("tag_code").orderBy("day")
    known = by_day.select("tag_code", "day", F.min("first").over(days).alias("first"))
    known = known.withColumn("before", F.lag("first").over(days)).where(~F.col("first").eqNullSafe(F.col("before")))
    return known.select("tag_code", F.col("day").alias("valid_from"), F.lead("day").over(days).alias("valid_until"),
                        *[F.col(f"first.{c}").alias(c) for c in MARK_COLUMNS])


def _over_days(changes: DataFrame, keys: Sequence[str], values: Sequence[str], days: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Running totals of ``changes`` on each of ``days``, from a key's first change on."""
    w = Window.partitionBy(*keys).orderBy("day")
    totals = changes.groupBy(*keys, "day").agg(*[F.sum(v).alias(v) for v in values]).select(
        *keys, "day", *[F.sum(v).over(w).alias(v) for v in values], F.lead("day").over(w).alias("next"))
    totals = totals.select(*keys, *values, F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), F.lit(last_day)))).alias("as_of"))
    return totals.join(days.select(F.col("day").alias("as_of")), "as_of", "left_semi")


def _stratum_changes(since: DataFrame, marks: DataFrame, tag_rates: DataFrame, group_rates: DataFrame) -> DataFrame:
    """By how much the tags and expanded fish of each rollup row change, on the days on which they do."""
    counted = expanded_marks(marks, tag_rates).join(since, "tag_code").withColumn("start", F.greatest("since", "valid_from"))
    counted = counted.where("valid_until is null or start < valid_until").select("tag_code", *STRATUM, "start", "valid_until").distinct()
    moves = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("n")), F.struct(F.col("valid_until").alias("day"), F.lit(-1).alias("n")))
    changes = counted.select(*STRATUM, F.inline(moves)).where("day is not null").groupBy(*STRATUM, "day").agg(F.sum("n").alias("change")).where("change != 0")
    n_tags = F.sum("change").over(Window.partitionBy(*STRATUM).orderBy("day"))
    rate, _ = resolve_rate()
    rated = join_group_rates(changes.withColumn("n_tags", n_tags), group_rates).withColumn("rate", rate)

    def fish(n: Column) -> Column:
        return F.coalesce(round_half_even(n * F.col("rate")).cast("long"), F.lit(0))

    return rated.select(*ROLLUP, "day", F.col("change").alias("n_tags"),
                        (fish(F.col("n_tags")) - fish(F.col("n_tags") - F.col("change"))).alias("n_tags_exp"))


def _efficiency_changes(since: DataFrame, paths: DataFrame, nodes: Sequence[str]) -> DataFrame:
    """By how many the tags above each node, and those of them that it saw, grow on each day."""
    above = since.join(paths.select("node", "path"), "node").select(
        "tag_code", "since", F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("node"))
    above = above.where(F.col("node").isin(list(nodes))).groupBy("tag_code", "node").agg(F.min("since").alias("above"))
    both = above.join(since, ["tag_code", "node"], "left").withColumn("both", F.when(F.col("since").isNotNull(), F.greatest("above", "since")))
    moves = F.array(F.struct(F.col("above").alias("day"), F.lit(1).alias("tags_above"), F.lit(0).alias("tags_both")),
                    F.struct(F.col("both").alias("day"), F.lit(0).alias("tags_above"), F.lit(1).alias("tags_both")))
    return both.select("node", F.inline(moves)).where("day is not null")


def estimate_history(reads: DataFrame, antennas: DataFrame, paths: DataFrame, tag_rates: DataFrame, group_rates: DataFrame,
                     nodes: Sequence[str] = config.REPORT_NODES) -> DataFrame:
    """The adult report for every landing day of ``reads``, which are those of one species and season.

    One row per ``as_of``, node and release group, with the columns of the report: what it would have been with only the
    rows that had landed by the end of that day. Days on which the report is empty have no rows. Repeated rows change nothing.
    """
    days = stored(reads.select(landing_day().alias("day")).distinct(), "landing-days")
    last_day = days.agg(F.max("day")).first()[0]
    first = F.min(F.struct("obs_time", "obs_id", *MARK_COLUMNS)).alias("first")
    first_reads = stored(clean_reads(reads, antennas).groupBy("tag_code", recoded(config.STR_RECODE).alias("node"), landing_day().alias("day"))
                         .agg(first), "first-reads-by-day")
    since = stored(_seen_from(first_reads, config.BASIN_NODES), "seen-since")
    reported = since.where(F.col("node").isin(list(nodes)))
    strata = _stratum_changes(reported, _mark_versions(first_reads), tag_rates, group_rates)
    rollup = _over_days(strata, ROLLUP, ("n_tags", "n_tags_exp"), days, last_day).where("n_tags > 0")
    seen = _over_days(_efficiency_changes(since, paths, nodes), ("node",), ("tags_above", "tags_both"), days, last_day)
    efficiency = seen.select("as_of", "node", safe_div("tags_both", "tags_above").alias("eff_est"))
    return reported_adults(escapement(rollup, efficiency, by=("as_of",)), nodes, by=("as_of",))
