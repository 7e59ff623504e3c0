"""Jobs of the in-season escapement estimate and its older variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.functions.classify import detailed_release_group, origin
from tagflow.operators import expansion, intervals
from tagflow.operators import estimate_history as history
from tagflow.operators.detections import first_mark_per_tag
from tagflow.plans.inputs import Inputs


def classify_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release group, release year, ocean age and age class of this season's tags."""
    i = Inputs(spark, tables_dir)
    return expansion.classify_marks(i.season_marks, i.tag_rates).select(
        "tag_code", "mark_site", "rel_group", "rel_year", "ocean_age", "age_class", "sby_c", "exp_rate")


def assign_release_group_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older, finer release group of every mark record of the species."""
    i = Inputs(spark, tables_dir)
    marks = first_mark_per_tag(i.species_reads, ("rel_site", "flags", "mark_rear_type_name"))
    return marks.select("spawn_yr", "tag_code", detailed_release_group().alias("rel_group"))


def assign_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older origin label (segregated, integrated, natural) of every mark record of the species."""
    i = Inputs(spark, tables_dir)
    marks = first_mark_per_tag(i.species_reads, ("mark_site", "flags", "mark_rear_type_name"))
    return marks.select("spawn_yr", "tag_code", origin().alias("origin"))


def group_mark_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback expansion rate per hatchery release group and year."""
    return Inputs(spark, tables_dir).group_rates


def tag_expansion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and rate source of each classified tag of this season."""
    i = Inputs(spark, tables_dir)
    classified = expansion.classify_marks(i.season_marks, i.tag_rates)
    return expansion.tag_expansion_rates(classified, i.group_rates)


def resolve_subsampled_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older rate rule with dam sampling fractions, for this season's marks."""
    i = Inputs(spark, tables_dir)
    return expansion.resolve_subsampled_rate(i.season_marks, i.tag_rates, i.group_rates)


def validate_tag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags listed more than once on the rate sheet."""
    return expansion.validate_tag_rates(Inputs(spark, tables_dir).tag_rates)


def expand_by_mark_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This season's tags per stratum and array, expanded to fish by mark rate."""
    return Inputs(spark, tables_dir).expanded


def rollup_expanded_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded strata summed to release group, year, ocean age and array."""
    return Inputs(spark, tables_dir).rollup


def escapement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fish past each downstream or single array, adjusted for detection efficiency."""
    return Inputs(spark, tables_dir).escapement


def adult_escapement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline table: adults of each release group past the reported arrays this season."""
    return Inputs(spark, tables_dir).adult_report


def escapement_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each adult estimate of the headline table, unrounded, with its 95 percent interval."""
    i = Inputs(spark, tables_dir)
    fish = expansion.adult_rates(i.season_visits, i.tag_rates, i.group_rates)
    return intervals.escapement_intervals(i.season_visits, i.paths, fish)


def estimate_history(spark: SparkSession, tables_dir: str, season_reads: DataFrame | None = None) -> DataFrame:
    """The headline table as it stood at the end of every day on which reads of the season landed.

    ``season_reads`` are the season's reads so far, by default those of the tables.
    """
    i = Inputs(spark, tables_dir)
    reads = i.season_reads if season_reads is None else season_reads
    return history.estimate_history(reads, i.antennas, i.paths, i.tag_rates, i.group_rates)


def tag_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratum detail of all ages at the reported arrays, before efficiency."""
    return expansion.tag_detail_report(Inputs(spark, tables_dir).expanded)


def single_node_report(spark: SparkSession, tables_dir: str, node: str = "KRS_D") -> DataFrame:
    """Group totals at one array with short group labels."""
    return expansion.single_node_report(Inputs(spark, tables_dir).rollup, node)


def escapement_all_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The escapement estimate of every stored season, each with its own efficiency."""
    i = Inputs(spark, tables_dir)
    by = ("spawn_yr",)
    expanded = expansion.expand_by_mark_rate(i.species_visits, i.tag_rates, i.group_rates, by=by)
    rollup = expansion.rollup_expanded_tags(expanded, by=by)
    return expansion.escapement(rollup, i.efficiency_by_season, by=by)


def count_tags_two_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older two-stage tag counts at the mainstem arrays for this season."""
    i = Inputs(spark, tables_dir)
    return expansion.count_tags_two_stage(i.season_visits, i.tag_rates)


def escapement_subsampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older season estimator with dam subsampling rates and pooled ages."""
    i = Inputs(spark, tables_dir)
    return expansion.escapement_subsampled(i.season_visits, i.tag_rates, i.group_rates, i.efficiency)
