"""Jobs over reads and visits: node labels, compression, marks, first detections, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators import antenna_audit, branches, detections, efficiency, histories, network, outages
from tagflow.plans.inputs import Inputs
from tagflow.session import new_work_dir, stored
from tagflow.sources import tag_history


def map_reads_to_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw read with the node of its site and antenna."""
    i = Inputs(spark, tables_dir)
    return detections.map_reads_to_nodes(i.reads, i.antennas).select(
        "obs_id", "extract_id", "site_code", "antenna_id", "node")


def compress_detections(spark: SparkSession, tables_dir: str, max_minutes: float | None = None) -> DataFrame:
    """Visits of every tag, species and season (no basin filter, no recoding)."""
    i = Inputs(spark, tables_dir)
    return detections.compress_detections(detections.clean_reads(i.reads, i.antennas), max_minutes=max_minutes)


def first_mark_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mark record per species, season and tag from its first read."""
    return Inputs(spark, tables_dir).marks


def tags_seen_at(spark: SparkSession, tables_dir: str, nodes=config.TIMING_NODES) -> DataFrame:
    """Full visit history of every tag seen at any listed node."""
    i = Inputs(spark, tables_dir)
    visits = stored(detections.compress_detections(detections.clean_reads(i.reads, i.antennas)), "all-visits")
    return detections.tags_seen_at(visits, nodes).select("species", "spawn_yr", "tag_code", "slot", "node")


def distinct_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct species, season, tag and node combinations of the stored visits."""
    return detections.distinct_tags(Inputs(spark, tables_dir).visits)


def first_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One earliest visit per season, tag and node of the species."""
    return detections.first_detection(Inputs(spark, tables_dir).species_visits)


def first_detection_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visits tied for earliest per season, tag and node of the species."""
    v = Inputs(spark, tables_dir).species_visits
    return detections.first_detection_ties(v).select("spawn_yr", "tag_code", "node", "slot", "min_det")


def filter_group_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest visits per group, dropping any group with an unknown time."""
    v = Inputs(spark, tables_dir).species_visits
    return (detections.first_detection_ties(v, drop_groups_with_null=True)
            .select("spawn_yr", "tag_code", "node", "slot", "min_det"))


def expand_site_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node-level edges of the river network."""
    return Inputs(spark, tables_dir).node_edges


def node_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-to-node path and depth of every network node."""
    return Inputs(spark, tables_dir).paths


def movement_direction(spark: SparkSession, tables_dir: str, max_obs_date=config.AS_OF_DATE) -> DataFrame:
    """Direction of travel of each visit and the visits on each fish's final path."""
    i = Inputs(spark, tables_dir)
    return network.movement_direction(i.visits, i.paths, max_obs_date=max_obs_date).select(
        "species", "spawn_yr", "tag_code", "slot", "node", "min_det", "direction", "keep")


def node_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection efficiency of each array this season."""
    return Inputs(spark, tables_dir).efficiency.select("node", "tags_above", "tags_both", "eff_est", "eff_se")


def node_efficiency_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection efficiency of each array in every season."""
    return Inputs(spark, tables_dir).efficiency_by_season


def capture_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 detection history per tag and season over the estimated arrays."""
    return histories.capture_histories(Inputs(spark, tables_dir).species_visits)


def conditional_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, the share of upstream-seen tags also seen at SFG and at KRS."""
    return histories.conditional_detection(capture_histories(spark, tables_dir))


def pooled_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditional detection pooled over seasons per site."""
    return histories.pooled_detection(conditional_detection(spark, tables_dir))


def size_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dam-tagged fish at the KRS arrays this season, split into jacks and adults by length."""
    return histories.size_class_counts(Inputs(spark, tables_dir).season_visits)


def mark_date_histogram(spark: SparkSession, tables_dir: str, node: str = "KRS_D", bins: int = 30) -> DataFrame:
    """Histogram of tagging dates of wild dam-tagged fish seen at a node this season."""
    return histories.mark_date_histogram(Inputs(spark, tables_dir).season_visits, node=node, bins=bins)


def detect_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent days of every array, the tags that passed meanwhile, and whether they are on the outage sheet."""
    i = Inputs(spark, tables_dir)
    return outages.detect_outages(i.reads, i.antennas, i.paths, i.outages)


def compile_tag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fish's visits from marking on, with direction of travel and its final path."""
    i = Inputs(spark, tables_dir)
    events, unusable = tag_history.history_events(i.table("tag_history"))
    unusable.write.parquet(new_work_dir(spark, "unusable-history"))
    return detections.life_histories(events, i.antennas, i.paths)


def audit_antennas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Antennas with reads that the antenna map does not list, and the tags that only they saw at their site."""
    i = Inputs(spark, tables_dir)
    return antenna_audit.audit_antennas(i.reads, i.antennas)


def branch_passage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each release group's dam fish that reached each node, and each node's detection rate, per season."""
    i = Inputs(spark, tables_dir)
    return branches.branch_passage(branches.detection_counts(i.species_reads, i.antennas, i.paths))
