"""Shared, lazily built inputs of the jobs: raw tables, visits, network, rates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators import detections, efficiency, expansion, network
from tagflow.session import stored
from tagflow.sources.rate_sheets import HATCHERY_SHEET_TYPES, TAG_SHEET_TYPES, read_sheet
from tagflow.sources.tables import read_table, table_path


class Inputs:
    """The input tables of one folder and the intermediate tables most jobs share.

    Nothing is computed when an attribute is first used except the network, whose
    validation runs eagerly on the small edge sheet; every other attribute is a lazy
    DataFrame plan over the whole input.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, species: str = config.SPECIES,
                 season: int = config.CURRENT_SEASON, visits: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.species = species
        self.season = season
        if visits is not None:
            # Visits read from a store instead of being derived from the reads.
            self.__dict__["visits"] = visits

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def reads(self) -> DataFrame:
        return self.table("tag_reads")

    @cached_property
    def antennas(self) -> DataFrame:
        return self.table("site_antennas")

    @cached_property
    def site_edges(self) -> DataFrame:
        return self.table("site_edges")

    @cached_property
    def tag_rates(self) -> DataFrame:
        return read_sheet(self.spark, table_path(self.tables_dir, "tag_rates"), TAG_SHEET_TYPES)

    @cached_property
    def hatchery_releases(self) -> DataFrame:
        return read_sheet(self.spark, table_path(self.tables_dir, "hatchery_releases"), HATCHERY_SHEET_TYPES)

    @cached_property
    def outages(self) -> DataFrame:
        return self.table("array_outages")

    @cached_property
    def species_reads(self) -> DataFrame:
        return self.reads.where(F.col("species") == self.species)

    @cached_property
    def season_reads(self) -> DataFrame:
        return self.species_reads.where(F.col("spawn_year") == self.season)

    def _ingested(self, reads: DataFrame) -> DataFrame:
        """Visits of ``reads``, written once: jobs use them several times (efficiency, expansion)."""
        return stored(detections.ingest_visits(reads, self.antennas), "visits")

    @cached_property
    def visits(self) -> DataFrame:
        """Enriched basin visits, all species and seasons."""
        return self._ingested(self.reads)

    @cached_property
    def species_visits(self) -> DataFrame:
        """Visits of the species; only its reads are ingested, unless all visits are there already."""
        if "visits" in self.__dict__:
            return self.visits.where(F.col("species") == self.species)
        return self._ingested(self.species_reads)

    @cached_property
    def season_visits(self) -> DataFrame:
        """Visits of the season; only its reads are ingested, unless its visits are there already."""
        if {"visits", "species_visits"} & self.__dict__.keys():
            return self.species_visits.where(F.col("spawn_yr") == self.season)
        return self._ingested(self.season_reads)

    @cached_property
    def marks(self) -> DataFrame:
        """First-read mark record per tag and season, from the raw reads."""
        return detections.first_mark_per_tag(self.reads)

    @cached_property
    def season_marks(self) -> DataFrame:
        return detections.first_mark_per_tag(self.season_reads)

    @cached_property
    def node_edges(self) -> DataFrame:
        return network.expand_site_edges(self.site_edges, self.antennas)

    @cached_property
    def paths(self) -> DataFrame:
        return network.node_paths(self.node_edges)

    @cached_property
    def group_rates(self) -> DataFrame:
        return expansion.group_mark_rates(self.hatchery_releases)

    @cached_property
    def efficiency(self) -> DataFrame:
        """Efficiency of this season's arrays (all tags of the season, classified or not)."""
        return efficiency.node_efficiency(self.season_visits, self.paths, by=())

    @cached_property
    def efficiency_by_season(self) -> DataFrame:
        return efficiency.node_efficiency(self.species_visits, self.paths, by=("spawn_yr",))

    @cached_property
    def expanded(self) -> DataFrame:
        return expansion.expand_by_mark_rate(self.season_visits, self.tag_rates, self.group_rates)

    @cached_property
    def rollup(self) -> DataFrame:
        return expansion.rollup_expanded_tags(self.expanded)

    @cached_property
    def escapement(self) -> DataFrame:
        return expansion.escapement(self.rollup, self.efficiency)

    @cached_property
    def adult_report(self) -> DataFrame:
        return expansion.adult_escapement_report(self.escapement)
