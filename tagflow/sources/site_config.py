"""Site configuration: the antenna-to-node map and the site network, validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators.network import named, validate_tree
from tagflow.schemas import SITE_ANTENNAS, SITE_EDGES


class ConfigError(ValueError):
    """The site configuration breaks a rule the estimate depends on."""


def check_antennas(antennas: DataFrame) -> None:
    """Raise when a (site, antenna) pair appears more than once."""
    keys = antennas.groupBy(F.concat_ws("/", "site_code", "antenna_id").alias("key")).count().where("count > 1")
    if not keys.isEmpty():
        raise ConfigError("antenna keys repeat: " + named(keys, "key"))


def check_site_network(edges: DataFrame) -> str:
    """Raise unless the site edges form one tree (one parent per child, one root, no cycle)."""
    return validate_tree(edges)


def scan_site_config(spark: SparkSession, antennas_path: str, edges_path: str) -> tuple[DataFrame, DataFrame]:
    """Load and validate the antenna map and site edges; returns both tables."""
    antennas = spark.read.schema(SITE_ANTENNAS).parquet(antennas_path)
    edges = spark.read.schema(SITE_EDGES).parquet(edges_path)
    check_antennas(antennas)
    check_site_network(edges)
    return antennas, edges
