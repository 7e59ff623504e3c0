"""Detection efficiency of each array from the tags seen upstream of it.

For a node, ``tags_above`` counts distinct tags with a visit at any strict
descendant and ``tags_both`` those of them also seen at the node;
``eff_est = tags_both / tags_above`` with binomial standard error.

Scale: visits are reduced to distinct (tag, node) pairs, each pair is exploded
to its ancestors (rows x network depth) and the counts are plain aggregates.
Nothing self-joins a tag's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import safe_div


def tags_above(visits: DataFrame, paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every tag at each node that it was seen upstream of; ``hit`` is 1 if the node saw it too, else null."""
    by = list(by)
    tn = visits.select(*by, "tag_code", "node").distinct()
    above = (
        tn.join(paths.select("node", "path"), "node")
        .select(*by, "tag_code", F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("node"))
        .distinct()
    )
    return above.join(tn.withColumn("hit", F.lit(1)), [*by, "tag_code", "node"], "left")


def node_efficiency(visits: DataFrame, paths: DataFrame,
                    nodes: Sequence[str] = config.ESTIMATE_NODES,
                    by: Sequence[str] = ("spawn_yr",)) -> DataFrame:
    """Efficiency per node (and per ``by`` group, e.g. season).

    One row per ``by`` group present in ``visits`` and per listed node that is in
    the network, also when nothing was seen upstream (then the estimate is NULL).
    Visits at nodes outside the network are ignored.
    """
    by = list(by)
    counts = (
        tags_above(visits, paths, by)
        .groupBy(*by, "node")
        .agg(F.count(F.lit(1)).alias("tags_above"), F.count("hit").alias("tags_both"))
    )
    wanted = paths.where(F.col("node").isin(list(nodes))).select("node")
    if by:
        groups = visits.select(*by).distinct()
        grid = groups.withColumn("node", F.explode(F.array(*[F.lit(n) for n in nodes])))
        grid = grid.join(wanted, "node", "left_semi")
    else:
        grid = wanted
    eff = safe_div("tags_both", "tags_above")
    return (
        grid.join(counts, by + ["node"], "left")
        .select(
            *by, "node",
            F.coalesce(F.col("tags_above"), F.lit(0)).cast("long").alias("tags_above"),
            F.coalesce(F.col("tags_both"), F.lit(0)).cast("long").alias("tags_both"),
        )
        .withColumn("eff_est", eff)
        .withColumn("eff_se", F.sqrt(safe_div(F.col("eff_est") * (1 - F.col("eff_est")), F.col("tags_above"))))
    )
