"""Intervals around the adult estimates, by resampling tags.

A resample draws as many tags as the season has, with replacement, and estimates from them anew: the
expanded fish and the detection efficiency both change. Tags that stand for the same fish at the same
arrays are alike in all of this, so they are counted once and drawn together: how often a resample takes each kind
of tag follows a multinomial distribution.

The kinds are dealt over tasks. How many of the draws fall to each task is multinomial too, and follows
from a seed that all tasks share, so the parts of a resample fit together without being seen in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import safe_div
from tagflow.operators.efficiency import tags_above
from tagflow.session import stored

#: Kinds of tags that one task draws from, and resamples that it draws at a time.
KINDS_PER_TASK, RESAMPLES_AT_A_TIME = 5_000, 250

_TOTALS = "resample int, node string, rel_group string, total double, hits double"


def tag_kinds(visits: DataFrame, paths: DataFrame, fish: DataFrame, nodes: Sequence[str]) -> DataFrame:
    """Tags counted by what they add: ``seen`` above which nodes (and at them), and ``fish`` they stand for at which."""
    seen = tags_above(visits, paths).where(F.col("node").isin(list(nodes))).groupBy("tag_code").agg(
        F.sort_array(F.collect_list(F.struct("node", F.col("hit").isNotNull().alias("hit")))).alias("seen"))
    worth = fish.groupBy("tag_code").agg(F.sort_array(F.collect_list(F.struct("node", "rel_group", "fish"))).alias("fish"))
    return (visits.select("tag_code").distinct().join(seen, "tag_code", "left").join(worth, "tag_code", "left")
            .groupBy("seen", "fish").agg(F.count(F.lit(1)).alias("n_tags"))
            .withColumn("code", F.xxhash64("seen", "fish")))


def _columns(kinds: pd.DataFrame) -> tuple[list[tuple], np.ndarray]:
    """The totals that these kinds of tags add to, and what one tag of each kind adds."""
    names, cells = {}, []
    for i, (seen, fish) in enumerate(zip(kinds["seen"], kinds["fish"], strict=True)):
        for s in seen if seen is not None else ():
            cells.append((i, names.setdefault((s["node"], None, "total"), len(names)), 1.0))
            cells.append((i, names.setdefault((s["node"], None, "hits"), len(names)), float(s["hit"])))
        for f in fish if fish is not None else ():
            cells.append((i, names.setdefault((f["node"], f["rel_group"], "total"), len(names)), f["fish"]))
    adds = np.zeros((len(kinds), len(names)))
    for i, column, value in cells:
        adds[i, column] = value
    return list(names), adds


def resampled_totals(kinds: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Totals of every resample: tags above and seen at each node, and fish per node and release group.

    Resample 0 is the season itself.
    """
    n_parts = max(1, math.ceil(kinds.count() / KINDS_PER_TASK))
    kinds = kinds.withColumn("part", F.pmod("code", F.lit(n_parts)).cast("int"))
    tags = np.zeros(n_parts, np.int64)
    for part, n in kinds.groupBy("part").agg(F.sum("n_tags")).collect():  # one number per task
        tags[part] = n

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        part, group = key[0], group.sort_values("code")
        names, adds = _columns(group)
        shares = np.random.default_rng(seed).multinomial(tags.sum(), tags / tags.sum(), n_resamples)[:, part]
        counts, own = group["n_tags"].to_numpy(), np.random.default_rng([seed, part])
        totals = [counts[None, :] @ adds]
        for first in range(0, n_resamples, RESAMPLES_AT_A_TIME):
            totals.append(own.multinomial(shares[first : first + RESAMPLES_AT_A_TIME], counts / counts.sum()) @ adds)
        column = dict(zip(names, np.concatenate(totals).T, strict=True))
        parts = [pd.DataFrame({"resample": range(n_resamples + 1), "node": node, "rel_group": rel_group, "total": column[node, rel_group, "total"],
                               "hits": column[node, None, "hits"] if rel_group is None else 0.0})
                 for node, rel_group, kind in names if kind == "total"]
        return pd.concat(parts) if parts else pd.DataFrame(columns=[c.split()[0] for c in _TOTALS.split(", ")])

    sums = kinds.groupBy("part").applyInPandas(draw, _TOTALS)
    return sums.groupBy("resample", "node", "rel_group").agg(F.sum("total").alias("total"), F.sum("hits").alias("hits"))


def escapement_intervals(visits: DataFrame, paths: DataFrame, fish: DataFrame, nodes: Sequence[str] = config.REPORT_NODES,
                         n_resamples: int = 2_000, level: float = 0.95, seed: int = 1) -> DataFrame:
    """Adults past each array by release group with the bounds of their interval, none of them rounded.

    ``visits`` are those of one season and ``fish`` are its adults from :func:`tagflow.operators.expansion.adult_rates`. The
    bounds are values that the estimate takes in the resamples; resamples in which an array has no efficiency are left
    out, and an array without one in the season has null estimates.
    """
    kinds = stored(tag_kinds(visits, paths, fish, nodes), "tag-kinds")
    totals = stored(resampled_totals(kinds, n_resamples, seed), "resampled-totals")
    efficiency = totals.where("rel_group is null").select("resample", "node", F.nullif(safe_div("hits", "total"), F.lit(0.0)).alias("eff_est"))
    estimates = totals.where("rel_group is not null").join(efficiency, ["resample", "node"], "left").select(
        "node", "rel_group", "resample", safe_div("total", "eff_est").alias("estimate"))
    tail = (1 - level) / 2
    redrawn = "case when resample > 0 then estimate end"
    bounds = estimates.groupBy("node", "rel_group").agg(
        F.max(F.when(F.col("resample") == 0, F.col("estimate"))).alias("estimate"),
        *[F.expr(f"percentile_disc({share}) within group (order by {redrawn})").alias(name) for name, share in (("lower", tail), ("upper", 1 - tail))])
    known = F.col("estimate").isNotNull()
    return bounds.select("node", "rel_group", "estimate", *[F.when(known, F.col(c)).alias(c) for c in ("lower", "upper")])
