"""Which share of the fish passing the dam goes up each branch of the river.

Arrays miss fish, so the tags seen on a branch are fewer than those that went there. A fish is known to have
passed every node above the last one that saw it; whether it went further unseen is not known. The model gives each
release group its own chances of going on from a node to each of the nodes above it, or of staying, and each array one chance of
seeing a passing fish. Those chances are fitted to whole detection histories by expectation maximisation.

The likelihood depends on the histories only through two counts per season, release group and node: the fish seen
there, and the fish seen there last. Spark reduces the reads to these counts, so a season's fit works on
a table of the size of the network, however many fish there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.classify import release_group
from tagflow.operators.detections import clean_reads, compress_detections, first_mark_per_tag, recoded
from tagflow.operators.network import movement_direction
from tagflow.session import stored

RESULT = "spawn_yr int, rel_group string, node string, n_tags bigint, passed double, eff_est double"
#: The fit ends when a step moves no expected count by more than this many fish.
TOLERANCE = 1e-6


def detection_counts(reads: DataFrame, antennas: DataFrame, paths: DataFrame, dam: str = config.DAM_NODE,
                     recode: Mapping[str, str] = config.STR_RECODE) -> DataFrame:
    """Fish seen at each node (``n_tags``) and seen there last (``n_last``), per season and release group, with the node's path.

    Fish are the classified tags with a visit at the dam. They count at the dam and at the nodes of their final
    path that saw them. ``reads`` are those of one species.
    """
    # Without the reads off the network, visits that follow each other on it have neighbouring slots.
    on_network = clean_reads(reads, antennas).withColumn("node", recoded(recode)).join(paths.select("node"), "node", "left_semi")
    visits = stored(compress_detections(on_network), "network-visits")
    moves = movement_direction(visits, paths, max_obs_date=dt.date(9999, 1, 1))
    above = paths.where(F.array_contains("path", dam)).select("node", "path", "node_order")
    histories = (moves.where(F.col("keep") | (F.col("node") == dam)).join(above, "node")
                 .groupBy("spawn_yr", "tag_code").agg(F.collect_set(F.struct("node_order", "node")).alias("_seen"))
                 .where(F.array_contains("_seen.node", dam)))
    marks = first_mark_per_tag(reads, ("rel_site", "flags", "mark_rear_type_name"))
    groups = marks.select("spawn_yr", "tag_code", release_group().alias("rel_group")).where("rel_group is not null")
    return (histories.join(groups, ["spawn_yr", "tag_code"])
            .select("spawn_yr", "rel_group", F.array_max("_seen")["node"].alias("_last"), F.explode("_seen.node").alias("node"))
            .groupBy("spawn_yr", "rel_group", "node").agg(F.count("*").alias("n_tags"), F.count_if(F.col("node") == F.col("_last")).alias("n_last"))
            .join(above.select("node", "path"), "node"))


def fit_season(counts: pd.DataFrame) -> pd.DataFrame:
    """Shares of each release group that reached each node, and the nodes' chances of seeing a fish, for one season.

    Nodes that saw no fish are not in ``counts``; the nodes above them follow on the next one below. The
    dam and the last node of every branch are taken to see every fish, as nothing beyond them could tell.
    """
    path_of = {node: list(path) for node, path in zip(counts["node"], counts["path"])}
    nodes = sorted(path_of, key=lambda n: (len(path_of[n]), n))  # the dam first, and every node after those below it
    groups = sorted(set(counts["rel_group"]))
    place = {n: k for k, n in enumerate(nodes)}
    parent = [max((place[n] for n in path_of[node][:-1] if n in place), key=lambda k: len(path_of[nodes[k]]), default=-1) for node in nodes]

    def table(column: str) -> np.ndarray:
        wide = counts.pivot(index="rel_group", columns="node", values=column)
        return wide.reindex(index=groups, columns=nodes).fillna(0).to_numpy(dtype=float)

    seen, last = table("n_tags"), table("n_last")
    up, down = range(1, len(nodes)), range(len(nodes) - 1, 0, -1)
    known = last.copy()  # fish seen at the node or beyond it
    for n in down:
        known[:, parent[n]] += known[:, n]

    inner = np.isin(np.arange(len(nodes)), parent[1:])
    inner[0] = False
    sees = np.where(inner, 0.5, 1.0)
    goes = np.full(seen.shape, 1 / len(nodes))  # chance of coming to the node from the one below it
    reached, moved = known, np.inf
    while moved > TOLERANCE:
        # Chance that a fish at the node is not seen after it.
        unseen = np.ones(seen.shape)
        for n in up:
            unseen[:, parent[n]] -= goes[:, n]
        unseen = np.maximum(unseen, 0)
        for n in down:
            unseen[:, parent[n]] += goes[:, n] * (1 - sees[n]) * unseen[:, n]
        # Fish expected to have reached the node without being seen there or later.
        hidden = np.zeros(seen.shape)
        for n in up:
            below = parent[n]
            chance = goes[:, n] * (1 - sees[n]) * unseen[:, n]
            hidden[:, n] = (last[:, below] + hidden[:, below]) * np.divide(chance, unseen[:, below], out=np.zeros(len(groups)), where=unseen[:, below] > 0)
        moved = np.abs(known + hidden - reached).max() if np.isfinite(moved) else 1.0
        reached = known + hidden
        for n in up:
            goes[:, n] = np.divide(reached[:, n], reached[:, parent[n]], out=np.zeros(len(groups)), where=reached[:, parent[n]] > 0)
        sees = np.where(inner, seen.sum(axis=0) / reached.sum(axis=0), 1.0)

    rows = pd.MultiIndex.from_product([groups, nodes], names=["rel_group", "node"]).to_frame(index=False)
    return rows.assign(spawn_yr=counts["spawn_yr"].iloc[0], n_tags=seen.ravel().astype("int64"), passed=(reached / reached[:, :1]).ravel(),
                       eff_est=np.tile(sees, len(groups)))[["spawn_yr", "rel_group", "node", "n_tags", "passed", "eff_est"]]


def branch_passage(counts: DataFrame) -> DataFrame:
    """Per season, release group and node: the fish seen, the share of the group that reached it, and the node's detection rate.

    ``counts`` come from :func:`detection_counts`. Release groups share a node's detection rate.
    """
    return counts.groupBy("spawn_yr").applyInPandas(fit_season, RESULT)
