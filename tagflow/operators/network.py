"""The river network: node-level edges, root-to-node paths, and direction of travel.

The network sheets are small and fixed, so they are validated eagerly (a bad
network stops the job) and broadcast after a size check when joined to visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow import config
from tagflow.session import stored


class NetworkError(ValueError):
    """The site network is not a tree rooted at one node."""


def _node_rank(node, site):
    return (
        F.when(node.endswith("_D"), F.lit(0))
        .when(node == site, F.lit(1))
        .when(node.endswith("_U"), F.lit(2))
        .otherwise(F.lit(3))
    )


def expand_site_edges(site_edges: DataFrame, antennas: DataFrame) -> DataFrame:
    """Node-level parent -> child edges from site-level edges and the antenna map.

    A site's nodes are chained downstream array, bare site node, upstream array
    (others after these, by name); a site edge joins the parent's last node to the
    child's first. A site without antennas is one node named like the site.
    """
    ranked = F.struct(_node_rank(F.col("node"), F.col("site_code")).alias("rank"), "node")
    chains = antennas.where("node is not null").groupBy("site_code").agg(F.sort_array(F.collect_set(ranked))["node"].alias("chain"))
    parents, children = (chains.select(F.col("site_code").alias(end), F.col("chain").alias(f"_{end}")) for end in ("parent", "child"))
    up, down = (F.coalesce(F.col(f"_{end}"), F.array(end)) for end in ("parent", "child"))

    def links(chain: Column) -> Column:
        return F.transform(F.slice(chain, 2, F.size(chain)), lambda node, i: F.struct(F.get(chain, i).alias("parent"), node.alias("child")))

    between = F.array(F.struct(F.element_at(up, -1).alias("parent"), F.element_at(down, 1).alias("child")))
    joined = site_edges.join(parents, "parent", "left").join(children, "child", "left")
    return joined.select(F.inline(F.concat(links(up), links(down), between))).distinct()


SHOWN = 20
#: Joins in one round of path building.
STEPS = 7


def named(rows: DataFrame, column: str) -> str:
    """The first values of ``column`` for a message, and how many more there are."""
    shown = [str(r[0]) for r in rows.select(column).orderBy(column).limit(SHOWN).collect()]
    more = rows.count() - len(shown)
    return ", ".join(shown) + (f" and {more} more" if more else "")


def node_paths(node_edges: DataFrame) -> DataFrame:
    """Every node with its root-to-node ``path`` and depth (``node_order``), from tails that grow by a factor.

    Every node starts with its parent as the pending ancestor and itself as the
    known tail of its path. A join of the nodes to their pending ancestors' rows prepends
    those rows' tails. A round is several such joins, written to the shared folder once: with
    ``STEPS`` joins tails become ``STEPS + 1`` times as long, so most networks need one round.

    Raises :class:`NetworkError` naming the nodes with two parents, the roots when there
    is not exactly one, or the nodes on or below a cycle.
    """
    edges = node_edges.select("parent", "child").distinct()
    ends = edges.select(F.inline(F.array(F.struct(F.col("child").alias("node"), F.col("parent").alias("_anc")),
                                         F.struct(F.col("parent").alias("node"), F.lit(None).cast("string").alias("_anc")))))
    rows = stored(ends.groupBy("node").agg(F.max("_anc").alias("_anc"), F.count("_anc").alias("_parents"))
                  .withColumn("_tail", F.array("node")), "network-nodes")
    n_nodes, n_torn, n_roots = rows.agg(F.count("*"), F.count_if(F.col("_parents") > 1), F.count_if(F.col("_anc").isNull())).first()
    if n_torn:
        raise NetworkError("nodes with more than one parent: " + named(rows.where("_parents > 1"), "node"))
    if n_roots != 1:
        raise NetworkError("the network needs exactly one root, found: " + (named(rows.where("_anc is null"), "node") or "none"))
    pending = F.col("_anc").isNotNull()
    known, length = 1, 1  # nodes with their whole path, and how long the known tails are
    while known < n_nodes:
        up = rows.select(F.col("node").alias("_anc"), F.col("_anc").alias("_anc2"), F.col("_tail").alias("_tail2"))
        longer = rows
        for _ in range(STEPS):
            longer = longer.join(up, "_anc", "left").select(
                "node", F.when(pending, F.col("_anc2")).alias("_anc"),
                F.when(pending, F.concat("_tail2", "_tail")).otherwise(F.col("_tail")).alias("_tail"))
        rows = stored(longer, "network-paths")
        length *= STEPS + 1
        known = rows.where(~pending).count()
        if length > n_nodes and known < n_nodes:
            raise NetworkError("nodes on a cycle: " + named(rows.where(pending), "node"))
    return rows.select("node", F.col("_tail").alias("path"), F.size("_tail").alias("node_order"))


def validate_tree(edges: DataFrame) -> str:
    """Check that ``edges`` form one tree and return its root."""
    return node_paths(edges).where(F.col("node_order") == 1).first().node


def movement_direction(visits: DataFrame, paths: DataFrame,
                       max_obs_date=config.AS_OF_DATE,
                       keys: Sequence[str] = ("species", "spawn_yr", "tag_code")) -> DataFrame:
    """Direction of travel of each visit and whether it lies on the fish's final path.

    The previous visit is found with an equi-join on ``slot - 1`` and the per-tag
    destination with an aggregate, so no step gathers one tag's visits into a window.
    """
    keys = list(keys)
    v = visits.where(F.col("min_det") < F.date_add(F.lit(max_obs_date), 1)).select(*keys, "slot", "node", "min_det")
    p = paths.select("node", "path")
    prev = v.select(*keys, (F.col("slot") + 1).alias("slot"), F.col("node").alias("_prev_node"))
    prev = prev.join(p.select(F.col("node").alias("_prev_node"), F.col("path").alias("_prev_path")),
                     "_prev_node", "left")
    x = v.join(prev, keys + ["slot"], "left").join(p, "node", "left")
    direction = (
        F.when(F.col("_prev_node").isNull(), F.lit("start"))
        .when(F.col("node") == F.col("_prev_node"), F.lit("no movement"))
        .when(F.coalesce(F.array_contains("path", F.col("_prev_node")), F.lit(False)), F.lit("forward"))
        .when(F.coalesce(F.array_contains("_prev_path", F.col("node")), F.lit(False)), F.lit("backward"))
        .otherwise(F.lit("unknown"))
    )
    x = x.withColumn("direction", direction)
    dest = (
        x.where(F.col("direction").isin("start", "forward", "unknown"))
        .groupBy(*keys).agg(F.max(F.struct("slot", "path")).alias("_d"))
        .select(*keys, F.col("_d.slot").alias("_dest_slot"), F.col("_d.path").alias("_dest_path"))
    )
    cand = (
        v.join(dest, keys)
        .where((F.col("slot") <= F.col("_dest_slot"))
               & F.coalesce(F.array_contains("_dest_path", F.col("node")), F.lit(False)))
        .groupBy(*keys, "node").agg(F.max("slot").alias("slot"))
        .select(*keys, "slot", F.lit(True).alias("_keep"))
    )
    return (
        x.join(cand, keys + ["slot"], "left")
        .select(*keys, "slot", "node", "min_det", "direction",
                F.coalesce(F.col("_keep"), F.lit(False)).alias("keep"))
    )
