"""Network paths and validation, efficiency properties, movement direction."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagflow.operators import efficiency, network
from tagflow.plans import detections as jobs
from tagflow.session import stored


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "parent string, child string")


def test_site_edges_expand_to_node_chain(spark):
    antennas = spark.createDataFrame([("B", "1", "B_U"), ("B", "2", "B_D"), ("B", "3", "B"), ("A", "1", "A")],
                                     "site_code string, antenna_id string, node string")
    got = sorted(tuple(r) for r in network.expand_site_edges(_edges(spark, [("A", "B"), ("B", "C")]), antennas).collect())
    assert got == [("A", "B_D"), ("B", "B_U"), ("B_D", "B"), ("B_U", "C")]


@pytest.mark.parametrize("pairs,message", [
    ([("R", "A"), ("X", "A")], "more than one parent"),
    ([("R", "A"), ("S", "B")], "exactly one root"),
    ([("R", "A"), ("B", "C"), ("C", "B")], "cycle"),
])
def test_bad_networks_are_rejected(spark, pairs, message):
    with pytest.raises(network.NetworkError, match=message):
        network.node_paths(_edges(spark, pairs))


def _walk(pairs):
    """Root-to-node paths, one node at a time."""
    parent = {c: p for p, c in pairs}
    paths = {}
    for node in {n for pair in pairs for n in pair}:
        path = [node]
        while path[0] in parent:
            path.insert(0, parent[path[0]])
        paths[node] = (path, len(path))
    return paths


def test_paths_equal_a_walk(spark):
    # A 40-node chain with a branch off every fifth node.
    chain = [(f"n{i}", f"n{i + 1}") for i in range(40)] + [(f"n{i}", f"b{i}") for i in range(0, 40, 5)]
    # A random tree of 300 nodes: each node's parent is drawn from the nodes before it.
    rng = random.Random(7)
    tree = [(f"t{rng.randrange(i)}", f"t{i}") for i in range(1, 300)]
    for pairs in (chain, tree):
        assert {r.node: (list(r.path), r.node_order) for r in network.node_paths(_edges(spark, pairs)).collect()} == _walk(pairs)


def test_message_counts_what_it_leaves_out(spark):
    pairs = [(p, f"c{i:02d}") for i in range(25) for p in ("R", "X")]
    with pytest.raises(network.NetworkError, match="c19 and 5 more"):
        network.node_paths(_edges(spark, pairs))


def test_paths(spark, sf001):
    paths = {r.node: (r.path, r.node_order) for r in jobs.node_paths(spark, sf001).collect()}
    assert paths["GRA"] == (["GRA"], 1)
    assert paths["KRS_U"] == (["GRA", "SFG", "KRS_D", "KRS", "KRS_U"], 5)
    assert paths["STR"][0][-2:] == ["KRS_U", "STR"]


def test_efficiency_small_example(spark):
    paths = network.node_paths(_edges(spark, [("R", "A"), ("A", "B"), ("A", "C")]))
    visits = spark.createDataFrame(
        [(2026, "t1", "A"), (2026, "t1", "B"), (2026, "t2", "B"), (2026, "t2", "B"), (2026, "t3", "C"),
         (2026, "t3", "A"), (2026, "t4", "A"), (2026, "t5", "Z")],
        "spawn_yr int, tag_code string, node string")
    got = {r.node: r for r in efficiency.node_efficiency(visits, paths, nodes=("A", "B", "Z")).collect()}
    assert sorted(got) == ["A", "B"]
    assert (got["A"].tags_above, got["A"].tags_both, got["A"].eff_est) == (3, 2, 2 / 3)
    assert got["A"].eff_se == pytest.approx((2 / 3 * 1 / 3 / 3) ** 0.5)
    assert (got["B"].tags_above, got["B"].eff_est, got["B"].eff_se) == (0, None, None)


def test_efficiency_bounds_and_duplicates(spark, sf001):
    eff = jobs.node_efficiency_by_season(spark, sf001)
    assert eff.where("eff_est < 0 OR eff_est > 1 OR tags_both > tags_above").count() == 0
    assert eff.groupBy("spawn_yr").count().where("count != 9").count() == 0


def test_movement_direction(spark):
    paths = network.node_paths(_edges(spark, [("R", "A"), ("A", "B"), ("A", "C")]))
    t = dt.datetime(2026, 6, 1)
    rows = [("Chinook", 2026, "T", 1, "R"), ("Chinook", 2026, "T", 2, "A"), ("Chinook", 2026, "T", 3, "B"),
            ("Chinook", 2026, "T", 4, "A"), ("Chinook", 2026, "T", 5, "C"), ("Chinook", 2026, "T", 6, "C"),
            ("Chinook", 2026, "T", 7, "X")]
    visits = spark.createDataFrame([(*r, t + dt.timedelta(days=r[3])) for r in rows],
                                   "species string, spawn_yr int, tag_code string, slot bigint, node string, "
                                   "min_det timestamp_ntz")
    got = {r.slot: (r.direction, r.keep) for r in network.movement_direction(visits, paths).collect()}
    assert [got[s][0] for s in range(1, 8)] == ["start", "forward", "forward", "backward", "forward",
                                                "no movement", "unknown"]
    # destination is the last start/forward/unknown visit: slot 7 at X, outside the network
    assert not any(k for _, k in got.values())
    visits6 = visits.where(F.col("slot") <= 6)
    got6 = {r.slot: r.keep for r in network.movement_direction(visits6, paths).collect()}
    # destination is slot 5 (C); the latest visits of R, A and C up to it are kept
    assert [s for s, k in sorted(got6.items()) if k] == [1, 4, 5]


def test_kept_visits_are_found_without_their_directions(spark):
    paths = stored(network.node_paths(_edges(spark, [("R", "A"), ("A", "B")])), "test-paths")
    # Made-up visits: one without node, one without time, one that comes twice, and a tag that is never on the network.
    rows = [("T", 1, "R", 1), ("T", 2, None, 2), ("T", 3, "A", 3), ("T", 4, "B", None), ("T", 5, "R", 5), ("T", 6, "A", 6), ("T", 6, "A", 6),
            ("U", 1, "X", 1), (None, 1, "R", 1)]
    visits = stored(spark.createDataFrame([("Chinook", 2026, tag, slot, node, day and dt.datetime(2026, 6, day)) for tag, slot, node, day in rows],
                                          "species string, spawn_yr int, tag_code string, slot bigint, node string, min_det timestamp_ntz"), "test-visits")
    moves = network.movement_direction(visits, paths)
    got = sorted(((r.tag_code, r.slot, r.node, r.direction, r.keep) for r in moves.collect()), key=str)
    assert got == sorted([("T", 1, "R", "start", False), ("T", 2, None, "unknown", False), ("T", 3, "A", "start", False), ("T", 5, "R", "start", True),
                          ("T", 6, "A", "forward", True), ("T", 6, "A", "forward", True), ("U", 1, "X", "start", False), (None, 1, "R", "start", False)], key=str)
    # Each use of the directions joins the visits with themselves: one is for the destinations, one for the result.
    plan = moves._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("+ 1) AS slot") == 2
