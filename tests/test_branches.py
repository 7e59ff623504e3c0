"""The branch model: its counts on a worked case, and its fit against the likelihood of whole histories."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tagflow.operators import branches, network

EDGES = {"A": "GRA", "B": "A", "C": "B", "D": "A", "E": "D", "F": "D"}


def _path(node: str) -> list[str]:
    return [*(_path(EDGES[node]) if node in EDGES else []), node]


def _made_up_histories(seed: int, fish: int) -> Counter:
    """Detection histories of made-up fish that stop at random nodes and are missed at random."""
    rng = np.random.default_rng(seed)
    stops, sees = list(_path("GRA")) + list(EDGES), {"A": 0.7, "B": 0.4, "D": 0.15}
    chances = {g: rng.dirichlet(np.full(len(stops), 0.4)) for g in ("G", "H")}
    out = Counter()
    for k in range(fish):
        group = "GH"[k % 2]
        path = _path(str(rng.choice(stops, p=chances[group])))
        out[group, tuple(n for n in path if rng.random() < sees.get(n, 1.0))] += 1
    return out


def _log_likelihood(histories: Counter, fitted: pd.DataFrame, sees: dict[str, float]) -> tuple[float, float]:
    """Log-likelihood over all places where each fish may have stopped, and a bound on what other chances of stopping could add.

    For given ``sees`` the likelihood is concave in the chances of stopping, so its slope towards each single place bounds the gain.
    """
    nodes = sorted(sees)
    children = {n: [c for c in nodes if next((a for a in reversed(_path(c)[:-1]) if a in sees), None) == n] for n in nodes}
    total = gain = 0.0
    for group, rows in fitted.groupby("rel_group"):
        passed = dict(zip(rows.node, rows.passed))
        stop = {n: max(passed[n] - sum(passed[c] for c in children[n]), 0.0) for n in nodes}
        slopes = Counter()
        for (g, history), fish in histories.items():
            if g == group:
                given = {n: math.prod(sees[a] if a in history else 1 - sees[a] for a in _path(n) if a in sees) if set(history) <= set(_path(n)) else 0.0
                         for n in nodes}
                chance = sum(stop[n] * given[n] for n in nodes)
                total += fish * math.log(chance)
                for n in nodes:
                    slopes[n] += fish * given[n] / chance
        gain += max(slopes.values()) - sum(f for (g, _), f in histories.items() if g == group)
    return total, gain


@pytest.mark.parametrize(("seed", "fish"), [(1, 40), (2, 400), (3, 400), (4, 4000), (5, 60)])
def test_no_other_chances_explain_the_histories_better(seed, fish):
    histories = _made_up_histories(seed, fish)
    seen, last = Counter(), Counter()
    for (group, history), n in histories.items():
        last[group, history[-1]] += n
        for node in history:
            seen[group, node] += n
    counts = pd.DataFrame([(2024, g, node, _path(node), n, last[g, node]) for (g, node), n in seen.items()],
                          columns=["spawn_yr", "rel_group", "node", "path", "n_tags", "n_last"])
    fitted = branches.fit_season(counts)
    sees = dict(zip(fitted.node, fitted.eff_est))
    best, gain = _log_likelihood(histories, fitted, sees)
    assert gain < 0.01
    for node in sees:
        for step in (-0.02, 0.02):
            if sees[node] < 1:
                other = sees | {node: min(max(sees[node] + step, 1e-9), 1 - 1e-9)}
                assert _log_likelihood(histories, fitted, other)[0] < best + 0.01
    assert fitted.set_index(["rel_group", "node"]).n_tags.to_dict() == {(g, n): seen[g, n] for g in {g for g, _ in seen} for n in sees}


def test_chain_has_the_known_solution():
    # Of 100 fish at the dam 40 were seen at the last array, 30 of them at the one before it, which saw 45 in all.
    counts = pd.DataFrame([(2024, "G", "GRA", ["GRA"], 100, 45), (2024, "G", "A", ["GRA", "A"], 45, 15), (2024, "G", "B", ["GRA", "A", "B"], 40, 40)],
                          columns=["spawn_yr", "rel_group", "node", "path", "n_tags", "n_last"])
    got = branches.fit_season(counts).set_index("node")
    assert got.eff_est.to_dict() == pytest.approx({"GRA": 1, "A": 0.75, "B": 1}, abs=1e-6)
    assert got.passed.to_dict() == pytest.approx({"GRA": 1, "A": 0.6, "B": 0.4}, abs=1e-6)


def test_counts_follow_the_final_path(spark):
    antennas = spark.createDataFrame([(n, "1", n) for n in ("GRA", "A", "B", "C", "MCCA")], "site_code string, antenna_id string, node string")
    paths = network.node_paths(spark.createDataFrame([("GRA", "A"), ("A", "B"), ("A", "C"), ("C", "STR")], "parent string, child string"))
    # Made-up tags: t1 turns back from B, t2 passes a trap off the network, t3 was not at the dam, t4 has no release group.
    trips = {"t1": ["GRA", "A", "B", "A", "C"], "t2": ["GRA", "A", "XYZ", "GRA"], "t3": ["A", "B"], "t4": ["GRA", "A"], "t5": ["GRA", "MCCA"]}
    rows = [(k * 10 + j, "Chinook", 2024, tag, site, "1", dt.datetime(2024, 6, 1 + j), "Observation", "LGRLDR", "H" if tag == "t4" else "W")
            for k, (tag, sites) in enumerate(trips.items()) for j, site in enumerate(sites)]
    reads = spark.createDataFrame(rows, "obs_id long, species string, spawn_yr int, tag_code string, site_code string, antenna_id string, "
                                        "obs_time timestamp_ntz, event_type_name string, rel_site string, mark_rear_type_name string")
    missing = {c: "string" for c in ("file_id", "mark_site", "flags")} | {"mark_date": "date", "rel_date": "date", "length": "double",
                                                                        "extract_id": "long", "landed_at": "timestamp"}
    reads = reads.selectExpr("*", *[f"cast(null as {kind}) as {name}" for name, kind in missing.items()])
    got = {(r.node, r.n_tags, r.n_last) for r in branches.detection_counts(reads, antennas, paths).collect()}
    # t2 ends at A: its way back to the dam is not part of the final path.
    assert got == {("GRA", 3, 0), ("A", 2, 1), ("C", 1, 1), ("STR", 1, 1)}
