"""Silent arrays, back-tested forecasts and life histories on small worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tagflow.operators import detections, forecast, network, outages
from tagflow.sources import tag_history

ANTENNAS = [("GRA", "1", "GRA"), ("SFG", "1", "SFG"), ("KRS", "1", "KRS_D"), ("MCCA", "1", "MCCA")]


@pytest.fixture(scope="module")
def river(spark):
    antennas = spark.createDataFrame(ANTENNAS, "site_code string, antenna_id string, node string")
    edges = spark.createDataFrame([("GRA", "SFG"), ("SFG", "KRS_D"), ("KRS_D", "STR")], "parent string, child string")
    return antennas, network.node_paths(edges)


def test_silent_days_and_the_tags_that_passed(spark, river):
    def day(d):
        return dt.datetime(2024, 6, d, 12)

    reads = [("A", "SFG", 1), ("B", "SFG", 6), ("A", "KRS", 3), ("B", "KRS", 4), ("C", "KRS", 4), ("D", "MCCA", 5), ("E", "KRS", 6),
             ("C", "KRS", 4), (None, "SFG", 3), ("F", "XYZ", 3)]
    rows = [(i, 2024, t, s, "1", day(d), 1, day(10)) for i, (t, s, d) in enumerate(reads)]
    # A later copy of B's read at SFG names another day; it would break the silence.
    rows.append((1, 2024, "B", "SFG", "1", day(3), 2, day(11)))
    table = spark.createDataFrame(rows, "obs_id long, spawn_yr int, tag_code string, site_code string, antenna_id string, obs_time timestamp_ntz, "
                                        "extract_id long, landed_at timestamp")
    sheet = spark.createDataFrame([(2024, "SFG", dt.date(2024, 6, 5), dt.date(2024, 6, 9))] * 2, "spawn_yr int, node string, start_date date, end_date date")
    got = {tuple(r) for r in outages.detect_outages(table, *river, sheet).collect()}
    # A and B were read at SFG that season; C above it and D at the trap were not. D was not read at KRS_D either.
    assert got == {(2024, "SFG", dt.date(2024, 6, 2), dt.date(2024, 6, 5), 4, 2, True),
                   (2024, "KRS_D", dt.date(2024, 6, 5), dt.date(2024, 6, 5), 1, 1, False)}


def test_a_season_never_forecasts_itself(spark):
    day = [dt.date(2020, 6, d) for d in (1, 2, 3)]
    runs = {2021: (0, 5, 10), 2022: (2, 4, 8), 2023: (0, 0, 0), 2026: (1, 1, 1)}
    rows = [("G", "SFG", year, d, c, c / max(sums) if max(sums) else None) for year, sums in runs.items() for d, c in zip(day, sums, strict=True)]
    cdf = spark.createDataFrame(rows, "rel_group string, node string, spawn_yr int, julian date, csum long, cdf double")
    got = {r.julian.day: tuple(r)[3:] for r in forecast.projection_backtest(cdf).collect()}
    # On the first day only 2021 has a share to go by (that of 2022), and no arrivals of its own.
    assert got == {1: (1, 0.0, 0.0, 0.0), 2: (2, 1.0, 1.0, 1.0), 3: (2, 1.0, 1.0, 1.0)}


def test_a_life_in_visits(spark, river):
    lines = [("T ", "Mark", "SFG", None, "05/01/2020 08:00:00"), ("T", "Observation", "SFG", "1", "06/01/2024 08:00:00"),
             ("T", "Observation", "SFG", "1", "06/01/2024 08:00:00"), ("T", "Observation", "SFG", "1", "07/01/2024 08:00:00"),
             ("T", "Observation", "KRS", "1", "07/02/2024 23:00:00"), ("T", "Observation", "GRA", "1", "00/00/0000 00:00:00"),
             (" ", "Observation", "GRA", "1", "07/02/2024 23:00:00")]
    table = spark.createDataFrame(lines, "tag_code string, event_type_name string, event_site_code string, antenna_id string, event_date_time string")
    events, unusable = tag_history.history_events(table)
    assert sorted(r.reason for r in unusable.collect()) == ["missing tag_code", "unreadable event_date_time"]
    got = sorted((r.slot, r.node, r.event_type_name, r.n_dets, r.direction, r.keep) for r in detections.life_histories(events, *river).collect())
    assert got == [(1, "SFG", "Mark", 1, "start", False), (2, "SFG", "Observation", 2, "no movement", True), (3, "KRS_D", "Observation", 1, "forward", True)]
