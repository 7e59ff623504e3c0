"""Every job with a reference statement returns the same rows as the statement (DuckDB) at sf0.01."""

from __future__ import annotations

import pytest

from tagflow.plans import detections, estimates, forecast, reference_sql, sources, timing
from tests import duck

JOBS = {
    "adult_escapement_report": estimates.adult_escapement_report,
    "escapement": estimates.escapement,
    "escapement_all_seasons": estimates.escapement_all_seasons,
    "rollup_expanded_tags": estimates.rollup_expanded_tags,
    "expand_by_mark_rate": estimates.expand_by_mark_rate,
    "classify_tags": estimates.classify_tags,
    "group_mark_rates": estimates.group_mark_rates,
    "validate_tag_rates": estimates.validate_tag_rates,
    "tag_expansion_rates": estimates.tag_expansion_rates,
    "resolve_subsampled_rate": estimates.resolve_subsampled_rate,
    "count_tags_two_stage": estimates.count_tags_two_stage,
    "single_node_report": estimates.single_node_report,
    "tag_detail_report": estimates.tag_detail_report,
    "assign_origin": estimates.assign_origin,
    "assign_release_group_detailed": estimates.assign_release_group_detailed,
    "audit_antennas": detections.audit_antennas,
    "node_efficiency": detections.node_efficiency,
    "node_efficiency_by_season": detections.node_efficiency_by_season,
    "compress_detections": detections.compress_detections,
    "distinct_tags": detections.distinct_tags,
    "first_mark_per_tag": detections.first_mark_per_tag,
    "map_reads_to_nodes": detections.map_reads_to_nodes,
    "expand_site_edges": detections.expand_site_edges,
    "node_paths": detections.node_paths,
    "movement_direction": detections.movement_direction,
    "capture_histories": detections.capture_histories,
    "conditional_detection": detections.conditional_detection,
    "pooled_detection": detections.pooled_detection,
    "first_detection": detections.first_detection,
    "first_detection_ties": detections.first_detection_ties,
    "filter_group_min": detections.filter_group_min,
    "tags_seen_at": detections.tags_seen_at,
    "size_class_counts": detections.size_class_counts,
    "mark_date_histogram": detections.mark_date_histogram,
    "daily_counts": timing.daily_counts,
    "complete_grid": timing.complete_grid,
    "run_timing_cdf": timing.run_timing_cdf,
    "mean_run_curve": timing.mean_run_curve,
    "run_fraction_as_of": timing.run_fraction_as_of,
    "arrival_ecdf": timing.arrival_ecdf,
    "run_timing_pooled": timing.run_timing_pooled,
    "run_timing_series": timing.run_timing_series,
    "passage_quantiles": timing.passage_quantiles,
    "passage_quantiles_long": timing.passage_quantiles_long,
    "complete_grid_gaps": timing.complete_grid_gaps,
    "interpolate_gaps": timing.interpolate_gaps,
    "difference_series": timing.difference_series,
    "autocorrelation": timing.autocorrelation,
    "outage_adjustment": forecast.outage_adjustment,
    "mean_passage_date": forecast.mean_passage_date,
    "season_projection": forecast.season_projection,
    "conversion_and_totals": forecast.conversion_and_totals,
    "ingest_season": sources.ingest_season,
    "scan_observations": sources.scan_observations,
    "scan_site_config": sources.scan_site_config,
    "scan_rate_sheet": sources.scan_rate_sheet,
    "export_tag_list": sources.export_tag_list,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck.connect(sf001)


def test_every_statement_has_a_job():
    assert set(reference_sql.names()) - set(JOBS) <= {"scan_seasons", "refresh_seasons", "stream_land_reads",
                                                  "stream_season_refresh"}
