"""Declared schemas of the input tables and of the visit store.

Sources read with these schemas instead of inferring them, so a landed file
whose column changed type fails loudly or reads as NULL instead of silently
changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

TAG_READS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("species", T.StringType()),
    T.StructField("spawn_year", T.IntegerType()),
    T.StructField("tag_code", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("antenna_id", T.StringType()),
    T.StructField("obs_time", T.TimestampNTZType()),
    T.StructField("event_type_name", T.StringType()),
    T.StructField("trans_status", T.StringType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("mark_site", T.StringType()),
    T.StructField("mark_date", T.DateType()),
    T.StructField("mark_rear_type_name", T.StringType()),
    T.StructField("rel_site", T.StringType()),
    T.StructField("rel_date", T.DateType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("flags", T.StringType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

TAG_RATES = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("brood_year", T.IntegerType()),
    T.StructField("release_site_code", T.StringType()),
    T.StructField("ocean_age", T.IntegerType()),
    T.StructField("sby_c", T.StringType()),
    T.StructField("expansion", T.DoubleType()),
])

HATCHERY_RELEASES = T.StructType([
    T.StructField("hatchery", T.StringType()),
    T.StructField("migr_year", T.IntegerType()),
    T.StructField("pit_release_ral", T.DoubleType()),
    T.StructField("hatch_release", T.DoubleType()),
])

SITE_ANTENNAS = T.StructType([
    T.StructField("site_code", T.StringType()),
    T.StructField("antenna_id", T.StringType()),
    T.StructField("node", T.StringType()),
])

SITE_EDGES = T.StructType([
    T.StructField("parent", T.StringType()),
    T.StructField("child", T.StringType()),
])

ARRAY_OUTAGES = T.StructType([
    T.StructField("spawn_yr", T.IntegerType()),
    T.StructField("node", T.StringType()),
    T.StructField("rel_group", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("tags_per_day", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "tag_reads": TAG_READS,
    "tag_rates": TAG_RATES,
    "hatchery_releases": HATCHERY_RELEASES,
    "site_antennas": SITE_ANTENNAS,
    "site_edges": SITE_EDGES,
    "array_outages": ARRAY_OUTAGES,
}

# Columns carried from a tag's mark record onto its visits.
MARK_COLUMNS = ("mark_site", "mark_date", "mark_rear_type_name", "rel_site", "rel_date", "length", "flags")

# Column order of a stored visit.
VISIT_COLUMNS = (
    "species", "spawn_yr", "tag_code", "node", "event_type_name", "slot", "n_dets",
    "min_det", "max_det", "duration", "travel_time",
) + MARK_COLUMNS

VISITS = T.StructType([
    T.StructField("species", T.StringType()),
    T.StructField("spawn_yr", T.IntegerType()),
    T.StructField("tag_code", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("event_type_name", T.StringType()),
    T.StructField("slot", T.LongType()),
    T.StructField("n_dets", T.LongType()),
    T.StructField("min_det", T.TimestampNTZType()),
    T.StructField("max_det", T.TimestampNTZType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("travel_time", T.DoubleType()),
    T.StructField("mark_site", T.StringType()),
    T.StructField("mark_date", T.DateType()),
    T.StructField("mark_rear_type_name", T.StringType()),
    T.StructField("rel_site", T.StringType()),
    T.StructField("rel_date", T.DateType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("flags", T.StringType()),
])
