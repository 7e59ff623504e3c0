"""From raw antenna reads to visits: cleaning, node labels, compression and marks.

Scale notes
-----------
* Reads are the only large input. Visits shuffle them once, by tag and time slice, to order each tag's reads in
  time. Copies of a read meet there too, as they name one tag and time; a first pass over ids alone finds those that do not.
* One tag can hold a large share of all reads (an array timer tag read all
  season). All tags are cut into time slices, so no task receives a whole tag's reads;
  the partial visits of its slices, one or a few each, are merged afterwards, with one shuffle of a row per slice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import days_between
from tagflow.operators.network import movement_direction
from tagflow.schemas import MARK_COLUMNS, VISIT_COLUMNS
from tagflow.session import stored

TAG_KEYS = ("species", "spawn_yr", "tag_code")
#: What a partial visit tells of itself.
_PART_COLUMNS = ("node", "event_type_name", "_n", "_from", "_to", "_before")


def _micros(c: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c)


def normalise_read_names(reads: DataFrame) -> DataFrame:
    """Use ``spawn_yr`` for the season column, whatever the extract called it."""
    if "spawn_year" in reads.columns and "spawn_yr" not in reads.columns:
        return reads.withColumnRenamed("spawn_year", "spawn_yr")
    return reads


def valid_reads(reads: DataFrame) -> DataFrame:
    """Reads that can be placed in time and on a tag: non-NULL ``tag_code`` and ``obs_time``."""
    reads = normalise_read_names(reads)
    return reads.where(F.col("tag_code").isNotNull() & F.col("obs_time").isNotNull())


def dedupe_reads(reads: DataFrame) -> DataFrame:
    """One row per ``obs_id``: the copy that landed first (then the smaller ``extract_id``).

    The same read can be sent twice in one extract or landed again later; the first
    landed copy stands for it, so the choice does not depend on file order.
    """
    w = Window.partitionBy("obs_id").orderBy(F.col("landed_at").asc_nulls_last(),
                                             F.col("extract_id").asc_nulls_last())
    return reads.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def settle_moved_reads(reads: DataFrame) -> DataFrame:
    """Valid reads in which all copies of an ``obs_id`` name one tag, season and time.

    Where copies disagree, only the copy that counts is left (see :func:`dedupe_reads`); other reads keep their
    copies. Finding them shuffles an id and a hash per read instead of whole reads.
    """
    place = F.xxhash64(*TAG_KEYS, "obs_time").alias("_place")
    moved = stored(reads.select(F.col("obs_id").alias("_id"), place).repartition("_id").groupBy("_id")
                   .agg((F.min("_place") != F.max("_place")).alias("_moved")).where("_moved").select("_id"), "moved-reads")
    if moved.isEmpty():
        return reads
    is_moved = reads["obs_id"].eqNullSafe(moved["_id"])
    return reads.join(moved, is_moved, "left_anti").unionByName(dedupe_reads(reads.join(moved, is_moved, "left_semi")))


def antenna_nodes(antennas: DataFrame) -> DataFrame:
    """One node per (site, antenna); repeated keys keep the smallest node name."""
    return antennas.groupBy("site_code", "antenna_id").agg(F.min("node").alias("_node"))


def map_reads_to_nodes(reads: DataFrame, antennas: DataFrame) -> DataFrame:
    """Add ``node``: the antenna's node, or the site code when the antenna is not configured.

    The antenna sheet is a small table, which Spark broadcasts by its size.
    """
    return (
        reads.join(antenna_nodes(antennas), ["site_code", "antenna_id"], "left")
        .withColumn("node", F.coalesce(F.col("_node"), F.col("site_code")))
        .drop("_node")
    )


def clean_reads(reads: DataFrame, antennas: DataFrame) -> DataFrame:
    """Valid, de-duplicated reads labelled with their node."""
    return map_reads_to_nodes(dedupe_reads(valid_reads(reads)), antennas)


def _changes(node: Column, event: Column, t: Column, prev_node: Column, prev_event: Column,
             prev_t: Column, max_minutes: float | None) -> Column:
    cond = ~node.eqNullSafe(prev_node) | ~event.eqNullSafe(prev_event)
    if max_minutes is not None:
        gap = F.timestamp_diff("MICROSECOND", prev_t, t) > F.lit(int(max_minutes * 60_000_000))
        cond = cond | gap
    return cond


def partial_visits(reads: DataFrame, max_minutes: float | None, slice_days: float,
                   first_columns: Sequence[str] = (), any_flags: Mapping[str, Column] | None = None,
                   copies: bool = False) -> DataFrame:
    """Cleaned reads collapsed within time slices of each tag, in one pass over them.

    With ``copies``, reads may have copies for the same tag and time, of which the first-landed one counts.

    A part starts at a slice's first read and wherever a visit does; ``_part`` counts from 0 in each slice. The part with
    ``_part = 0`` also tells of its slice: the ``first_columns`` of its first read, its number of parts, its last part as
    ``_tail`` if that is another one, and as ``_<name>`` whether ``any_flags[name]`` holds for one of its reads. The reads
    of a slice are together here, so that costs no shuffle.
    """
    width = int(slice_days * 86_400_000_000)
    node, event, t = F.col("node"), F.col("event_type_name"), F.col("obs_time")
    in_slice = Window.partitionBy(*TAG_KEYS, "_slice").orderBy("obs_time", "obs_id")
    whole_slice = Window.partitionBy(*TAG_KEYS, "_slice")
    previous = [F.lag(c).over(in_slice) for c in (node, event, t)]
    starts = previous[2].isNotNull() & _changes(node, event, t, *previous, max_minutes)
    reads = reads.withColumn("_slice", F.floor(_micros(t) / F.lit(width)))
    if copies:
        landed = in_slice.orderBy("obs_time", "obs_id", F.col("landed_at").asc_nulls_last(), F.col("extract_id").asc_nulls_last())
        again = F.lag("obs_time").over(landed).eqNullSafe(t) & F.lag("obs_id").over(landed).eqNullSafe(F.col("obs_id"))
        reads = reads.withColumn("_again", again).where("not _again")
    return (
        reads.withColumns({"_start": starts.cast("int"), "_prev": previous[2]})
        .withColumn("_part", F.sum("_start").over(in_slice))
        .groupBy(*TAG_KEYS, "_slice", "_part", "node", "event_type_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("obs_time").alias("_from"), F.max("obs_time").alias("_to"),
             F.max(F.when(F.col("_start") == 1, F.col("_prev"))).alias("_before"),
             F.min(F.when(F.col("_part") == 0, F.struct("obs_time", "obs_id", *first_columns))).alias("_first"),
             *[F.max(flag).alias(f"_{name}") for name, flag in (any_flags or {}).items()])
        .withColumns({"_parts": F.max("_part").over(whole_slice) + 1,
                      "_tail": F.max(F.struct("_part", *_PART_COLUMNS)).over(whole_slice),
                      **{f"_{name}": F.max(f"_{name}").over(whole_slice) for name in any_flags or {}}})
        .withColumns({"_tail": F.when(F.col("_parts") > 1, F.col("_tail")), **{c: F.col(f"_first.{c}") for c in first_columns}})
        .withColumns({c: F.when(F.col("_part") == 0, F.col(c)) for c in ("_parts", "_tail", *[f"_{name}" for name in any_flags or {}])})
        .drop("_first")
    )


def _slice_places(parts: DataFrame, max_minutes: float | None, first_columns: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """The first and last part of each slice with the ``slot`` of their visits, and per-tag values.

    Only these parts can meet those of another slice, so one row per slice passes through the tag's task. The first part
    of a slice that has parts between the two also names the slice and its number of parts.
    """
    edges = parts.where("_part = 0").select(*TAG_KEYS, "_slice", "_parts", "_tail", *_PART_COLUMNS, *first_columns, *[f"_{name}" for name in flags])
    in_tag, whole_tag = Window.partitionBy(*TAG_KEYS).orderBy("_slice"), Window.partitionBy(*TAG_KEYS)
    so_far = in_tag.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    several = F.col("_parts") > 1
    previous = [F.lag(F.when(several, F.col(f"_tail.{c}")).otherwise(F.col(c))).over(in_tag) for c in ("node", "event_type_name", "_to")]
    head = [F.col(c) for c in ("node", "event_type_name", "_from")]
    goes_on = previous[2].isNotNull() & ~_changes(*head, *previous, max_minutes)
    places = edges.withColumns({"_goes_on": goes_on.cast("int"), "_last_seen": previous[2]})
    places = places.withColumns({
        "_last": F.sum(F.col("_parts") - F.col("_goes_on")).over(so_far), "_before": F.when(F.col("_goes_on") == 0, F.col("_last_seen")),
        **{c: F.first(c).over(so_far) for c in first_columns}, **{f"any_{name}": F.max(f"_{name}").over(whole_tag) for name in flags}})
    between = F.col("_parts") > 2
    first = F.struct((F.col("_last") - F.col("_parts") + 1).alias("slot"), *_PART_COLUMNS,
                     F.when(between, F.col("_slice")).alias("_slice"), F.when(between, F.col("_parts")).alias("_parts"))
    last = F.struct(F.col("_last").alias("slot"), *[F.col(f"_tail.{c}").alias(c) for c in _PART_COLUMNS],
                    F.lit(None).cast("long").alias("_slice"), F.lit(None).cast("long").alias("_parts"))
    return places.select(*TAG_KEYS, *first_columns, *[f"any_{name}" for name in flags],
                         F.inline(F.when(several, F.array(first, last)).otherwise(F.array(first))))


def _visits(reads: DataFrame, max_minutes: float | None, slice_days: float,
            first_columns: Sequence[str] = (), any_flags: Mapping[str, Column] | None = None, copies: bool = False) -> DataFrame:
    """Collapse cleaned reads into visits, numbered per tag and season from 1.

    A visit starts at a tag's first read and whenever the node or event type changes,
    or the time since the previous read exceeds ``max_minutes`` (when given). Reads
    are ordered by ``(obs_time, obs_id)``.

    Every tag is cut into time slices of ``slice_days``, whose reads are collapsed first. The slices of a tag are
    then placed one after the other, and parts of one visit in neighbouring slices are put together, so slice
    edges never show in the result. Neither the reads nor the visits of a tag are gathered in one task: parts between
    the first and last of their slice are whole visits and only learn their place.

    Per-tag values are added in the same pass: ``first_columns`` hold the values of the
    tag's first read, and ``any_<name>`` is true when ``any_flags[name]`` holds for at
    least one of its reads. ``copies`` is that of :func:`partial_visits`.
    """
    flags = list(any_flags or {})
    parts = stored(partial_visits(reads, max_minutes, slice_days, first_columns, any_flags, copies), "partial-visits")
    of_tag = [*first_columns, *[f"any_{name}" for name in flags]]
    # The rows of a tag are together already, so this shuffles nothing. A visit holds the first part of at most one slice
    # with several parts, as it ends there.
    outer = stored(
        _slice_places(parts, max_minutes, first_columns, flags).groupBy(*TAG_KEYS, "slot", "node", "event_type_name", *of_tag)
        .agg(F.sum("_n").alias("_n"), F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.max("_before").alias("_before"),
             F.max("_slice").alias("_slice"), F.max("_parts").alias("_parts")), "outer-visits")
    places = outer.where("_slice is not null").select(
        *[F.col(c).alias(f"_of_{c}") for c in (*TAG_KEYS, "_slice")], F.col("slot").alias("_first_slot"), F.col("_parts").alias("_of_parts"), *of_tag)
    same_slice = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*TAG_KEYS, "_slice")])
    inner = (
        parts.where("_part > 0").select(*TAG_KEYS, "_slice", "_part", *_PART_COLUMNS)
        .join(places, same_slice & (F.col("_part") + 1 < F.col("_of_parts"))).withColumn("slot", F.col("_first_slot") + F.col("_part"))
    )
    columns = [*TAG_KEYS, "slot", *_PART_COLUMNS, *of_tag]
    return outer.select(*columns).unionByName(inner.select(*columns)).select(
        *TAG_KEYS, "slot", "node", "event_type_name", *of_tag, F.col("_n").alias("n_dets"), F.col("_from").alias("min_det"),
        F.col("_to").alias("max_det"), days_between("_from", "_to").alias("duration"), days_between("_before", "_from").alias("travel_time"))


def compress_detections(reads: DataFrame, max_minutes: float | None = None,
                        slice_days: float = config.SLICE_DAYS) -> DataFrame:
    """Visits of every tag, species and season from cleaned, node-labelled reads.

    ``max_minutes=None`` means a long stay at one node is one visit however far
    apart its reads are.
    """
    return _visits(reads, max_minutes, slice_days).select(
        *TAG_KEYS, "node", "event_type_name", "slot", "n_dets", "min_det", "max_det", "duration", "travel_time")


def life_histories(events: DataFrame, antennas: DataFrame, paths: DataFrame,
                   recode: Mapping[str, str] = config.STR_RECODE) -> DataFrame:
    """Visits of each tag over its whole life, with direction of travel and the final path.

    ``events`` come from a complete tag history, without read ids; events of one tag at
    the same second are ordered by site, antenna and event type.
    """
    order = F.struct(*[x for c in ("site_code", "antenna_id", "event_type_name") for x in (F.col(c).isNull(), F.col(c))])
    labelled = map_reads_to_nodes(events, antennas).withColumns({
        "obs_id": order, "species": F.lit(""), "spawn_yr": F.lit(0), "node": recoded(recode)})
    # Used for the visits and for their directions.
    visits = stored(_visits(labelled, None, config.LIFE_SLICE_DAYS), "life-histories")
    moves = movement_direction(visits, paths, max_obs_date=dt.date(9999, 1, 1)).select("tag_code", "slot", "direction", "keep")
    return visits.join(moves, ["tag_code", "slot"]).select(
        "tag_code", "slot", "node", "event_type_name", "n_dets", "min_det", "max_det", "direction", "keep")


def recoded(recode: Mapping[str, str]) -> Column:
    """``node`` with the listed names replaced."""
    node = F.col("node")
    for old, new in recode.items():
        node = F.when(F.col("node") == old, F.lit(new)).otherwise(node)
    return node


def ingest_visits(reads: DataFrame, antennas: DataFrame,
                  basin_nodes: Sequence[str] = config.BASIN_NODES,
                  recode: Mapping[str, str] = config.STR_RECODE,
                  max_minutes: float | None = None,
                  slice_days: float = config.SLICE_DAYS) -> DataFrame:
    """Enriched visits of the tags that reached the basin, all species and seasons.

    Steps: drop reads without tag or time, keep the first-landed copy of each read,
    label nodes, compress into visits, attach the tag's first-read marks, keep every
    visit of tags seen at any basin node, then recode trap and weir nodes to STR
    (after compression, so the recoded visits are not merged).

    The reads are shuffled once, by tag and time slice, after a pass over their ids; only partial visits are shuffled
    after that.
    """
    seen = {"basin": F.col("node").isin(list(basin_nodes))}
    reads = map_reads_to_nodes(settle_moved_reads(valid_reads(reads)), antennas)
    out = _visits(reads, max_minutes, slice_days, MARK_COLUMNS, seen, copies=True).where("any_basin")
    out = out.withColumn("node", recoded(recode))
    return out.select(*VISIT_COLUMNS)


def first_mark_per_tag(reads: DataFrame, columns: Sequence[str] = ("file_id", *MARK_COLUMNS)) -> DataFrame:
    """One mark record per (species, season, tag) from the tag's first read.

    First means smallest ``(obs_time, obs_id)``; copies of one read are ordered by
    landing, so the first-landed copy wins. Later reads never override the record.
    The minimum of a struct is an aggregate, so a hot tag is reduced map-side. Tasks sort their reads for it with all
    ``columns``, so name only those that are needed.
    """
    r = valid_reads(reads)
    cols = list(columns)
    first = F.min(F.struct("obs_time", "obs_id", "landed_at", "extract_id", *cols)).alias("_first")
    return r.groupBy(*TAG_KEYS).agg(first).select(*TAG_KEYS, *[F.col(f"_first.{c}").alias(c) for c in cols])


def tags_seen_at(visits: DataFrame, nodes: Sequence[str] = config.TIMING_NODES,
                 keys: Sequence[str] = TAG_KEYS) -> DataFrame:
    """Every visit of each tag that has at least one visit at a listed node."""
    seen = visits.where(F.col("node").isin(list(nodes))).select(*keys).distinct()
    return visits.join(seen, list(keys), "left_semi")


def first_detection(visits: DataFrame, keys: Sequence[str] = ("spawn_yr", "tag_code", "node")) -> DataFrame:
    """Exactly one earliest visit per group: smallest ``min_det`` (NULL last), then smallest slot."""
    best = F.min(F.struct(F.col("min_det").isNull().alias("_nul"), "min_det", "slot")).alias("_b")
    return visits.groupBy(*keys).agg(best).select(*keys, F.col("_b.slot").alias("slot"),
                                                  F.col("_b.min_det").alias("min_det"))


def first_detection_ties(visits: DataFrame, keys: Sequence[str] = ("spawn_yr", "tag_code", "node"),
                         drop_groups_with_null: bool = False) -> DataFrame:
    """All visits tied for the earliest ``min_det`` of their group.

    With ``drop_groups_with_null`` a group with any NULL ``min_det`` gives no rows.
    Implemented as an aggregate and an equi-join, so a hot group is never gathered
    into one window partition.
    """
    keys = list(keys)
    mins = visits.groupBy(*keys).agg(
        F.min("min_det").alias("_min"),
        (F.count("min_det") == F.count(F.lit(1))).alias("_complete"),
    )
    if drop_groups_with_null:
        mins = mins.where(F.col("_complete"))
    mins = mins.where(F.col("_min").isNotNull()).select(*keys, F.col("_min").alias("min_det"))
    return visits.join(mins, keys + ["min_det"], "left_semi")


def distinct_tags(visits: DataFrame) -> DataFrame:
    """Distinct (species, season, tag, node) combinations."""
    return visits.select("species", "spawn_yr", "tag_code", "node").distinct()
