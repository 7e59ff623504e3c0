"""Visits after a batch: touched tags are computed anew, all others are taken over."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagflow.operators.detections import ingest_visits
from tagflow.session import new_work_dir, stored
from tagflow.sources import snapshots
from tagflow.sources.tables import read_table
from tagflow.streaming.season_refresh import refresh_after_batch, refreshed_visits


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_touched_tags_are_computed_anew_and_others_taken_over(spark, sf0001):
    antennas = read_table(spark, sf0001, "site_antennas")
    reads = read_table(spark, sf0001, "tag_reads").where("spawn_year = 2026 and tag_code is not null and obs_time is not null")
    newest = F.col("landed_at") > F.lit("2026-08-10 00:00:00 UTC").cast("timestamp")
    # Made-up copies that name another tag: landed before the read itself, and after it.
    ids = [r.obs_id for r in reads.where(~newest).select("obs_id").distinct().orderBy("obs_id").limit(40).collect()]
    other_tag = F.concat(F.lit("copy-"), F.col("obs_id") % 3)
    early = reads.where(F.col("obs_id").isin(ids[:20])).withColumns({"landed_at": F.col("landed_at") - F.expr("interval 1 year"), "tag_code": other_tag})
    late = reads.where(F.col("obs_id").isin(ids[20:])).withColumns({"landed_at": F.col("landed_at") + F.expr("interval 1 year"), "tag_code": other_tag})
    batch = stored(reads.where(newest).unionAll(early), "test-batch")
    landed_before = stored(reads.where(~newest).unionAll(late), "test-landed")
    landed = landed_before.unionAll(batch)
    before, want = stored(ingest_visits(landed_before, antennas), "test-before"), stored(ingest_visits(landed, antennas), "test-want")
    assert batch.count() > 20 and not _same(before, want)
    assert _same(refreshed_visits(batch, landed, antennas, before), want)
    assert _same(refreshed_visits(batch, landed, antennas, None), want)
    # A mark on the visits of a tag that the batch does not touch is still there afterwards.
    touched = landed.join(batch.select("obs_id"), "obs_id", "left_semi").select("tag_code").distinct()
    tag = before.join(touched, "tag_code", "left_anti").orderBy("tag_code").first().tag_code
    marked = before.withColumn("flags", F.when(F.col("tag_code") == tag, F.lit("taken over")).otherwise(F.col("flags")))
    got = refreshed_visits(batch, landed, antennas, marked)
    assert {r.tag_code for r in got.where("flags = 'taken over'").collect()} == {tag}


def test_a_batch_is_read_once_for_each_place_it_is_written_to(spark, sf0001):
    antennas, reads = read_table(spark, sf0001, "site_antennas"), read_table(spark, sf0001, "tag_reads").where("spawn_year > 2024")
    rows, root = spark.sparkContext.accumulator(0), new_work_dir(spark, "test-refresh")

    def counted(parts):
        for part in parts:
            rows.add(part.num_rows)
            yield part

    def refresh(batch, batch_id):
        return refresh_after_batch(spark, batch.mapInArrow(counted, batch.schema), batch_id, antennas, f"{root}/landed", f"{root}/aside", f"{root}/snapshots")

    # Made-up batch without a read that can be used, before and after one with such reads.
    unusable = reads.limit(5).withColumn("tag_code", F.lit(None).cast("string"))
    assert refresh(unusable, 0) is None
    rows.value = 0
    published = refresh(reads, 1)
    assert rows.value == 2 * reads.count()
    assert refresh(unusable, 2) is None
    visits = snapshots.scan_latest_snapshot(spark, f"{root}/snapshots", published).drop("snapshot_id", "update_dttm")
    assert _same(visits, ingest_visits(reads, antennas))
    assert spark.read.parquet(f"{root}/aside").where("batch_id <> 1").count() == 10
