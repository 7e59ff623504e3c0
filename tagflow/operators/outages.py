"""Silent days of arrays, found in the reads themselves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow import config
from tagflow.operators.detections import dedupe_reads, recoded, valid_reads


def detect_outages(reads: DataFrame, antennas: DataFrame, paths: DataFrame, outages: DataFrame,
                   nodes: Sequence[str] = config.WATCHED_NODES, recode: Mapping[str, str] = config.STR_RECODE) -> DataFrame:
    """Runs of days without a read between a node's first and last read of a season.

    Each silent run comes with the tags that passed meanwhile: those read above the node during the
    run and never at the node that season. ``reported`` tells whether ``outages`` covers any of its days.

    A read that landed more than once counts where and when its first copy says. Reads are then
    reduced to one row per tag, node and day; everything after that joins on season,
    node and day.
    """
    seen = (dedupe_reads(valid_reads(reads)).join(antennas.select("site_code", "antenna_id", "node").distinct(), ["site_code", "antenna_id"])
            .select("spawn_yr", "tag_code", recoded(recode).alias("node"), F.to_date("obs_time").alias("day")).distinct())
    days = seen.where(F.col("node").isin(list(nodes))).select("spawn_yr", "node", "day").distinct()
    before = F.lag("day").over(Window.partitionBy("spawn_yr", "node").orderBy("day"))
    silent = (days.withColumn("_before", before).where(F.datediff("day", "_before") > 1)
              .select("spawn_yr", "node", F.date_add("_before", 1).alias("start_date"), F.date_sub("day", 1).alias("end_date")))
    run = ["spawn_yr", "node", "start_date", "end_date"]
    by_day = silent.withColumn("day", F.explode(F.sequence("start_date", "end_date")))
    above = paths.select(F.col("node").alias("_above"), F.explode("path").alias("node")).where("_above <> node")
    passing = (by_day.join(above, "node")
               .join(seen.select("spawn_yr", "day", "tag_code", F.col("node").alias("_above")), ["spawn_yr", "day", "_above"])
               .select(*run, "tag_code").distinct()
               .join(seen.select("spawn_yr", "node", "tag_code"), ["spawn_yr", "node", "tag_code"], "left_anti"))
    missed = passing.groupBy(*run).agg(F.count("*").alias("tags_missed"))
    down = outages.select(F.col("spawn_yr"), "node", F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()
    known = by_day.join(down, ["spawn_yr", "node", "day"], "left_semi").select(*run).distinct().withColumn("_known", F.lit(True))
    return silent.join(missed, run, "left").join(known, run, "left").select(
        *run, (F.datediff("end_date", "start_date") + 1).cast("long").alias("days"),
        F.coalesce("tags_missed", F.lit(0)).cast("long").alias("tags_missed"), F.coalesce("_known", F.lit(False)).alias("reported"))
