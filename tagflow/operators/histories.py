"""Capture histories and the checks built on them.

A history is one row per tag and season with a 0/1 column per array. It is a
conditional aggregate (``max(node = X)``), which combines map-side, so a tag
with many visits never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import safe_div


def capture_histories(visits: DataFrame, nodes: Sequence[str] = config.HISTORY_NODES,
                      weir_nodes: Sequence[str] = ("SALSFW", "STR")) -> DataFrame:
    """0/1 detection history per (season, tag) over ``nodes``, plus ``SF_weir``."""
    cols = [F.max(F.when(F.col("node") == n, 1).otherwise(0)).cast("int").alias(n) for n in nodes]
    cols.append(F.max(F.when(F.col("node").isin(list(weir_nodes)), 1).otherwise(0)).cast("int").alias("SF_weir"))
    return visits.groupBy("spawn_yr", "tag_code").agg(*cols)


def conditional_detection(histories: DataFrame) -> DataFrame:
    """Per season: share of tags seen upstream that SFG also saw, and that KRS also saw."""
    krs_any = F.greatest("KRS", "KRS_D", "KRS_U") == 1
    weir = F.col("SF_weir") == 1
    sfg_base = krs_any | weir
    per = histories.groupBy("spawn_yr").agg(
        F.sum(F.when(sfg_base, 1).otherwise(0)).cast("long").alias("_n_sfg"),
        F.sum(F.when(sfg_base & (F.col("SFG") == 1), 1).otherwise(0)).alias("_k_sfg"),
        F.sum(F.when(weir, 1).otherwise(0)).cast("long").alias("_n_krs"),
        F.sum(F.when(weir & krs_any, 1).otherwise(0)).alias("_k_krs"),
    )
    sfg = per.select("spawn_yr", F.lit("SFG").alias("site"), F.col("_n_sfg").alias("n_tags"),
                     safe_div("_k_sfg", "_n_sfg").alias("p"))
    krs = per.select("spawn_yr", F.lit("KRS").alias("site"), F.col("_n_krs").alias("n_tags"),
                     safe_div("_k_krs", "_n_krs").alias("p"))
    return sfg.unionByName(krs)


def pooled_detection(conditional: DataFrame) -> DataFrame:
    """Total tags and the unweighted mean rate over seasons, per site."""
    return conditional.groupBy("site").agg(F.sum("n_tags").cast("long").alias("n_tags"),
                                           F.avg("p").alias("p_mean"))


def size_class_counts(visits: DataFrame, nodes: Sequence[str] = ("KRS_D", "KRS_U"),
                      cutoff: float = config.JACK_CUTOFF_MM) -> DataFrame:
    """Distinct dam-tagged tags at the KRS arrays split into jack and adult by length."""
    size = (F.when(F.col("length") < cutoff, F.lit("jack"))
            .when(F.col("length") >= cutoff, F.lit("adult")))
    return (visits.where((F.col("rel_site") == "LGRLDR") & F.col("node").isin(list(nodes)))
            .withColumn("size", size)
            .groupBy("size").agg(F.countDistinct("tag_code").alias("n_tags")))


def mark_date_histogram(visits: DataFrame, node: str = "KRS_D", bins: int = 30) -> DataFrame:
    """Equal-width histogram of tagging dates of distinct wild dam-tagged fish seen at ``node``.

    The range of tagging days is cut into ``bins`` bins; the latest day falls in the
    last bin; empty bins are kept with 0.
    """
    tags = (visits.where((F.col("node") == node) & (F.col("rel_site") == "LGRLDR")
                         & (F.col("mark_rear_type_name") == "W") & F.col("mark_date").isNotNull())
            .select("tag_code", F.unix_date("mark_date").alias("_d")).distinct())
    rng = tags.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    span, at = F.col("_hi") - F.col("_lo"), F.col("_d") - F.col("_lo")
    # Whole days, so that a day on an edge falls in the bin it opens; the last day closes the last bin.
    number = F.when(at == span, F.lit(bins)).otherwise(F.expr(f"(_d - _lo) * {int(bins)} div (_hi - _lo) + 1"))
    # The range table is one aggregate row; it is attached by a constant key.
    binned = (tags.withColumn("_k", F.lit(1)).join(F.broadcast(rng.withColumn("_k", F.lit(1))), "_k")
              .withColumn("bin", number.cast("int"))
              .groupBy("bin").agg(F.countDistinct("tag_code").alias("n_tags")))
    grid = (rng.where(F.col("_lo").isNotNull())
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .withColumn("bin_start", F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    return (grid.join(binned, "bin", "left")
            .select("bin", "bin_start", F.coalesce(F.col("n_tags"), F.lit(0)).cast("long").alias("n_tags")))
