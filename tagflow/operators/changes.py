"""What changed between two states of the visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators.detections import TAG_KEYS
from tagflow.schemas import VISIT_COLUMNS


def visit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per tag and season whose visits differ, in any column, between ``before`` and ``after``.

    ``change`` is 'added' for a tag without visits before, 'removed' for one without visits after, else
    'changed'; ``since`` is the start of the earliest visit that only one side holds. NULL equals NULL.

    Equal visits of both sides meet in an aggregate over all columns, which spreads a tag with many
    visits; per tag only counts are put together.
    """
    sides = before.select(*VISIT_COLUMNS, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionAll(
        after.select(*VISIT_COLUMNS, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    visits = sides.groupBy(*VISIT_COLUMNS).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    differs = F.col("_before") != F.col("_after")
    tags = visits.groupBy(*TAG_KEYS).agg(
        F.sum("_before").alias("visits_before"), F.sum("_after").alias("visits_after"),
        F.min(F.when(differs, F.col("min_det"))).alias("since"), F.max(differs).alias("_differs"))
    change = (F.when(F.col("visits_before") == 0, F.lit("added")).when(F.col("visits_after") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return tags.where("_differs").select(*TAG_KEYS, change.alias("change"), "visits_before", "visits_after", "since")
