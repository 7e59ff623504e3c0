"""Number the rows of a whole table in order, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.session import stored


def numbered(df: DataFrame, order: Sequence[Column | str], name: str = "position", within: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``name``, a long that counts from 1 in ``order``, anew for each value of the ``within`` columns.

    The rows are sorted by ranges and written; a row's number is its place in its range
    plus the number of rows in the ranges before, of which there is one per task. The
    ``within`` columns must not be null.
    """
    within = list(within)
    ranges = df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    rows = stored(ranges.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    task, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*within, task.alias("_task")).agg(F.count("*").alias("_n"), F.min(place).alias("_first"))
    # Written out: Spark sees how small it is and does not move the rows again to join it.
    offsets = stored(counts.select(*within, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset")), "offsets")
    return (rows.withColumn("_task", task).join(offsets, [*within, "_task"])
            .withColumn(name, F.col("_offset") + place + 1).drop("_task", "_offset", "_id"))
