"""Land read extracts into one de-duplicated reads table, batch by batch.

The stream reads landed extract files in arrival order. Each micro-batch is validated;
failing rows are quarantined under the batch's id, and valid rows are merged into the
reads table, which holds one row per ``obs_id`` after every batch: the copy landed first
(ties: smaller ``extract_id``). The table is partitioned by ranges of ``obs_id``, and a
batch reads and replaces only the ranges it touches.

Merging the same rows again changes nothing, so a batch replayed after a failure is
harmless, and the result does not depend on arrival order or batch split. Progress is in
the stream's checkpoint, so a restart resumes after the last committed batch. No watermark
is used: a read may land any time after it was made.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.schemas import TAG_READS
from tagflow.session import path_exists
from tagflow.sources.observations import failure_reason, split_valid

LANDED_COLUMNS = ("obs_id", "species", "spawn_yr", "tag_code", "site_code", "antenna_id", "obs_time",
                  "event_type_name", "extract_id", "landed_at")


#: Read ids in one partition of the reads table.
IDS_PER_RANGE = 10_000_000


def _id_range() -> Column:
    return F.floor(F.col("obs_id") / IDS_PER_RANGE)


def merge_reads(spark: SparkSession, rows: DataFrame, table_dir: str, touched: Collection[int] | None = None) -> None:
    """Merge valid reads into the table at ``table_dir`` by ``obs_id``.

    ``touched`` are the ranges of ids that ``rows`` fall into; without it, ``rows`` are read once more to find them.
    """
    new = rows.select(*LANDED_COLUMNS).withColumn("id_range", _id_range())
    if touched is None:
        touched = [r.id_range for r in new.select("id_range").distinct().collect()]  # one value per range of ids
    if path_exists(spark, table_dir):
        new = new.unionByName(spark.read.parquet(table_dir).where(F.col("id_range").isin(touched)))
    w = Window.partitionBy("obs_id").orderBy("landed_at", "extract_id")
    merged = new.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")
    # The ranges can be read and replaced in one job: a dynamic overwrite replaces them after all rows are written.
    (merged.hint("rebalance", "id_range").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(table_dir))


def quarantine(bad: DataFrame, batch_id: int, quarantine_dir: str) -> None:
    """Set a batch's failing rows aside under its id."""
    (bad.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_dir))


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landed_dir: str, quarantine_dir: str) -> None:
    """Set a batch's failing rows aside and merge the others into the reads table.

    Each use of ``batch`` reads its files again, so the ranges of ids to merge are noted while failing rows are set aside.
    """
    seen = Observation()
    ranges = F.collect_set(F.when(failure_reason().isNull(), _id_range())).alias("ranges")
    quarantine(split_valid(batch.observe(seen, ranges))[1], batch_id, quarantine_dir)
    merge_reads(spark, split_valid(batch)[0], landed_dir, seen.get["ranges"])


def run_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
               on_batch: Callable[[DataFrame, int], None], max_files_per_trigger: int = 1,
               available_now: bool = True, fmt: str = "parquet"):
    """Run a file stream of landed extracts through ``on_batch`` (``foreachBatch``).

    With ``available_now`` the stream processes what has landed and stops; run it
    again (or on a schedule) to pick up later extracts from the checkpoint.
    """
    stream = (spark.readStream.schema(TAG_READS).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger).load(source_dir))
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_land_reads(spark: SparkSession, source_dir: str, landed_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Land every extract under ``source_dir`` and return the de-duplicated reads table."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, batch_id, landed_dir, quarantine_dir)

    run_stream(spark, source_dir, checkpoint_dir, on_batch, max_files_per_trigger)
    return spark.read.parquet(landed_dir).select(*LANDED_COLUMNS)
