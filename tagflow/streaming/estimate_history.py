"""Keep a record of the season's estimate by landing day while extracts arrive.

Each micro-batch stores its reads of the season under its batch id and publishes the record of all days anew, also under its
id. A read counts from the day on which it landed, not from when the stream sees it, so an extract that
reaches the stream late corrects every day since, and the record does not depend on arrival order or batch split. A
batch that runs again after a stop writes the same folders again; extracts delivered twice hold copies of reads that are
known already.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow import config
from tagflow.schemas import TAG_READS
from tagflow.session import list_dir, path_exists
from tagflow.streaming.land_reads import run_stream


def published_history(spark: SparkSession, work_dir: str, batch_id: int | None = None) -> DataFrame | None:
    """The record that the last complete batch published, or that of ``batch_id``; None if there is none."""
    root = f"{work_dir.rstrip('/')}/history"
    batches = [int(name.split("=")[1]) for name in list_dir(spark, root) if path_exists(spark, f"{root}/{name}/_SUCCESS")]
    if not batches or batch_id is not None and batch_id not in batches:
        return None
    return spark.read.parquet(f"{root}/batch_id={max(batches) if batch_id is None else batch_id}")


def stream_estimate_history(spark: SparkSession, source_dir: str, work_dir: str, estimate: Callable[[DataFrame], DataFrame],
                            species: str = config.SPECIES, season: int = config.CURRENT_SEASON, max_files_per_trigger: int = 1) -> DataFrame | None:
    """Run the record over every landed extract and return it as last published.

    ``estimate`` makes the record from the season's reads. ``work_dir`` holds ``reads/``, ``history/`` and the stream's
    ``checkpoint/``; use it again to go on after a stop. Batches without reads of the season publish nothing.
    """
    root = work_dir.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"{root}/reads/batch_id={batch_id}"
        batch.where((F.col("species") == species) & (F.col("spawn_year") == season)).write.mode("overwrite").parquet(own)
        if not spark.read.schema(TAG_READS).parquet(own).isEmpty():
            reads = spark.read.schema(TAG_READS).parquet(f"{root}/reads")
            estimate(reads).write.mode("overwrite").parquet(f"{root}/history/batch_id={batch_id}")

    run_stream(spark, source_dir, f"{root}/checkpoint", on_batch, max_files_per_trigger)
    return published_history(spark, root)
