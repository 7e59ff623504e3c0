"""Landing a batch: reads of the batch, rows set aside and the merged table."""

from __future__ import annotations

import datetime as dt

from tagflow.schemas import TAG_READS
from tagflow.session import new_work_dir
from tagflow.streaming import land_reads

FAR = 3 * land_reads.IDS_PER_RANGE


def _read(obs_id, extract, tag="T1"):
    day = dt.datetime(2026, 6, extract)
    known = {"obs_id": obs_id, "species": "Chinook", "spawn_year": 2026, "tag_code": tag, "site_code": "SFG", "antenna_id": "A1",
             "obs_time": day, "event_type_name": "Observation", "extract_id": extract, "landed_at": day}
    return tuple(known.get(f.name) for f in TAG_READS.fields)


def test_a_batch_is_read_once_to_set_rows_aside_and_once_to_merge(spark):
    root, rows = new_work_dir(spark, "test-land"), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            rows.add(part.num_rows)
            yield part

    # Made-up batches: copies in one batch and across batches, a read without id, reads without a tag, and one batch of only those.
    batches = [[_read(1, 5), _read(1, 4), _read(FAR, 5), _read(None, 5), _read(2, 5, None)], [_read(3, 6, None), _read(FAR, 6, " ")],
               [_read(1, 2), _read(4, 7), _read(None, 7)], [_read(1, 5), _read(1, 4), _read(FAR, 5), _read(5, 5, None)]]
    tables = []
    for batch_id, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, TAG_READS).coalesce(1).mapInArrow(counted, TAG_READS)
        rows.value = 0
        land_reads.land_batch(spark, frame, batch_id, f"{root}/landed", f"{root}/aside")
        assert rows.value == 2 * len(batch)
        tables.append(sorted(((r.obs_id, r.extract_id) for r in spark.read.parquet(f"{root}/landed").collect()), key=str))
    assert tables[0] == tables[1] == [(1, 4), (FAR, 5), (None, 5)]
    assert tables[2] == tables[3] == [(1, 2), (FAR, 5), (4, 7), (None, 7)]
    aside = spark.read.parquet(f"{root}/aside").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in aside} == {0: 1, 1: 2, 3: 1}
