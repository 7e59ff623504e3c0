"""Vector search against a full sort, archives by round trip, and the pipeline over a small corpus."""

from __future__ import annotations

import base64
import hashlib
import io
import math
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tagflow.llm import exact_search, web_archive
from tagflow.session import new_work_dir


def test_top_k_against_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATE_CELLS", 64)
    monkeypatch.setattr(exact_search, "QUERY_CELLS", 16)
    rows = [(i, [math.sin(i * 7 % 23 + k) for k in range(4)]) for i in range(300)]
    odd = [(1000, None), (1001, [0.1, None, 0.2, 0.3]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4), (1004, []),
           (1005, [0.5, 0.5]), (1050, [0.25, 0.75]), (None, [1.0] * 4), rows[9]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    valid = {i: [math.floor(256 * float(F32(x))) for x in v] for i, v in [*rows, odd[5], odd[6]]}
    expected = set()
    for q, a in valid.items():
        if q % 50 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in valid.items() if i != q and len(a) == len(b))
            expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best[:5], 1)}
    assert {tuple(r) for r in exact_search.top_k(table, F.col("vec_id") % 50 == 0).collect()} == expected
    assert exact_search.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def F32(x: float) -> float:
    """``x`` as a 32-bit float stores it."""
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a/1", "<p>same</p>"), (2, "http://a/2\r\nWARC-Type: x", "<p>same</p>"), (7, None, "é" * 300_000), (8, "http://b", None),
             (9, "http://c", ""), (10, "http://d", "a\r\n\r\nb WARC/1.1\r\n\r\n"), (None, "http://e", "<p>no id</p>"), (2, "http://a/2", "<p>same</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha1", F.lit("x"))
    archives = web_archive.write_archives(table, new_work_dir(spark, "archives"))
    got = web_archive.assemble(web_archive.read_archives(archives)).collect()
    last = {html or "": max(i or -1 for i, _, h in pages if (h or "") == (html or "")) for _, _, html in pages}
    expected = []
    for i, _, html in pages:
        data, stored = (html or "").encode(), last[html or ""]
        revisit = i is not None and stored != i
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", stored if revisit else None))
    found = [(web_archive.page_of(r.capture.record_id), r.capture.payload_bytes, r.capture.payload_digest, r.capture.record_type,
              web_archive.page_of(r.capture.refers_to)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert all(r.request.block.startswith("GET ") and r.metadata.block.startswith("payload-bytes") for r in got)
    assert web_archive.write_archives(table.limit(0), new_work_dir(spark, "archives")).count() == 0


def test_archive_records_cross_read_blocks():
    page = {"page_id": 3, "url": "u", "html": "x" * 3_000_000, "sha1": hashlib.sha1(b"x" * 3_000_000).hexdigest(), "response_id": None, "revisit": False}
    records = list(web_archive.parse_archive(io.BytesIO(web_archive.capture_records(page) * 2)))
    assert [r["record_type"] for r in records] == ["response", "request", "metadata"] * 2
    assert records[3]["payload_bytes"] == 3_000_000


def test_pipeline_keeps_one_copy_and_every_clean_document(spark, docs, corpus, tokenizers):
    """Null and repeated ids, repeated rows and a column named like one of the operators' own go through every stage."""
    extra = [(corpus[20][0], "Another text that shares its id with an earlier one, in words of its own.", "en", "b")]
    table = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(extra, "doc_id long, text string, lang string, source string"))
    steps, current = {}, table.withColumn("n_chars", F.length("text").cast("long")).withColumn("lang_pred", F.lit("x")).withColumn("row", F.lit(7))
    for name, stage in corpus_pipeline.STAGES:
        before, current = current.columns, stage(spark, current, "").cache()
        if name != "segmentation":
            assert current.columns == before
            steps[name] = Counter((r.doc_id, r.text) for r in current.select("doc_id", "text").collect())
    rows = [(i, t) for i, t, *_ in [*corpus, *extra]]
    assert steps["language identification"] == Counter((i, t) for i, t in rows if any(map(str.isalpha, t or "")))
    left = steps["near-duplicates"]
    ids = [i for i, t in rows if t == corpus[3][1]]
    assert len(ids) == 3 and [i for i, t in left if t == corpus[3][1]] == [min(ids)]
    assert set(left.values()) == {1} and left[extra[0][:2]] == 1 and left[corpus[20][:2]] == 1
    assert (None, corpus[2][1]) not in left and left[corpus[2][:2]] == 1
    assert {i for i, _ in steps["repeated passages"]} == {i for i, _ in left}
    assert {i for i, _ in steps["source mix"]} <= {i for i, _ in left} and current.where("rank = 1").count() == sum(steps["source mix"].values())
    assert Counter(r["rank"] for r in current.select("rank").collect()) == dict.fromkeys((1, 2, 3), sum(steps["source mix"].values()))
