"""Draw the documents that look most like a target corpus, by importance resampling.

Texts are bags of hashed word n-grams. A bucket's gain is the log ratio of how common it is in
the target and in the documents, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and keeping the highest scores draws documents without
replacement in proportion to the exponential of their weights. The gains are one short array
that every task holds; the cut-off of the draw is found by distributed selection, so only the
documents drawn are ever sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.numbering import numbered
from tagflow.session import stored

#: Letters A to Z become lower case; other ASCII characters than letters and digits separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Bytes of a text that are cut into words at a time.
_BLOCK = 1 << 20
#: Random keys that each pass of the selection compares all rows with.
PIVOTS = 24


@dataclass(frozen=True)
class Resampling:
    """What is drawn: ``percent`` of the documents with at least ``min_words`` words."""

    ngram: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


def _word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time, so that a very long text is never a list of words at once."""
    data = (text or "").encode().translate(_FOLD)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _BLOCK) if start + _BLOCK < len(data) else -1
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def feature_buckets(text: str | None, ngram: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a text: the number of words, and the buckets of the runs of 1 to ``ngram`` words that end in them."""
    tail: list[bytes] = []
    for words in _word_blocks(text):
        hashes = [map(zlib.crc32, words)]
        joined = tail + words
        for n in range(2, ngram + 1):
            first = max(0, len(tail) - n + 1)
            runs = zip(*[joined[first + k :] for k in range(n)], strict=False)
            hashes.append(map(zlib.crc32, map(b" ".join, runs)))
        yield len(words), np.concatenate([np.fromiter(h, np.int64) for h in hashes]) % buckets
        tail = joined[-(ngram - 1) :] if ngram > 1 else []


def bucket_counts(texts: DataFrame, how: Resampling) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket: one array of fixed length for each task, summed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(how.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text.as_py(), how.ngram, how.buckets):
                    totals += np.bincount(found, minlength=how.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(how.buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, with one added to every count."""
    in_source, in_target = float(source.sum() + source.size), float(target.sum() + target.size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_source / ((s + 1.0) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a standard Gumbel variable that depends on the seed and the id alone."""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(key[:8], 16) + 0.5) / 2**32)))


def scored(docs: DataFrame, gains: np.ndarray, how: Resampling) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                n_words = n_features = total = 0
                for words, found in feature_buckets(text.as_py(), how.ngram, how.buckets):
                    n_words, n_features, total = n_words + words, n_features + found.size, total + int(gains[found].sum())
                weight = total // n_features if n_features else 0
                rows.append((n_words, n_features, weight, weight + gumbel_noise(doc_id, how.seed)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns]],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _above(key: tuple[int, int]) -> Column:
    """Rows that come before ``key``, a score and a doc_id, when the best come first."""
    score, doc_id = key
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def _equal(key: tuple[int, int]) -> Column:
    return (F.col("score") == key[0]) & (F.col("doc_id") == key[1])


def select_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th key of ``rows``, counting from 1: the highest ``score``, then the smallest ``doc_id``.

    Each pass draws some of the keys that are left at random, counts exactly the rows before, at and after each, and
    keeps those between the two that enclose the ``k``-th. The rows themselves are never sorted.
    """
    left, before, turn = rows, 0, 0
    while True:
        turn += 1
        drawn = left.select("score", "doc_id").orderBy(F.xxhash64("doc_id", "score", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({(r.score, r.doc_id) for r in drawn}, key=lambda p: (-p[0], p[1]))
        counts = left.agg(*[F.count_if(c(p)) for p in pivots for c in (_above, _equal)]).first()
        low = high = None
        for i, pivot in enumerate(pivots):
            above, equal = before + counts[2 * i], counts[2 * i + 1]
            if above < k <= above + equal:
                return pivot
            if k <= above:
                high = pivot
                break
            low = (pivot, above + equal)
        if high is not None:
            left = left.where(_above(high))
        if low is not None:
            left, before = left.where(~_above(low[0]) & ~_equal(low[0])), low[1]


def resample(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored. Returns one row per row of
    ``docs`` with ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if not drawn).

    A null text has no words. A document without features has weight 0 and can't be drawn unless ``min_words`` is 0. Rows
    that repeat a ``doc_id`` are scored, counted and drawn one by one; a row without a ``doc_id`` is scored and never drawn, nor
    counted for the percentage. An empty table gives an empty result; an empty target prefers rare features.
    """
    gains = bucket_gains(bucket_counts(docs, how), bucket_counts(target, how))
    rows = stored(scored(docs, gains, how), "importance-scores")
    eligible = (F.col("n_words") >= how.min_words) & F.col("doc_id").isNotNull()
    k = how.percent * rows.where(eligible).count() // 100
    if k == 0:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    last = select_key(rows.where(eligible), k)
    drawn = eligible & (_above(last) | _equal(last))
    ranked = numbered(rows.where(drawn), [F.col("score").desc(), F.col("doc_id")], "rank")
    # Rows that share the last key are equal in all that counts here; those beyond the number wanted are not drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
