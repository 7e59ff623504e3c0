"""Near-duplicate documents: circulant MinHash, bands, and exact comparison of the shingle sets.

Two permutations of the 32-bit numbers make the whole signature: the first scrambles the shingles,
the second is applied after a circular shift by 0, 1, 2, ... places, one shift for each coordinate. Documents
that agree in a band of coordinates are candidates. The candidates form clusters; the full sets of each cluster
meet in tasks of bounded size, where every link is confirmed and no pair is left out
unless its documents are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm.components import connected_components
from tagflow.llm.words import mix, run_hashes, word_hashes
from tagflow.session import stored

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Shingles that are compared in one task; larger clusters are cut into blocks of half that size.
TASK_SHINGLES = 1 << 20
_CELLS = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Shingle length, least Jaccard similarity in percent, and the shape of the signature.

    With 44 bands of 8 coordinates a pair at 80 percent is missed once in 3,000 times, one at 85 percent
    once in a million times; a pair at 25 percent becomes a candidate once in 1,500 times. More coordinates in a
    band and more bands suit a higher percentage: 36 bands of 10 miss a pair at 85 percent once in 2,700 times.
    """

    words: int = 5
    percent: int = 80
    bands: int = 44
    rows: int = 8


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A-Z in lower case; of all its
    words if there are fewer."""
    hashes = word_hashes((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not hashes.size:
        return hashes
    return np.unique(run_hashes(hashes, min(words, hashes.size)))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of circulant MinHash."""
    first = (shingles >> np.uint64(32)).astype(np.uint32)  # scrambled by the hash already
    out = np.empty(size, dtype=np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    step = max(1, _CELLS // first.size)
    for k in range(0, size, step):
        x = first + shifts[k : k + step]
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0x27D4EB2F)
        out[k : k + step] = x.min(axis=1)
    return out


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    coordinates = signature(shingles, bands * rows).reshape(bands, rows).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)
    for column in coordinates.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group; sets at least ``percent`` similar are in one group.

    A set is compared with all others at once, by counting its shingles in their lists. Sets
    outside the largest group come first; when all sets that are left are in one group, the rest of the pairs
    can't change the result.
    """
    sizes = np.array([s.size for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles, where, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(where, kind="stable")]
    starts, own = np.cumsum(df) - df, np.cumsum(sizes) - sizes
    group, left = np.arange(len(sets)), np.ones(len(sets), dtype=bool)
    while left.any():
        names, members = np.unique(group[left], return_counts=True)
        if names.size == 1:
            break
        largest = names[members.argmax()]
        a = int(np.flatnonzero(left & (group != largest))[0])
        left[a] = False
        mine = where[own[a] : own[a] + sizes[a]]
        mine = mine[df[mine] > 1]
        n = df[mine]
        at = np.repeat(starts[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(postings[at], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[a] - common))
        joined = np.unique(group[near]) if near.size else np.array([group[a]])
        joined = np.union1d(joined, group[a])
        if joined.size > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The group of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row
    with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach) and ``kept``
    (true for that document).

    A text that is null or without words has no shingles and links with nothing, nor does a row with
    a null ``doc_id``; both are kept. Rows that repeat a ``doc_id`` get the same group. An empty table gives an
    empty result.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), like.words)
                sizes.append(shingles.size)
                keys.append((shingles.sum(), mix(shingles).sum()))  # equal sets have equal sums
                bands.append(band_keys(shingles, like.bands, like.rows).view(np.int64) if shingles.size else None)
            pair = np.array(keys, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    # Documents with equal sets are one from here on, named by the smallest id.
    sets = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "sets")
    banded = sets.select("first_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("first_id").alias("b"), F.max("first_id").alias("most")).where("b < most").drop("most")
    clusters = connected_components(banded.join(met, "band").select(F.col("first_id").alias("a"), "b"))
    links = _confirmed(texts, sets.select("first_id", "n_shingles"), clusters, like)
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    named = sets.select("set_a", "set_b", "first_id").join(groups, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    has_set = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_a"))
    joined = sketches.select("doc_id", "n_shingles", has_set.alias("set_a"), "set_b").join(named, ["set_a", "set_b"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _confirmed(texts: DataFrame, sizes: DataFrame, clusters: DataFrame, like: Similarity) -> DataFrame:
    """Links ``a``, ``b`` that join the documents of each group, from their full sets."""
    members = clusters.withColumnRenamed("node", "first_id").join(sizes, "first_id")
    blocks = members.groupBy("component").agg(F.sum("n_shingles").alias("total")).select(
        "component", F.when(F.col("total") <= TASK_SHINGLES, 1).otherwise(
            F.ceil(F.col("total") / (TASK_SHINGLES / 2)) + 1).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    # A task for each pair of blocks; a block goes to every task that it is part of.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    placed = members.join(blocks, "component").withColumn("block", block).select(
        "first_id", "component", "block", F.explode(others).alias("other"))
    placed = placed.select("first_id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        ids = np.asarray(group["first_id"])
        order = np.argsort(ids)
        sets = [shingle_set(group["text"][int(i)].as_py(), like.words) for i in order]
        first = linked_groups(sets, like.percent)
        ids = ids[order]
        return pa.table({"a": ids, "b": ids[first]})

    once = texts.where("doc_id is not null").withColumnRenamed("doc_id", "first_id")
    return placed.join(once, "first_id").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")
