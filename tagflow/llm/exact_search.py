"""Exact top-k search: tiles of queries and candidates, a matrix product each, merged as a tree.

Queries and candidates are cut into blocks of bounded size. Each pair of blocks is one tile: one
task multiplies the two matrices and keeps the best candidates of each query. The lists of a query are
then merged a few at a time until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers in the block of candidates and in the block of queries of one tile.
CANDIDATE_CELLS, QUERY_CELLS = 1 << 20, 1 << 17
#: Lists merged in one step.
FAN_IN = 16


def _matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and the vectors of ``size`` components, scaled to whole numbers."""
    lengths = np.asarray(table["size"])
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    rows = np.flatnonzero(lengths == size)
    values = flat[(ends[rows] - size)[:, None] + np.arange(size)]
    ids = np.asarray(table["vec_id"])[rows]
    order = np.argsort(ids, kind="stable")
    return ids[order], values[order]


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products: floating point while every sum fits, 64-bit integers beyond."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    if largest >= 2**63:
        raise ValueError("inner products exceed 64-bit integers")
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def best_of_tile(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best candidates of each query as (query, candidate, score), ties to the smaller id."""
    for size in np.unique(np.asarray(queries["size"])):
        query_ids, q = _matrix(queries, size)
        ids, c = _matrix(candidates, size)
        for query_id, scores in zip(query_ids.tolist(), _scores(q, c), strict=True):
            other = ids != query_id
            own, left = scores[other], ids[other]
            if own.size > k:
                limit = np.partition(own, own.size - k)[own.size - k]
                above, ties = np.flatnonzero(own > limit), np.flatnonzero(own == limit)
                chosen = np.concatenate([above, ties[: k - above.size]])
            else:
                chosen = np.arange(own.size)
            yield from ((query_id, i, s) for i, s in zip(left[chosen].tolist(), own[chosen].tolist(), strict=True))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Each component x
    counts as floor(scale * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores go to the smaller ``vec_id``.

    Vectors that are null, empty or hold a null or a non-finite component take no part, nor do rows
    without an id. A query meets vectors of its own length only, and none with its own id. If an id
    repeats, its rows count once, with the first vector in array order. An empty table gives an empty result.
    """
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & fine).groupBy("vec_id").agg(F.min(x).alias("embedding"))
    valid = valid.select("vec_id", whole.alias("vector"), F.size("embedding").alias("size"), is_query.alias("q"))
    n, queries, size = valid.agg(F.count("*"), F.count_if("q"), F.max("size")).first()
    n_candidates = -(-n * (size or 1) // CANDIDATE_CELLS) or 1
    n_queries = -(-(queries or 0) * (size or 1) // QUERY_CELLS) or 1

    def spread(own: int, other: int, own_name: str, other_name: str) -> list[Column]:
        """The block of a row, and a copy of the row for each block of the other side."""
        return [F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(own_name),
                F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name)]

    columns = ["vec_id", "vector", "size"]
    asked = valid.where("q").select(*columns, *spread(n_queries, n_candidates, "query_block", "block"))
    given = valid.select(*columns, *spread(n_candidates, n_queries, "block", "query_block"))

    def tile(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        block = key[1].as_py()
        rows = [(q, block, i, s) for q, i, s in best_of_tile(left, right, k)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                         pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
                        names=["query_id", "block", "vec_id", "score"])

    lists = (asked.groupBy("query_block", "block").cogroup(given.groupBy("query_block", "block"))
             .applyInArrow(tile, "query_id long, block int, vec_id long, score long"))
    best = lists.groupBy("query_id", "block").agg(_best(k, F.struct((-F.col("score")).alias("s"), "vec_id")))
    while n_candidates > 1:
        n_candidates = -(-n_candidates // FAN_IN)
        best = (best.groupBy("query_id", F.floor(F.col("block") / FAN_IN).cast("int").alias("block"))
                .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))


def _best(k: int, entry: Column) -> Column:
    return F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("best")
