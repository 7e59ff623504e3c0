"""Deal documents into shards of near-equal bytes, equal texts together.

Documents with equal texts form a group that no cut may split. Groups are put in the order of a digest of their text,
and that order is cut into contiguous shards whose largest is as small as possible. The digest decides the shard of a
document, so no document is joined with its group, and the texts are moved once, into their place in their shard.

The search works on a tree of digest prefixes. The driver starts with one total per short prefix and looks closer only
where a cut can fall, so what it holds does not grow with the documents.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable
from functools import reduce
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.numbering import numbered
from tagflow.session import stored

#: Hexadecimal digits of the first prefixes, and how many more each closer look adds.
FIRST_DIGITS, MORE_DIGITS = 3, 2


def cut_greedily(starts: list[int], capacity: int, n_shards: int, splits: Callable[[int], bool] = lambda node: False) -> list[int]:
    """Where each shard ends if every one takes all it can hold; the last end is that of the order if all fits.

    ``starts`` are the bytes before each node of the order and, last, all bytes. A node for which ``splits`` is true can
    be cut anywhere.
    """
    ends, at = [], 0
    for _ in range(n_shards):
        reach = min(at + capacity, starts[-1])
        node = bisect.bisect_right(starts, reach) - 1
        at = reach if reach == starts[-1] or splits(node) else starts[node]
        ends.append(at)
    return ends


def smallest_capacity(starts: list[int], n_shards: int, splits: Callable[[int], bool] = lambda node: False) -> int:
    """The smallest capacity with which :func:`cut_greedily` gets to the end, by binary search."""
    low, high = -(-starts[-1] // n_shards), starts[-1]
    while low < high:
        middle = (low + high) // 2
        if cut_greedily(starts, middle, n_shards, splits)[-1] == starts[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _totals(groups: DataFrame, digits: int) -> dict[str, tuple[int, bool]]:
    """Bytes of the groups under each digest prefix, and whether there are several groups."""
    found = groups.groupBy(F.substring("digest", 1, digits).alias("prefix")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    return {r.prefix: (r.size, r.n > 1) for r in found.collect()}


def find_cuts(groups: DataFrame, n_shards: int) -> list[str]:
    """The digest prefixes with which the second and later shards start.

    Taking each prefix as a whole gives a capacity that is enough, and cutting prefixes anywhere one that is necessary.
    While the two differ, the prefixes in which a cut can fall are split into longer ones.
    """
    nodes = _totals(groups, FIRST_DIGITS)
    while True:
        order = sorted(nodes)
        starts = [0, *accumulate(nodes[p][0] for p in order)]

        def splits(node: int) -> bool:
            return nodes[order[node]][1]

        enough, needed = smallest_capacity(starts, n_shards), smallest_capacity(starts, n_shards, splits)
        if enough == needed:
            ends = cut_greedily(starts, enough, n_shards)
            return [order[bisect.bisect_left(starts, end)] for end in ends if end < starts[-1]]
        closer = set()
        for low, high in zip(cut_greedily(starts, needed, n_shards), cut_greedily(starts, enough, n_shards, splits), strict=True):
            first = max(bisect.bisect_right(starts, low) - 1, 0)
            closer |= {order[i] for i in range(first, min(bisect.bisect_right(starts, high), len(order))) if splits(i)}
        for digits, prefixes in groupby(sorted(closer, key=len), key=len):
            inside = F.substring("digest", 1, digits).isin(list(prefixes))
            nodes |= _totals(groups.where(inside), digits + MORE_DIGITS)
        nodes = {p: n for p, n in nodes.items() if p not in closer}


def plan_shards(groups: DataFrame, n_shards: int) -> Column:
    """The shard of a ``digest``, for ``groups`` of ``digest`` and ``size``.

    A group that is larger than an even share of what is left gets a shard of its own, so that the others stay even.
    """
    left, alone = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], []
    for group in groups.orderBy(F.col("size").desc(), "digest").limit(n_shards - 1).collect():
        if group["size"] * (n_shards - len(alone)) <= left:
            break
        alone.append(group.digest)
        left -= group["size"]
    digest = F.col("digest")
    cuts = find_cuts(groups.where(~digest.isin(alone)), n_shards - len(alone))
    shard = reduce(Column.__add__, [(digest >= cut).cast("int") for cut in cuts], F.lit(0))
    for k, own in enumerate(alone):
        shard = F.when(digest == own, n_shards - 1 - k).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Every document with its ``shard``, from 0, and its ``slot`` in it, from 0 and without gaps.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc``, a struct of all its columns, ``size``
    (bytes of the text in UTF-8 plus one), ``shard`` and ``slot``. Rows with equal texts are in one shard, next to each
    other by ``doc_id``, and no contiguous partition of the groups has a smaller largest shard.

    A null text counts as an empty one. Repeated rows, and rows with a null ``doc_id``, are placed one by one. With fewer
    different texts than shards some shards stay empty; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.md5(text.cast("binary")).alias("digest"))
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("size")), "text-groups")
    placed = numbered(rows.withColumn("shard", plan_shards(groups, n_shards)), ["digest", "doc_id"], "slot", within=["shard"])
    return placed.select("doc", "size", "shard", (F.col("slot") - 1).alias("slot"))
