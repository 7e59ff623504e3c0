"""Mix sources to target weights by pivotal rounding of fractional copies.

Every document of a source should be taken ``target / size of the source`` times. The
whole part of that number is certain. For the rest, pairs of documents exchange their
expected words at random until one of the two is taken or left, and the other goes on
with what remains; that keeps both the expected copies of every document and the sum of
each source. Pairs are met in groups of bounded size, and what remains of each group goes
to the next level, so the reduction is a tree over tasks and a source misses its target by
less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm.tables import word_count
from tagflow.session import stored

#: Documents that one group of the reduction tree rounds, on average.
GROUP_SIZE = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """Target words of each source: ``share`` of all words, by weight, at most ``max_copies`` times its size.

    ``sizes`` has one row per source with ``source`` and ``source_size``. Weights repeat over
    the sources in code point order, null last. What a full source leaves goes to the others by
    weight; sources are taken in the order in which they fill up.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(weights) + 1).cast("int"))
    limit = max_copies * F.col("source_size")
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    weighed = sizes.withColumn("weight", weight).withColumn("fills_at", limit / F.col("weight"))
    # The level if every source before this one is full and no other is.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    # Sources fill up in this order, so the first that does not fill fixes the level of the rest.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(limit, F.coalesce(level, F.lit(math.inf)) * F.col("weight")).alias("target"))


def _uniform(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _meeting(seed: int) -> Callable[[Column, Column], Column]:
    return lambda state, other: _meet(state, other, seed)


def _meet(state: Column, other: Column, seed: int) -> Column:
    """Let the open document of ``state`` meet ``other``: one is decided, one stays open."""
    one = state["open"]
    total = one["mass"] + other["mass"]
    one_up, other_up = F.least(one["size"], total), F.least(other["size"], total)
    one_down = total - other_up
    chance = F.when(one_up > one_down, (one["mass"] - one_down) / (one_up - one_down)).otherwise(0.0)
    one_gains = _uniform(one["doc_id"], other["doc_id"], F.lit(seed)) < chance

    def closed(doc: Column, extra: int) -> Column:
        return F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), F.lit(extra).alias("extra"))

    def still_open(doc: Column, mass: Column) -> Column:
        return F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), mass.alias("mass"))

    def outcome(winner: Column, loser: Column) -> Column:
        full = total >= winner["size"]
        return F.struct(
            F.when(full, still_open(loser, total - winner["size"])).otherwise(still_open(winner, total)).alias("open"),
            F.concat(state["done"], F.array(F.when(full, closed(winner, 1)).otherwise(closed(loser, 0)))).alias("done"))

    return F.when(one_gains, outcome(one, other)).otherwise(outcome(other, one))


def _settle(state: Column, doc: Column) -> Column:
    """Take ``doc`` if at least half of it is due, and carry the difference to the next, smaller one."""
    due = state["carry"] + doc["mass"]
    taken = due >= doc["size"] / 2
    return F.struct(
        F.when(taken, due - doc["size"]).otherwise(due).alias("carry"),
        F.concat(state["done"], F.array(F.struct(
            doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), taken.cast("int").alias("extra")))).alias("done"))


NOTHING_DONE = "cast(array() as array<struct<doc_id:bigint,size:double,extra:int>>)"


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_copies: int = 2, seed: int = 1) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one
    row per input row with ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``copies``. The same table and seed give the same result.

    Documents of a source meet others of like size; the one left of each size class is settled
    from the largest down, so that smaller ones make up for larger ones.

    A null text has size 0. Documents of size 0 add nothing to any target; they are taken once if
    their source is taken at least half, else not. A null source is a source of its own. Rows that
    repeat a ``doc_id`` are rounded one by one. An empty table gives an empty result.
    """
    size_class = F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(sized.withColumn("class", size_class), "mixing-sizes")
    classes = stored(sized.groupBy("source", "class").agg(F.sum("size").alias("words"), F.count("*").alias("n_docs")), "mixing-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_copies)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.select(F.col("source").alias("s"), "source_size", "target", rate.alias("rate")), "mixing-targets")
    same_source = F.col("source").eqNullSafe(F.col("s"))
    groups = classes.join(targets, same_source).select("s", F.col("class").alias("c"), "n_docs", "rate")
    # Rates within rounding error of a whole number are whole.
    whole = F.floor(F.col("rate") + 1e-9)
    part = F.col("rate") - whole
    is_open = (F.col("size") > 0) & (part > 1e-9)
    rated = sized.join(groups, same_source & (F.col("class") == F.col("c"))).drop("s", "c")
    once = F.when(F.col("size") > 0, 0).otherwise((F.col("rate") >= 0.5).cast("int") - whole)
    decided = [rated.where(~is_open).select("doc_id", "source", "size", once.cast("int").alias("extra"))]
    rows = rated.where(is_open).select("doc_id", "source", "class", F.col("size").cast("double").alias("size"),
                                       (F.col("size") * part).alias("mass"), "n_docs")
    most, level = classes.agg(F.max("n_docs")).first()[0] or 0, 0
    while most > 1:
        last = most <= GROUP_SIZE
        n_groups = F.ceil(F.col("n_docs") / float(GROUP_SIZE ** (level + 1)))
        group = F.lit(0) if last else F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), n_groups)
        doc = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("order"), "doc_id", "size", "mass")
        met = rows.groupBy("source", "class", "n_docs", group.alias("group")).agg(F.sort_array(F.collect_list(doc)).alias("docs"))
        first = F.get("docs", F.lit(0))
        start = F.struct(F.struct(first["doc_id"].alias("doc_id"), first["size"].alias("size"), first["mass"].alias("mass")).alias("open"),
                         F.expr(NOTHING_DONE).alias("done"))
        state = F.aggregate(F.slice("docs", 2, F.size("docs")), start, _meeting(seed + level))
        met = stored(met.select("source", "class", "n_docs", state.alias("state")), f"mixing-level-{level}")
        decided.append(met.select("source", F.explode("state.done").alias("d")).select("source", "d.*"))
        rows = met.select("source", "class", "n_docs", "state.open.*")
        most, level = (1 if last else math.ceil(most / GROUP_SIZE)), level + 1
    left = rows.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("size", "mass", "doc_id")), asc=False).alias("docs"))
    settled = F.aggregate("docs", F.struct(F.lit(0.0).alias("carry"), F.expr(NOTHING_DONE).alias("done")), _settle)
    decided.append(left.select("source", F.explode(settled["done"]).alias("d")).select("source", "d.*"))
    copies = reduce(DataFrame.unionByName, [d.select("doc_id", "source", F.col("size").cast("long").alias("size"), "extra") for d in decided])
    return copies.join(targets, same_source).select(
        "doc_id", "source", "size", "source_size", "target", (whole + F.col("extra")).cast("long").alias("copies"))
