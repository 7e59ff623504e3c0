"""Run timing: first arrivals, daily counts, cumulative run curves and passage dates.

Scale: the fact side (visits) is reduced to one first arrival per tag and array
with aggregates; everything after that is a daily series per group, array and
season, which the calendar bounds at 366 rows. Windows over a series are
therefore bounded, and a grid over observed values is built by exploding the
(bounded) sets of observed keys rather than by joining tables to themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.classify import origin, release_group
from tagflow.functions.columns import MICROS_PER_DAY, align_calendar, safe_div
from tagflow.session import stored


def timing_fish(visits: DataFrame,
                mark_sites: Sequence[str] = config.TIMING_MARK_SITES,
                rel_sites: Sequence[str] = config.TIMING_REL_SITES,
                nodes: Sequence[str] = config.TIMING_NODES,
                species: str = config.SPECIES) -> DataFrame:
    """Visits of classified fish at the timing arrays, all seasons.

    The old single KRS node counts as the downstream KRS array, and each visit gets
    ``julian``: its first detection's month and day placed in one leap year.
    """
    return (
        visits.where((F.col("species") == species)
                     & F.col("mark_site").isin(list(mark_sites))
                     & F.col("rel_site").isin(list(rel_sites)))
        .withColumn("node", F.when(F.col("node") == "KRS", F.lit("KRS_D")).otherwise(F.col("node")))
        .withColumn("rel_group", release_group())
        .withColumn("julian", align_calendar("min_det"))
        .where(F.col("rel_group").isNotNull() & F.col("node").isin(list(nodes)))
    )


def first_arrivals(fish: DataFrame) -> DataFrame:
    """One visit per (group, array, tag) across all seasons: the earliest, ties by season then slot.

    A tag seen in two seasons counts only in the first. Aggregated, so no group is
    gathered into one task.
    """
    best = F.min(F.struct("min_det", "spawn_yr", "slot", "julian")).alias("_b")
    return fish.groupBy("rel_group", "node", "tag_code").agg(best).select(
        "rel_group", "node", "tag_code",
        F.col("_b.spawn_yr").alias("spawn_yr"), F.col("_b.julian").alias("julian"),
        F.col("_b.min_det").alias("min_det"))


def daily_counts(arrivals: DataFrame, keys: Sequence[str] = ("rel_group", "node", "spawn_yr")) -> DataFrame:
    """Number of first arrivals per series and day (no zero rows)."""
    return arrivals.groupBy(*keys, "julian").agg(F.count(F.lit(1)).alias("n"))


def complete_grid(counts: DataFrame, keys: Sequence[str], value: str = "n", fill=0) -> DataFrame:
    """Every combination of the observed values of ``keys``, with ``value`` filled where absent.

    Only values seen somewhere in ``counts`` appear (it is not a calendar). The
    observed values of each key form a bounded set (groups, arrays, seasons,
    days of one year), collected once and exploded into the grid.
    """
    keys = list(keys)
    sets = counts.agg(*[F.collect_set(k).alias(k) for k in keys])
    grid = sets
    for k in keys:
        grid = grid.withColumn(k, F.explode(k))
    out = grid.join(counts, keys, "left")
    if fill is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
    return out.select(*keys, value)


def run_timing_cdf(grid: DataFrame, series: Sequence[str] = ("rel_group", "node", "spawn_yr")) -> DataFrame:
    """Running count and cumulative share of each series' arrivals, in day order."""
    series = list(series)
    w = Window.partitionBy(*series).orderBy("julian")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy(*series))
    return (
        grid.withColumn("n", F.col("n").cast("long"))
        .withColumn("csum", F.sum("n").over(run).cast("long"))
        .withColumn("cdf", safe_div(F.col("csum"), total))
    )


def mean_run_curve(cdf: DataFrame, current_season: int = config.CURRENT_SEASON) -> DataFrame:
    """Unweighted mean cumulative share per group, array and day over past seasons."""
    return (cdf.where(F.col("spawn_yr") != current_season)
            .groupBy("rel_group", "node", "julian").agg(F.avg("cdf").alias("cdf")))


def run_fraction_as_of(cdf: DataFrame, as_of=config.AS_OF_DATE) -> DataFrame:
    """Mean share of the run past each array by the calendar day of ``as_of``, all seasons."""
    day = align_calendar(F.lit(as_of))
    return (cdf.where(F.col("julian") == day)
            .groupBy("rel_group", "node").agg(F.avg("cdf").alias("cdf")))


def arrival_ecdf(arrivals: DataFrame) -> DataFrame:
    """Empirical arrival distribution per season and group, the timing arrays pooled."""
    daily = arrivals.groupBy("spawn_yr", "rel_group", "julian").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("spawn_yr", "rel_group").orderBy("julian")
    run = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy("spawn_yr", "rel_group"))
    return daily.withColumn("ecdf", safe_div(run, total)).select("spawn_yr", "rel_group", "julian", "n", "ecdf")


def run_timing_series(cdf: DataFrame, mean_curve: DataFrame,
                      current_season: int = config.CURRENT_SEASON) -> DataFrame:
    """Past, mean and current curves as one labelled table (union by name)."""
    past = cdf.where(F.col("spawn_yr") != current_season).select(
        F.lit("past").alias("series"), "rel_group", "node", "spawn_yr", "julian", "cdf")
    mean = mean_curve.select(F.lit("mean").alias("series"), "rel_group", "node", "julian", "cdf")
    cur = cdf.where(F.col("spawn_yr") == current_season).select(
        F.lit("current").alias("series"), "rel_group", "node", "spawn_yr", "julian", "cdf")
    return (past.unionByName(mean, allowMissingColumns=True).unionByName(cur, allowMissingColumns=True)
            .select("series", "rel_group", "node", "spawn_yr", "julian", "cdf"))


# ---------------------------------------------------------------- older timing work

def pooled_first_arrivals(visits: DataFrame, nodes: Sequence[str] = config.POOLED_TIMING_NODES,
                          species: str = config.SPECIES) -> DataFrame:
    """Older first arrivals: origins pooled, KRS_D counted as KRS, tied earliest visits all kept."""
    v = (
        visits.where((F.col("species") == species) & F.col("node").isin(*nodes, "KRS_D"))
        .withColumn("node", F.when(F.col("node") == "KRS_D", F.lit("KRS")).otherwise(F.col("node")))
        .withColumn("origin", origin())
        .where(F.col("origin").isNotNull())
        .withColumn("julian", align_calendar("min_det"))
    )
    mins = v.groupBy("node", "tag_code").agg(F.min("min_det").alias("min_det"))
    return v.join(mins, ["node", "tag_code", "min_det"], "left_semi")


def run_timing_pooled(first: DataFrame) -> DataFrame:
    """Older run curves per array and season from pooled first arrivals."""
    counts = daily_counts(first, ("node", "spawn_yr"))
    grid = complete_grid(counts, ["node", "spawn_yr", "julian"])
    return run_timing_cdf(grid, ("node", "spawn_yr")).select("node", "spawn_yr", "julian", "n", "csum", "cdf")


def passage_quantiles(first: DataFrame,
                      percentiles: Sequence[tuple[str, float]] = config.PASSAGE_PERCENTILES) -> DataFrame:
    """Tag count and passage dates per array and season.

    Each date is the value at rank ceil(n x p) of the sorted days (rank 1 when that
    is 0), a type-1 quantile, which is what ``percentile_disc`` returns. It works on
    day numbers because it does not accept dates.
    """
    aggs = [F.count(F.lit(1)).alias("n_tags")]
    for name, p in percentiles:
        q = F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY unix_date(julian))")
        aggs.append(F.date_from_unix_date(q.cast("int")).alias(name))
    return first.groupBy("node", "spawn_yr").agg(*aggs)


def passage_quantiles_long(quantiles: DataFrame,
                           percentiles: Sequence[tuple[str, float]] = config.PASSAGE_PERCENTILES) -> DataFrame:
    """One row per percentile with its date and day of year (dates are in the leap year)."""
    names = [name for name, _ in percentiles]
    return (
        quantiles.unpivot(["node", "spawn_yr", "n_tags"], names, "percentile", "date")
        .withColumn("julian", F.dayofyear("date"))
    )


def complete_grid_gaps(first: DataFrame, season: int = config.CURRENT_SEASON) -> DataFrame:
    """Daily first-arrival counts of one season per array, leaving unseen days as NULL gaps."""
    counts = daily_counts(first.where(F.col("spawn_yr") == season), ("node",))
    return complete_grid(counts, ["node", "julian"], fill=None)


def interpolate_gaps(grid: DataFrame, series: Sequence[str] = ("node",)) -> DataFrame:
    """Fill interior NULLs of each series linearly by position between the nearest known values.

    Leading and trailing gaps stay NULL. Positions are row numbers in day order,
    not day distances, as the series has no calendar gaps of its own.
    """
    series = list(series)
    w = Window.partitionBy(*series).orderBy("julian")
    known = F.when(F.col("n").isNotNull(), F.struct(F.col("_pos").alias("pos"), F.col("n").cast("double").alias("v")))
    before = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(known, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    x = grid.withColumn("_pos", F.row_number().over(w)).withColumn("_b", before).withColumn("_a", after)
    frac = safe_div(F.col("_pos") - F.col("_b.pos"), F.col("_a.pos") - F.col("_b.pos"))
    filled = (F.when(F.col("n").isNotNull(), F.col("n").cast("double"))
              .otherwise(F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * frac))
    return x.select(*series, "julian", filled.alias("n_filled"))


def difference_series(filled: DataFrame, series: Sequence[str] = ("node",)) -> DataFrame:
    """Day-to-day differences of the known values of each series; the first value drops out."""
    series = list(series)
    w = Window.partitionBy(*series).orderBy("julian")
    return (filled.where(F.col("n_filled").isNotNull())
            .withColumn("d", F.col("n_filled") - F.lag("n_filled").over(w))
            .where(F.col("d").isNotNull())
            .select(*series, "julian", "d"))


def autocorrelation(diffs: DataFrame, series: Sequence[str] = ("node",)) -> DataFrame:
    """Sample autocorrelation of each series for lags 0 .. min(N - 1, floor(10 log10 N)).

    r(k) = sum_t (x[t] - m)(x[t+k] - m) / sum_t (x[t] - m)^2, the standard estimator
    (one overall mean, denominator over all terms). A series is at most a year of
    days, so it is gathered into one array per series and evaluated with
    higher-order functions inside the JVM.
    """
    series = list(series)
    per = diffs.groupBy(*series).agg(F.sort_array(F.collect_list(F.struct("julian", "d"))).alias("_s"))
    per = (per.withColumn("_x", F.transform("_s", lambda e: e["d"]))
           .withColumn("_n", F.size("_x"))
           .withColumn("_m", F.aggregate("_x", F.lit(0.0), lambda acc, v: acc + v) / F.col("_n"))
           .withColumn("_c", F.transform("_x", lambda v: v - F.col("_m")))
           .withColumn("_den", F.aggregate("_c", F.lit(0.0), lambda acc, v: acc + v * v))
           .withColumn("_kmax", F.least(F.col("_n") - 1, F.floor(F.lit(10.0) * F.log10(F.col("_n"))).cast("int"))))
    lags = per.withColumn("lag", F.explode(F.sequence(F.lit(0), F.col("_kmax"))))
    num = F.aggregate(
        F.sequence(F.lit(1), F.col("_n") - F.col("lag")), F.lit(0.0),
        lambda acc, t: acc + F.element_at("_c", t) * F.element_at("_c", t + F.col("lag")))
    return lags.select(*series, F.col("lag").cast("int").alias("lag"), safe_div(num, F.col("_den")).alias("r"))


def exact_points(rows: DataFrame, keys: Sequence[str], value: str, tenths: Sequence[int], width: int) -> DataFrame:
    """The values of a whole number ``value`` at ranks n x tenths / 10, rounded up, of each group of ``keys``.

    Values are counted in ranges of ``width``. That tells which range holds a rank, and only the distinct values in
    there are ranked, so a group is never sorted in one task. Returns ``keys``, ``n`` and ``p10``, ``p20``, ... for the tenths wanted.
    """
    keys = list(keys)
    values = stored(rows.groupBy(*keys, F.floor(F.col(value) / width).alias("_range"), value).agg(F.count("*").alias("_n")), "value-counts")
    group = Window.partitionBy(*keys)
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")).select(
        *keys, "_range", "_n", F.sum("_n").over(group.orderBy("_range")).alias("_upto"), F.sum("_n").over(group).alias("n"))
    # Whole tenths of the count, rounded up, so that no rank depends on floating point.
    wanted = F.array(*[F.struct(F.lit(t).alias("_tenths"), F.expr(f"({t} * n + 9) div 10").alias("_rank")) for t in tenths])
    places = ranges.select(*keys, "_range", "n", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto", F.inline(wanted))
    places = places.where("_rank > _before and _rank <= _upto").drop("_upto")
    inside = Window.partitionBy(*keys, "_range", "_tenths").orderBy(value)
    ranked = values.join(places, [*keys, "_range"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(inside))
    found = ranked.where("_rank > _upto - _n and _rank <= _upto")
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_tenths") == t, F.col(value))).alias(f"p{t}0") for t in tenths])


def travel_from_dam(visits: DataFrame, dam: str = "GRA") -> DataFrame:
    """Travel time from the dam to every other node: its 10, 50 and 90 percent points, in days.

    A tag counts once per season and node: from the last time it was seen at the dam
    before its first arrival at the node, to that arrival. Tags without a release group,
    or not seen at the dam before, do not count.
    """
    tag = ["spawn_yr", "tag_code"]
    arrivals = (visits.withColumn("rel_group", release_group())
                .where((F.col("node") != dam) & F.col("rel_group").isNotNull())
                .groupBy(*tag, "node", "rel_group").agg(F.min("min_det").alias("arrival")))
    seen = visits.where(F.col("node") == dam).select(*tag, F.col("max_det").alias("departure"))
    days = (arrivals.join(seen, tag).where(F.col("departure") <= F.col("arrival"))
            .groupBy(*tag, "node", "rel_group", "arrival").agg(F.max("departure").alias("departure"))
            .withColumn("travel", F.timestamp_diff("MICROSECOND", F.col("departure"), F.col("arrival"))))
    points = exact_points(days, ["spawn_yr", "rel_group", "node"], "travel", (1, 5, 9), width=60_000_000)
    return points.select("spawn_yr", "rel_group", "node", F.col("n").alias("n_tags"),
                         *[(F.col(p) / F.lit(MICROS_PER_DAY)).alias(p) for p in ("p10", "p50", "p90")])
