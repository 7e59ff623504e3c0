"""Mark-rate expansion and escapement: tags -> fish -> fish past each array.

Order of work follows the estimate's definition: strata are counted first,
expanded and rounded per stratum, summed, then divided by efficiency and
rounded again per row before the final sums. Rounding is half-to-even.

Scale: the per-tag tables (marks, rate sheet) are joined with shuffle joins the
optimizer may turn into broadcasts at run time (AQE), as it does the small
group-rate sheet and the efficiency table. Counting strata is a ``count(DISTINCT tag)`` aggregate, exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.classify import (
    age_class,
    age_class_pooled,
    detailed_release_group,
    ocean_age_from_length,
    release_group,
)
from tagflow.functions.columns import not_in, round_half_even, safe_div, strict_sum, sum_or_zero
from tagflow.functions.numbering import numbered
from tagflow.operators.detections import first_detection_ties

STRATUM = ("rel_group", "rel_year", "ocean_age", "sby_c", "exp_rate", "node")


def rate_sheet(tag_rates: DataFrame) -> DataFrame:
    """Tag rate sheet rows that name a tag, with ``expansion`` called ``exp_rate``."""
    return (tag_rates.where(F.col("tag").isNotNull())
            .select("tag", "brood_year", "release_site_code", "ocean_age", "sby_c",
                    F.col("expansion").alias("exp_rate")))


def group_mark_rates(hatchery_releases: DataFrame) -> DataFrame:
    """Fallback expansion rate per McCall release group and year from release counts.

    mark rate = tagged fish released at large / all fish released; the expansion
    rate is its inverse. Either is NULL when an input is NULL or a divisor is 0.
    Repeated sheet rows stay repeated.
    """
    h = F.col("hatchery")
    label = (F.when(h == "McCall (Int)", F.lit(config.MCCALL_INTEGRATED))
             .when(h == "McCall (Seg)", F.lit(config.MCCALL_SEGREGATED))
             .otherwise(h))
    return (
        hatchery_releases.where(h.contains("McCall"))
        .select(
            label.alias("rel_group"),
            F.col("migr_year").cast("int").alias("rel_year"),
            "pit_release_ral", "hatch_release",
        )
        .withColumn("ral_mark_rate", safe_div("pit_release_ral", "hatch_release"))
        .withColumn("ral_exp_rate", safe_div(F.lit(1.0), F.col("ral_mark_rate")))
    )


def classify_marks(marks: DataFrame, tag_rates: DataFrame) -> DataFrame:
    """Release group, release year, ocean age, age class and sheet rate of each mark record.

    The rate sheet is joined on the tag; a tag listed k times gives k rows, as the
    estimate defines. Unmatched tags keep NULL sheet values.
    """
    sheet = rate_sheet(tag_rates).select(
        F.col("tag").alias("tag_code"), F.col("ocean_age").alias("_sheet_age"), "sby_c", "exp_rate")
    return (
        marks.join(sheet, "tag_code", "left")
        .withColumn("rel_group", release_group())
        .withColumn("rel_year", F.year("rel_date"))
        .withColumn("ocean_age", ocean_age_from_length("_sheet_age"))
        .withColumn("age_class", age_class("ocean_age"))
        .drop("_sheet_age")
    )


def resolve_rate(rel_group="rel_group", exp_rate="exp_rate", group_rate="ral_exp_rate",
                 trap_rate: float = config.LGR_TRAP_RATE):
    """Expansion rate: the dam trap rate for dam-tagged fish, else the tag's rate, else the group's."""
    g, e, gr = (F.col(x) if isinstance(x, str) else x for x in (rel_group, exp_rate, group_rate))
    rate = F.when(g == config.LGRLDR_GROUP, F.lit(1.0) / F.lit(trap_rate)).when(e.isNull(), gr).otherwise(e)
    source = (F.when(g == config.LGRLDR_GROUP, F.lit("trap"))
              .when(e.isNotNull(), F.lit("tag"))
              .when(gr.isNotNull(), F.lit("group")))
    return rate, source


def join_group_rates(df: DataFrame, group_rates: DataFrame) -> DataFrame:
    g = group_rates.select(
        F.col("rel_group").alias("_g_group"), F.col("rel_year").alias("_g_year"), "ral_exp_rate")
    cond = df["rel_group"].eqNullSafe(g["_g_group"]) & df["rel_year"].eqNullSafe(g["_g_year"])
    return df.join(g, cond, "left").drop("_g_group", "_g_year")


def tag_expansion_rates(classified: DataFrame, group_rates: DataFrame,
                        mark_sites: Sequence[str] = config.MARK_SITES) -> DataFrame:
    """The rate each classified tag carries and where it came from (trap, tag, group)."""
    x = classified.where(F.col("rel_group").isNotNull() & F.col("mark_site").isin(list(mark_sites)))
    x = join_group_rates(x, group_rates)
    rate, source = resolve_rate()
    return x.select("tag_code", "rel_group", "rel_year", "exp_rate", rate.alias("rate"), source.alias("source"))


def expanded_marks(marks: DataFrame, tag_rates: DataFrame, mark_sites: Sequence[str] = config.MARK_SITES) -> DataFrame:
    """Classified marks of the groups and marking sites that are expanded."""
    return (classify_marks(marks, tag_rates)
            .where(F.col("rel_group").isNotNull() & F.col("mark_site").isin(list(mark_sites))))


def classified_tags(visits: DataFrame, tag_rates: DataFrame, nodes: Sequence[str] = config.ESTIMATE_NODES,
                    mark_sites: Sequence[str] = config.MARK_SITES, by: Sequence[str] = ()) -> DataFrame:
    """Every classified tag at each array that saw it, with the columns of its stratum; sheet rows fan out."""
    # Marks are constant within a tag and season, so the earliest visit of each tag
    # at a node carries the same attributes as any other: one row per (tag, node).
    first = visits.where(F.col("node").isin(list(nodes))).select(
        *by, "tag_code", "node", "rel_site", "flags", "mark_rear_type_name", "length", "rel_date", "mark_site").distinct()
    return expanded_marks(first, tag_rates, mark_sites)


def adult_rates(visits: DataFrame, tag_rates: DataFrame, group_rates: DataFrame,
                nodes: Sequence[str] = config.REPORT_NODES) -> DataFrame:
    """Fish that each adult tag stands for at each array: ``tag_code``, ``node``, ``rel_group`` and ``fish``.

    A tag without a rate stands for 0; one with several sheet rates stands for their sum, as it is in several strata.
    """
    strata = classified_tags(visits, tag_rates, nodes).where(age_class("ocean_age") == "Adults").select("tag_code", *STRATUM).distinct()
    rate, _ = resolve_rate()
    return (join_group_rates(strata, group_rates).withColumn("rate", rate)
            .groupBy("tag_code", "node", "rel_group").agg(sum_or_zero("rate").cast("double").alias("fish")))


def expand_by_mark_rate(visits: DataFrame, tag_rates: DataFrame, group_rates: DataFrame,
                        nodes: Sequence[str] = config.ESTIMATE_NODES,
                        mark_sites: Sequence[str] = config.MARK_SITES,
                        by: Sequence[str] = ()) -> DataFrame:
    """Distinct classified tags per stratum and array, expanded to fish by mark rate.

    ``visits`` are one species and season (or several, with ``by=("spawn_yr",)``).
    Each tag's earliest visit per node is classified; strata are keyed on the sheet
    rate *before* the fallback, and ``n_tags_exp = round(n_tags x rate)`` per stratum.
    """
    by = list(by)
    classified = classified_tags(visits, tag_rates, nodes, mark_sites, by)
    strata = classified.groupBy(*by, *STRATUM).agg(F.countDistinct("tag_code").alias("n_tags"))
    strata = join_group_rates(strata, group_rates)
    rate, _ = resolve_rate()
    return (
        strata.withColumn("exp_rate", rate)
        .withColumn("n_tags_exp", round_half_even(F.col("n_tags") * F.col("exp_rate")).cast("long"))
        .select(*by, *STRATUM[:-1], "node", F.col("n_tags").cast("long").alias("n_tags"), "n_tags_exp")
    )


def rollup_expanded_tags(expanded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum strata to release group, release year, ocean age and array (no re-rounding)."""
    by = list(by)
    return expanded.groupBy(*by, "rel_group", "rel_year", "ocean_age", "node").agg(
        F.sum("n_tags").cast("long").alias("n_tags"),
        sum_or_zero("n_tags_exp").cast("long").alias("n_tags_exp"),
    )


def escapement(rollup: DataFrame, efficiency: DataFrame,
               upstream_nodes: Sequence[str] = config.UPSTREAM_NODES,
               by: Sequence[str] = ()) -> DataFrame:
    """Fish past each downstream or single array by release group and age class.

    Each rollup row is divided by the node's efficiency and rounded before summing;
    an array without efficiency reports 0 fish with ``eff_est`` NULL, so the two
    cases can be told apart.
    """
    by = list(by)
    # Both sides are aggregates (strata sums, per-array efficiency); AQE picks the join
    # from their measured sizes, so the efficiency is not computed once more to count it.
    eff = efficiency.select(*by, "node", "eff_est")
    g = F.col("rel_group")
    x = (
        rollup.where(g.contains("McCall") | g.contains("LGR"))
        .join(eff, by + ["node"], "left")
        .where(not_in("node", upstream_nodes))
        .withColumn("age", age_class("ocean_age"))
        .withColumn("est_tags", round_half_even(safe_div("n_tags", "eff_est")))
        .withColumn("tot_est", round_half_even(safe_div("n_tags_exp", "eff_est")))
    )
    return x.groupBy(*by, "rel_group", "age", "node", "eff_est").agg(
        sum_or_zero("n_tags").cast("long").alias("n_tags"),
        sum_or_zero("est_tags").cast("long").alias("est_tags"),
        sum_or_zero("n_tags_exp").cast("long").alias("n_tags_exp"),
        sum_or_zero("tot_est").cast("long").alias("tot_est"),
    ).select(*by, "rel_group", "age", "node", "n_tags", "eff_est", "est_tags", "n_tags_exp", "tot_est")


def _position(order_cols) -> F.Column:
    # At most one row per reported array and release group, so one ordered window is cheap.
    return F.row_number().over(Window.orderBy(*order_cols)).cast("int")


REPORT_COLUMNS = ("node", "rel_group", "n_tags", "eff_pct", "est_tags", "n_tags_exp", "tot_est")


def reported_adults(esc: DataFrame, nodes: Sequence[str] = config.REPORT_NODES, by: Sequence[str] = ()) -> DataFrame:
    """Adults past the reported arrays, with efficiency as a whole percent."""
    return (esc.where((F.col("age") == "Adults") & F.col("node").isin(list(nodes)))
            .withColumn("eff_pct", round_half_even(F.col("eff_est") * 100).cast("double")).select(*by, *REPORT_COLUMNS))


def adult_escapement_report(esc: DataFrame, nodes: Sequence[str] = config.REPORT_NODES) -> DataFrame:
    """Adults past the reported arrays, with a display position."""
    order = F.array_position(F.array(*[F.lit(n) for n in nodes]), F.col("node"))
    return (reported_adults(esc, nodes).withColumn("position", _position([order, F.col("rel_group").asc_nulls_last()]))
            .select("position", *REPORT_COLUMNS))


def tag_detail_report(expanded: DataFrame, nodes: Sequence[str] = config.REPORT_NODES) -> DataFrame:
    """Stratum detail of all ages at the reported arrays, not adjusted for efficiency."""
    order = F.array_position(F.array(*[F.lit(n) for n in nodes]), F.col("node"))
    cols = [order] + [F.col(c).asc_nulls_last() for c in ("rel_group", "rel_year", "ocean_age", "sby_c", "exp_rate")]
    return numbered(expanded.where(F.col("node").isin(list(nodes))), cols).select(
        F.col("position").cast("int").alias("position"), "node", "rel_group", "rel_year", "ocean_age", "sby_c", "exp_rate", "n_tags", "n_tags_exp")


def single_node_report(rollup: DataFrame, node: str = "KRS_D") -> DataFrame:
    """Group totals at one array with short labels (prefixes 'McCall - ' and 'LGR - ' removed)."""
    return (
        rollup.where(F.col("node") == node)
        .withColumn("group", F.regexp_replace("rel_group", r"^(McCall - |LGR - )", ""))
        .groupBy("group")
        .agg(F.sum("n_tags").cast("long").alias("n_tags"), sum_or_zero("n_tags_exp").cast("long").alias("n_tags_exp"))
    )


def validate_tag_rates(tag_rates: DataFrame) -> DataFrame:
    """Tags listed more than once on the rate sheet, and whether their rates conflict."""
    return (
        tag_rates.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("expansion").alias("n_rates"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_rates") > 1)
    )


# ---------------------------------------------------------------- older estimator

def subsampled_rate(rel_group="rel_group", exp_rate="exp_rate", group_rate="ral_exp_rate",
                    sample_rate: float = config.LGR_SAMPLE_RATE,
                    hor_subsample_rate: float = config.LGR_HOR_SUBSAMPLE_RATE):
    """Older rate rule: dam sampling fractions for wild and hatchery dam-tagged groups."""
    g, e, gr = (F.col(x) if isinstance(x, str) else x for x in (rel_group, exp_rate, group_rate))
    return (F.when(g == "LGR - NOR", F.lit(1.0) / F.lit(sample_rate))
            .when(g == "LGR - HOR", F.lit(1.0) / (F.lit(sample_rate) * F.lit(hor_subsample_rate)))
            .when(e.isNotNull(), e)
            .otherwise(gr))


def resolve_subsampled_rate(marks: DataFrame, tag_rates: DataFrame, group_rates: DataFrame) -> DataFrame:
    """Rate of each detailed-group mark record under the older rule."""
    sheet = rate_sheet(tag_rates).select(F.col("tag").alias("tag_code"), "exp_rate")
    x = (marks.withColumn("rel_group", detailed_release_group())
         .where(F.col("rel_group").isNotNull())
         .withColumn("rel_year", F.year("rel_date"))
         .join(sheet, "tag_code", "left"))
    x = join_group_rates(x, group_rates)
    return x.select("tag_code", "rel_group", "rel_year", subsampled_rate().alias("rate"))


def count_tags_two_stage(visits: DataFrame, tag_rates: DataFrame,
                         nodes: Sequence[str] = config.MAINSTEM_NODES) -> DataFrame:
    """Older counting: distinct tags per raw mark attributes, then classified and re-summed.

    Earliest visits per tag and node keep ties and drop a group with an unknown
    time; the rate sheet fans out; the sheet's own ocean age is used.
    """
    v = visits.where(F.col("node").isin(list(nodes)))
    first = first_detection_ties(v, ("spawn_yr", "tag_code", "node"), drop_groups_with_null=True)
    sheet = tag_rates.where(F.col("tag").isNotNull()).select(
        F.col("tag").alias("tag_code"), "ocean_age", "sby_c", "expansion")
    attrs = ["node", "rel_site", "mark_rear_type_name", "flags", "rel_year", "ocean_age", "sby_c", "expansion"]
    stage1 = (first.join(sheet, "tag_code", "left")
              .withColumn("rel_year", F.year("rel_date"))
              .groupBy(*attrs).agg(F.countDistinct("tag_code").alias("n")))
    return (
        stage1.withColumn("rel_group", detailed_release_group())
        .where(F.col("rel_group").isNotNull())
        .groupBy("rel_group", "rel_year", "ocean_age", "sby_c", F.col("expansion").alias("exp_rate"), "node")
        .agg(F.sum("n").cast("long").alias("n_tags"))
    )


def escapement_subsampled(visits: DataFrame, tag_rates: DataFrame, group_rates: DataFrame,
                          efficiency: DataFrame,
                          nodes: Sequence[str] = config.MAINSTEM_NODES) -> DataFrame:
    """Older season estimator at the mainstem arrays.

    Two-stage tag counts with the subsampled rate rule, rounded per stratum and
    summed to group, year, age and array; McCall and wild dam groups only (tagged
    hatchery adults at the dam would double-count the juvenile releases); divided
    by the season's efficiency (carried with its standard error); the upstream KRS
    array dropped; dam groups pooled over ages. The fish total uses a strict sum,
    so a missing efficiency shows as NULL rather than as a low total.
    """
    counts = join_group_rates(count_tags_two_stage(visits, tag_rates, nodes), group_rates)
    expanded = (counts.withColumn("exp_rate", subsampled_rate())
                .withColumn("n_tags_exp", round_half_even(F.col("n_tags") * F.col("exp_rate"))))
    rolled = expanded.groupBy("rel_group", "rel_year", "ocean_age", "node").agg(
        F.sum("n_tags").alias("n_tags"), sum_or_zero("n_tags_exp").alias("n_tags_exp"))
    eff = efficiency.select("node", "eff_est", "eff_se")
    g = F.col("rel_group")
    x = (rolled.where((g.contains("McCall") | g.contains("LGR")) & (g != "LGR - HOR"))
         .join(eff, "node", "left")
         .withColumn("tot_est", round_half_even(safe_div("n_tags_exp", "eff_est")))
         .where(F.col("node") != "KRS_U")
         .withColumn("age", age_class_pooled()))
    return (
        x.groupBy("rel_group", "age", "node", "eff_est", "eff_se")
        .agg(F.sum("n_tags").cast("long").alias("n_tags"),
             F.sum("n_tags_exp").cast("long").alias("n_tags_exp"),
             strict_sum("tot_est").cast("long").alias("tot_est"))
        .select("rel_group", "age", "node", "n_tags", "n_tags_exp", "eff_est", "eff_se", "tot_est")
    )
