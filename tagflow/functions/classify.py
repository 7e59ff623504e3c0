"""Classification rules as ``F.when`` chains built from ordered rule lists.

Every rule list is first-match-wins; a condition that evaluates to NULL (for
example a NULL ``flags``) does not match and falls through to the next rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow import config
from tagflow.functions.columns import contains_code

# One rule: (release site or None, flag code or None, rear type or None, label).
Rule = tuple


# Live release-group rules, in order: hatchery releases at the KNOXB bridge by fin
# clip, then dam-tagged fish that are wild or coded-wire tagged.
RELEASE_GROUP_RULES: Sequence[Rule] = (
    ("KNOXB", "AI", None, config.MCCALL_INTEGRATED),
    ("KNOXB", "AD", None, config.MCCALL_SEGREGATED),
    ("LGRLDR", None, "W", config.LGRLDR_GROUP),
    ("LGRLDR", "CW", None, config.LGRLDR_GROUP),
)

# Older, finer rules: dam-tagged fish split by origin, plus wild bridge and weir groups.
DETAILED_RELEASE_GROUP_RULES: Sequence[Rule] = (
    ("KNOXB", "AI", None, config.MCCALL_INTEGRATED),
    ("KNOXB", "AD", None, config.MCCALL_SEGREGATED),
    ("LGRLDR", None, "W", "LGR - NOR"),
    ("LGRLDR", "CW", None, "LGR - HOR"),
    ("KNOXB", None, "W", "KNOXB - NOR"),
    ("SFKTRP", None, "W", "SFKTRP - NOR"),
)


def _rule_condition(rule: Rule, rel_site: Column, flags: Column, rear: Column) -> Column:
    site, flag, rear_type, _ = rule
    cond = rel_site == F.lit(site)
    if flag is not None:
        cond = cond & contains_code(flags, flag)
    if rear_type is not None:
        cond = cond & (rear == F.lit(rear_type))
    return cond


def apply_rules(rules: Sequence[Rule], rel_site: Column | str = "rel_site", flags: Column | str = "flags",
                rear: Column | str = "mark_rear_type_name") -> Column:
    """Label from the first matching rule, NULL when none matches."""
    rs = F.col(rel_site) if isinstance(rel_site, str) else rel_site
    fl = F.col(flags) if isinstance(flags, str) else flags
    rt = F.col(rear) if isinstance(rear, str) else rear
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, rs, fl, rt)
        expr = F.when(cond, F.lit(rule[3])) if expr is None else expr.when(cond, F.lit(rule[3]))
    return expr.otherwise(F.lit(None).cast("string"))


def release_group(rel_site="rel_site", flags="flags", rear="mark_rear_type_name") -> Column:
    """Release group of the live estimate."""
    return apply_rules(RELEASE_GROUP_RULES, rel_site, flags, rear)


def detailed_release_group(rel_site="rel_site", flags="flags", rear="mark_rear_type_name") -> Column:
    """Release group of the older estimator, which splits dam-tagged fish by origin."""
    return apply_rules(DETAILED_RELEASE_GROUP_RULES, rel_site, flags, rear)


def origin(mark_site="mark_site", flags="flags", rear="mark_rear_type_name") -> Column:
    """Older origin label by marking site.

    Hatchery fish clipped AD are segregated; other hatchery fish with any flag are
    integrated; dam-tagged fish not reared in a hatchery are natural.
    """
    ms, fl, rt = (F.col(x) if isinstance(x, str) else x for x in (mark_site, flags, rear))
    return (
        F.when((ms == "MCCA") & contains_code(fl, "AD"), F.lit("Segregated"))
        .when((ms == "MCCA") & fl.isNotNull(), F.lit("Integrated"))
        .when((ms == "LGRLDR") & (rt != "H"), F.lit("Natural"))
        .otherwise(F.lit(None).cast("string"))
    )


def ocean_age_from_length(sheet_age="ocean_age", rel_site="rel_site", length="length",
                          jack_cutoff: float = config.JACK_CUTOFF_MM,
                          adult_2salt_cutoff: float = config.ADULT_2SALT_CUTOFF_MM) -> Column:
    """Ocean age of dam-tagged fish from fork length; other fish keep the rate sheet's age."""
    age, rs, ln = (F.col(x) if isinstance(x, str) else x for x in (sheet_age, rel_site, length))
    dam = rs == "LGRLDR"
    return (
        F.when(dam & (ln < jack_cutoff), F.lit(1))
        .when(dam & (ln < adult_2salt_cutoff), F.lit(2))
        .when(dam & (ln >= adult_2salt_cutoff), F.lit(3))
        .otherwise(age.cast("int"))
    )


def age_class(ocean_age="ocean_age") -> Column:
    """1 -> Jacks; 2, 3, 4 -> Adults; anything else NULL."""
    a = F.col(ocean_age) if isinstance(ocean_age, str) else ocean_age
    return (
        F.when(a == 1, F.lit("Jacks"))
        .when(a.isin(2, 3, 4), F.lit("Adults"))
        .otherwise(F.lit(None).cast("string"))
    )


def age_class_pooled(rel_group="rel_group", ocean_age="ocean_age") -> Column:
    """Older age class: every dam group pooled as All; 2 and 3 Adults; 1 Jacks; else NULL."""
    g = F.col(rel_group) if isinstance(rel_group, str) else rel_group
    a = F.col(ocean_age) if isinstance(ocean_age, str) else ocean_age
    return (
        F.when(g.contains("LGR"), F.lit("All"))
        .when(a.isin(2, 3), F.lit("Adults"))
        .when(a == 1, F.lit("Jacks"))
        .otherwise(F.lit(None).cast("string"))
    )
