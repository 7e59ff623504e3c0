"""Column expressions shared by the operators: rules, rounding, calendars, ratios."""

from tagflow.functions.columns import (
    align_calendar,
    contains_code,
    days_between,
    not_in,
    round_half_even,
    safe_div,
    strict_sum,
    sum_or_zero,
)
from tagflow.functions.classify import (
    age_class,
    age_class_pooled,
    detailed_release_group,
    ocean_age_from_length,
    origin,
    release_group,
)

__all__ = [
    "age_class", "age_class_pooled", "align_calendar", "contains_code", "days_between",
    "detailed_release_group", "not_in", "ocean_age_from_length", "origin", "release_group",
    "round_half_even", "safe_div", "strict_sum", "sum_or_zero",
]
