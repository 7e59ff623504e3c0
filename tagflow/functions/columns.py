"""Small column expressions with the NULL, rounding and division rules the estimates use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow import config

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round ties to even (2.5 -> 2, 3.5 -> 4), as statistical software does."""
    return F.bround(_col(c), digits)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in (fractional) days for wall-clock timestamps, independent of time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def align_calendar(d: Column | str, year: int = config.CALENDAR_YEAR) -> Column:
    """Move a date or timestamp to the same month and day of ``year`` (a leap year), so seasons overlay."""
    c = _col(d)
    return F.make_date(F.lit(year), F.month(c), F.dayofmonth(c))


def contains_code(c: Column | str, code: str) -> Column:
    """Case-sensitive substring test; NULL input gives NULL, which a rule treats as no match."""
    return _col(c).contains(code)


def not_in(c: Column | str, values: Iterable) -> Column:
    """True when ``c`` is not one of ``values``; a NULL ``c`` counts as not in the list."""
    return ~F.coalesce(_col(c).isin(list(values)), F.lit(False))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that skips NULLs and gives 0 when every input is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as any input is NULL, so a missing rate is not hidden."""
    x = _col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))
