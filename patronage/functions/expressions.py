"""Column expressions shared by the operators.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers, as a bigint."""
    num = num.cast("long")
    den = den.cast("long")
    return ((num - F.pmod(num, den)) / den).cast("long")


def round_half_up_ratio(num: Column, den: Column, digits: int = 1) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    Returned as an integer count of ``10**-digits`` units (tenths when
    ``digits`` is 1), computed in exact integer arithmetic so that values
    such as 23 * 100 / 80 = 28.75 round to 28.8 rather than suffering binary
    floating-point error.  NULL when ``den`` is NULL or zero.
    """
    scale = 10**digits
    magnitude = int_div(F.abs(num.cast("long")) * (2 * scale) + F.abs(den.cast("long")), F.abs(den.cast("long")) * 2)
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("long")).otherwise(signed)


def units_to_decimal(units: Column, digits: int = 1, precision: int = 10) -> Column:
    """Turn an integer count of ``10**-digits`` units into a decimal."""
    return (units.cast(f"decimal({precision + digits},0)") / F.lit(10**digits)).cast(
        f"decimal({precision},{digits})"
    )


def ratio_decimal(num: Column, den: Column, digits: int = 1, precision: int = 10) -> Column:
    """``num / den`` as an exactly rounded (half up) decimal."""
    return units_to_decimal(round_half_up_ratio(num, den, digits), digits, precision)


def tenths_label(tenths: Column, suffix: str = "%") -> Column:
    """Format tenths as text with exactly one decimal digit, e.g. 375 -> '37.5%'."""
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(tenths)
    return F.concat(sign, int_div(mag, F.lit(10)).cast("string"), F.lit("."), F.pmod(mag, F.lit(10)).cast("string"), F.lit(suffix))


def percent_tenths(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` in tenths of a percent, rounded half up."""
    return round_half_up_ratio(part.cast("long") * 100, whole, 1)


def money(value: Column) -> Column:
    """A currency amount as ``decimal(10,2)``."""
    return value.cast("decimal(10,2)")


def label_or(value: Column, label: str) -> Column:
    """Show a value as text, or ``label`` when it is NULL (the number is cast first)."""
    return F.coalesce(value.cast("string"), F.lit(label))


def join_names(names: Column, sep: str) -> Column:
    """Join an array of strings, skipping NULLs; NULL when nothing remains."""
    kept = F.filter(names, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def sorted_distinct_join(names: Column, sep: str) -> Column:
    """Join a set of strings in binary text order; NULL when empty."""
    return join_names(F.array_sort(names), sep)


def month_start(day: Column) -> Column:
    """First day of the day's calendar month, as a date."""
    return F.trunc(day, "month")


def month_label(day: Column) -> Column:
    """The day's month as text ``YYYY-MM-01``."""
    return F.date_format(day, "yyyy-MM-01")


def month_name(day: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(day, "MMMM")


def month_index(day: Column) -> Column:
    """Months since year 0: ``year * 12 + month - 1``."""
    return F.year(day) * 12 + F.month(day) - 1


def in_year(day: Column, year: int) -> Column:
    """Date-range test for a calendar year (lets Parquet statistics prune)."""
    return (day >= F.lit(dt.date(year, 1, 1))) & (day <= F.lit(dt.date(year, 12, 31)))


def as_date(value: dt.date | str) -> Column:
    """A typed date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
