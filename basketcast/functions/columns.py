"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Days in the average Gregorian month; months since a sale are days divided by this.
AVERAGE_MONTH_DAYS = 30.436875

#: A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Display text of the three timing classes; class 2 is the soonest buyer.
TIMING_CLASS_TEXT = {2: "Less than 20 days", 1: "20 to 50 days", 0: "More than 50 days"}

#: Display text with classes 0 and 2 swapped, as earlier scoring files printed it.
LEGACY_TIMING_CLASS_TEXT = {0: "Less than 20 days", 1: "20 to 50 days", 2: "More than 50 days"}

#: Value segment names by overall RFM score: 0-2, 3-4, 5-6.
SEGMENTS = ("Low-Value", "Mid-Value", "High-Value")

#: Gap in days given to customers who never buy again after the cutoff.
NEVER_RETURNS_GAP = 999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_number(c: str | Column) -> Column:
    """Text that reads as a number after trimming becomes a double; anything else is null."""
    t = strip_space(c)
    one_digit = (F.length(_col(c)) == 1) & _col(c).between("0", "9")  # most quantities are, and need no pattern
    return F.when(one_digit, _col(c).try_cast("double")).when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def business_day(c: str | Column) -> Column:
    """Calendar date of a business timestamp; any clock time is dropped."""
    return F.to_date(_col(c))


def date_side(day: str | Column, cutoff: date) -> Column:
    """'history' on or before the cutoff, else 'future'."""
    return F.when(_col(day) <= F.lit(cutoff), F.lit("history")).otherwise(F.lit("future"))


def months_before(day: str | Column, as_of: date) -> Column:
    """Average months from a day to the as-of date; negative after it."""
    return F.datediff(F.lit(as_of), _col(day)) / F.lit(AVERAGE_MONTH_DAYS)


def decay_weight(months: str | Column, decay: float) -> Column:
    """Weight ``(1 + decay) ** -months``; 1 everywhere when decay is 0."""
    return F.pow(F.lit(1.0 + decay), -_col(months))


def history_discount(n_orders: str | Column) -> Column:
    """Shrinkage ``1 - (n + 0.25) ** -0.6`` that discounts short order histories."""
    return F.lit(1.0) - F.pow(_col(n_orders) + F.lit(0.25), F.lit(-0.6))


def timing_label(gap: str | Column, soon: int = 20, later: int = 50) -> Column:
    """Class 2 for a gap of at most ``soon`` days, 1 up to ``later`` days, else 0."""
    g = _col(gap)
    return F.when(g <= soon, F.lit(2)).when(g <= later, F.lit(1)).otherwise(F.lit(0))


def value_segment(score: str | Column) -> Column:
    """Name of the value segment of an overall RFM score."""
    s = _col(score)
    return F.when(s > 4, F.lit(SEGMENTS[2])).when(s > 2, F.lit(SEGMENTS[1])).otherwise(F.lit(SEGMENTS[0]))


def timing_text(cls: str | Column, legacy: bool = False) -> Column:
    """Display text of a timing class."""
    mapping = LEGACY_TIMING_CLASS_TEXT if legacy else TIMING_CLASS_TEXT
    c = _col(cls)
    out = None
    for k, v in mapping.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out


def timing_class_from_text(c: str | Column) -> Column:
    """A trimmed class text that reads as the number 0, 1 or 2 gives that class, else null."""
    v = lenient_number(c)
    return F.when(v.isin(0.0, 1.0, 2.0), v.cast("int"))


def score_key(c: str | Column) -> Column:
    """Score rounded to nine places, so float noise cannot reorder ties."""
    return F.round(_col(c), 9)


def hit_flags(ordered: str | Column, recommended: str | Column, size: int = 10) -> Column:
    """Array of ``size`` 0/1 flags: position i is 1 when the i-th recommendation was ordered."""
    rec = _col(recommended)
    ordered_c = _col(ordered)
    return F.transform(
        F.sequence(F.lit(1), F.lit(size)),
        lambda i: F.coalesce(
            F.array_contains(ordered_c, F.try_element_at(rec, i)).cast("int"), F.lit(0)
        ),
    )


def prefix_success(hits: str | Column, n: int) -> Column:
    """1 when any of the first n flags is 1."""
    return F.array_max(F.slice(_col(hits), 1, n))
