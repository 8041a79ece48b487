"""Scalar and aggregate column expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import MONTH_NAMES_NO, MONTH_SHORT_NO

ColumnOrName = Column | str

# A character that belongs to a word for title casing: any Unicode letter or digit.
_WORD_CHAR = r"^[\p{L}\p{N}]$"

# Road reference grammar: category letter E, R or F, then V, then digits, then
# the end of the text or a space.  Upper case is required.
ROAD_REFERENCE_PATTERN = r"^([ERF])V([0-9]+)(?: |\z)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnOrName) -> Column:
    """Unicode-aware title case.

    In every maximal run of letters and digits the first character is upper
    cased and the rest lower cased; other characters stay.  ``ØVRE BRU (FV27)``
    becomes ``Øvre Bru (Fv27)`` and ``NORD-FRON`` becomes ``Nord-Fron``.
    """
    chars = F.split(_col(c), "")

    def starts_word(i: Column) -> Column:
        # element_at is 1-based, so position i holds the previous character.
        return (i == 0) | ~F.element_at(chars, i).rlike(_WORD_CHAR)

    return F.array_join(
        F.transform(
            chars, lambda ch, i: F.when(starts_word(i), F.upper(ch)).otherwise(F.lower(ch))
        ),
        "",
    )


def road_category_and_number(ref: ColumnOrName) -> Column:
    """Road number such as ``E10``, ``Rv7`` or ``Fv27`` parsed from a road reference.

    ``EV10 S1D1 m5`` gives ``E10`` and ``FV27`` gives ``Fv27``; text that does
    not follow the grammar gives NULL.
    """
    ref = _col(ref)
    category = F.regexp_extract(ref, ROAD_REFERENCE_PATTERN, 1)
    number = F.regexp_extract(ref, ROAD_REFERENCE_PATTERN, 2)
    prefix = F.when(category == "E", F.lit("E")).otherwise(F.concat(category, F.lit("v")))
    return F.when(ref.rlike(ROAD_REFERENCE_PATTERN), F.concat(prefix, number))


def strip_all(c: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Remove every literal occurrence of each pattern, in order, case-sensitive."""
    out = _col(c)
    for pattern in patterns:
        out = F.replace(out, F.lit(pattern), F.lit(""))
    return out


def na_text(c: ColumnOrName) -> Column:
    """Text of a value for display, with NULL written ``NA``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def point_label(road: ColumnOrName, name: ColumnOrName) -> Column:
    """Display label ``"{road number} {name}"`` with a NULL part written ``NA``."""
    return F.concat(na_text(road), F.lit(" "), na_text(name))


def index_period(year: ColumnOrName) -> Column:
    """``"2021 - 2022"`` for year 2022."""
    y = _col(year)
    return F.concat((y - 1).cast("string"), F.lit(" - "), y.cast("string"))


def month_anchor(month: ColumnOrName, anchor_year: int = 2000) -> Column:
    """First day of ``month`` in one fixed year, so that years overlay; NULL month gives NULL."""
    m = _col(month)
    return F.when(m.between(1, 12), F.make_date(F.lit(anchor_year), m, F.lit(1)))


def month_name(month: ColumnOrName) -> Column:
    """Norwegian month name for a month number 1-12, NULL otherwise."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_NO])
    return F.when(m.between(1, 12), F.element_at(names, m))


def month_short(month: ColumnOrName) -> Column:
    """Short Norwegian month label (``jun``, ``jul``, ...) for a month number."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_SHORT_NO])
    return F.when(m.between(1, 12), F.element_at(names, m))


def days_in_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Number of days of a calendar month; February has 29 in leap years."""
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))


def null_skipping_sum(c: ColumnOrName) -> Column:
    """Sum that skips NULLs and gives 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("bigint")


def volume_index_from_sums(base: ColumnOrName, calculation: ColumnOrName) -> Column:
    """Percent change ``100 * (C / B - 1)`` of two volume sums; NULL when B is 0 or NULL."""
    b, c = _col(base), _col(calculation)
    return F.when(b != 0, F.lit(100.0) * (c.cast("double") / b.cast("double") - F.lit(1.0)))


def volume_index(
    base: ColumnOrName = "base_volume", calculation: ColumnOrName = "calculation_volume"
) -> Column:
    """Aggregate: volume-weighted index of a set of rows.

    The two sums skip NULLs independently, so a row with only one volume still
    counts on its side; an empty sum is 0 and a zero base gives NULL.  This is a
    ratio of sums, never a mean of per-point ratios.
    """
    return volume_index_from_sums(null_skipping_sum(base), null_skipping_sum(calculation))


def strict_mean(c: ColumnOrName) -> Column:
    """Aggregate: mean that is NULL as soon as any input is NULL."""
    x = _col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.avg(x))


def display_number(c: ColumnOrName, digits: int = 1, mark: str = "") -> Column:
    """Text with fixed digits, rounded half to even, and a thousands mark; NULL gives an empty text.

    A negative value keeps its sign when it rounds to zero: ``-0.0`` tells a small fall from no change.
    """
    value = _col(c).cast("double")
    text = F.replace(F.format_number(F.bround(F.abs(value), digits), digits), F.lit(","), F.lit(mark))
    return F.coalesce(F.concat(F.when(value < 0, F.lit("-")).otherwise(F.lit("")), text), F.lit(""))


def date_label(date: ColumnOrName) -> Column:
    """A date in words, as in ``3. juli, 2023``; NULL for a NULL date."""
    d = _col(date)
    return F.concat(F.dayofmonth(d).cast("string"), F.lit(". "), month_name(F.month(d)), F.lit(", "), F.year(d).cast("string"))
