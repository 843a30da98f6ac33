"""Parsing rules for raw strings, JSON error payloads and rounded rates.

Every helper builds a Catalyst expression, so parsing stays inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, an optional fraction and an optional
# exponent, with white space allowed only around it.
NUMERIC_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# The accepted date layouts: ISO, day-month name-year, and US month/day/year.
# Days and months have two digits; month names are English abbreviations.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$", "dd-MMM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c: str | Column) -> Column:
    """True when the string is a number by NUMERIC_PATTERN; null is not."""
    c = _col(c)
    return F.coalesce(c.rlike(NUMERIC_PATTERN), F.lit(False))


def whole_number(c: str | Column) -> Column:
    """The number rounded half away from zero to a whole value, as a double.

    Values of more than 38 digits fall back to double arithmetic. Null when the
    string is not numeric.
    """
    approx = F.round(_trimmed(c).try_cast("double"), 0)
    return F.when(is_numeric(c), F.coalesce(exact_whole_number(c).cast("double"), approx))


def exact_whole_number(c: str | Column) -> Column:
    """The same as decimal(38,0), rounded once and without a double between;
    null when it has more digits."""
    return F.when(is_numeric(c), _trimmed(c).try_cast("decimal(38,0)"))


def _trimmed(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_date(c: str | Column) -> Column:
    """The calendar date the whole string names in one of DATE_LAYOUTS, else null.

    The layout is checked by pattern first, because the date parser alone
    accepts lower-case month names; impossible days such as 2025-02-30 fail
    the parse and give null.
    """
    c = _col(c)
    (first_pattern, first_layout), *rest = DATE_LAYOUTS
    out = F.when(c.rlike(first_pattern), F.try_to_date(c, first_layout))
    for pattern, layout in rest:
        out = out.when(c.rlike(pattern), F.try_to_date(c, layout))
    return out


def json_payload(**cols: str | Column) -> Column:
    """A compact JSON object text of the given fields, in the given order.

    Pairs whose value is null are left out, so a row with nothing gives '{}'.
    """
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in cols.items()]))


def pct(num: str | Column, den: str | Column) -> Column:
    """num * 100 / den rounded half away from zero to 2 places, as decimal(10,2).

    Computed in integer arithmetic, so no intermediate rounding can move a
    rate across a half-cent boundary. Null when den is 0 or null. Counts are
    non-negative.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    # hundredths = floor((n * 10000 + d / 2) / d), kept in integers.
    top = n * F.lit(20000) + d
    bottom = d * F.lit(2)
    hundredths = F.when(d != 0, ((top - F.pmod(top, bottom)) / bottom).cast("decimal(20,0)"))
    return (hundredths / F.lit(100)).cast("decimal(10,2)")

