"""Column expressions that turn raw feed text into typed values.

Every feed arrives as the text of a comma-separated file, so counts carry
thousands separators, blanks stand for missing values and dates are spelled
in more than one way.  These helpers are plain Spark column expressions: they
stay inside whole-stage code generation and never raise on malformed input,
so a bad field becomes null instead of failing a job in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional minus sign followed by digits.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# ISO calendar date text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space trimmed from both ends of a field: space, tab, newline, vertical tab, form feed, return.
OUTER_SPACE = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines).

    A plain character trim, not a regular expression, so it runs on every
    value of a large feed at the cost of a scan of the string's two ends.
    """
    return F.btrim(_col(c), F.lit(OUTER_SPACE))


def strip_thousands(c: str | Column) -> Column:
    """Remove every comma, so '1,098,570' reads as '1098570'."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def whole_number(c: str | Column) -> Column:
    """Text to bigint: commas and outer white space removed first.

    Anything that is then not an optional minus sign followed by digits
    (blank, ':', decimals such as '502192.5', words, null) becomes null, as do
    numbers too large for a bigint.
    """
    text = strip_outer_space(strip_thousands(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def decimal_number(c: str | Column) -> Column:
    """Text to double after removing outer white space; non-numbers become null."""
    text = strip_outer_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def iso_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' text to a date; anything else, or an impossible day, is null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def reorder_day_first(c: str | Column) -> Column:
    """Day-first text to ISO text: characters 1-2 are the day, 4-5 the month, 7 on the year.

    Any separator works; zero padding is required.
    """
    text = _col(c)
    return F.concat_ws(
        "-", F.substring(text, 7, 1 << 20), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )


def day_first_date(c: str | Column) -> Column:
    """Day-first text such as '11/04/2020' to a date, null when it is not a real day."""
    return iso_date(reorder_day_first(c))


def blank_for_null(c: str | Column) -> Column:
    """Read a missing text value as '' so blanks and cut-short lines group together."""
    return F.coalesce(_col(c), F.lit(""))


def zero_for_null(c: str | Column) -> Column:
    """A missing count taken as 0, used only where a blank band means 'none reported'."""
    return F.coalesce(_col(c), F.lit(0))


def sum_of_bands(*bands: str | Column) -> Column:
    """Row-wise total of case bands, each missing band counting as 0."""
    total = zero_for_null(bands[0])
    for band in bands[1:]:
        total = total + zero_for_null(band)
    return total


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or either side is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
