"""Parsing and formatting expressions for delivered text columns.

Deliveries carry numbers and dates as text.  These helpers turn them into
typed values without raising under ANSI mode: text that is not exactly a
value of the target type becomes NULL.  All of them are built-in Catalyst
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number written with an optional sign and digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_int32_text(c: Column | str) -> Column:
    """True when the text is a whole number that fits a 32-bit integer."""
    c = _col(c)
    return c.rlike(WHOLE_NUMBER_PATTERN) & c.try_cast("int").isNotNull()


def as_int32(c: Column | str) -> Column:
    """Text as a 32-bit integer; NULL unless it is a whole number in range."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (no blanks, no NaN)."""
    return _col(c).rlike(NUMBER_PATTERN)


def as_number(c: Column | str) -> Column:
    """Text read as a DOUBLE; anything that is not a plain number is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def full_name(first: Column | str, last: Column | str, sep: str = "") -> Column:
    """Forename and surname joined by ``sep``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def create_date(file_date: Column | str) -> Column:
    """The delivery date (a yyyy-MM-dd string) as a DATE."""
    return F.to_date(_col(file_date), "yyyy-MM-dd")


def mean_2dp(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up to 2 places.

    The mean is divided in decimal arithmetic (18 fractional digits) from the
    exact sum and count and rounded once, so a mean landing on a half rounds up
    instead of following the binary rounding of a DOUBLE.  It is NULL if a value
    or the mean itself is too large for a decimal number.
    """
    c = _col(c)
    exact = c.try_cast("decimal(28,8)")
    mean = F.try_divide(F.try_sum(exact).try_cast("decimal(28,8)"), F.count(c).cast("decimal(19,0)"))
    return F.when(F.count(exact) == F.count(c), F.round(mean, 2).try_cast("decimal(18,2)"))
