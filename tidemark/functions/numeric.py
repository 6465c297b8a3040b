"""Numbers held as text.

Sensor values and click fields arrive as text; these expressions turn them into
numbers without ever failing the query (Spark's ANSI mode makes a plain cast
throw on ``'n/a'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), and an optional exponent.  Surrounding spaces are trimmed first.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number written with digits, an optional sign and an all-zero fraction
# ("7", "+7", "7.0").  Used for counters that producers write as 7, 7.0 or "7".
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"

# Optional '-' and digits only: an epoch time stored as text.
SIGNED_DIGITS = r"^-?[0-9]+\z"


def numeric_value(text: Column) -> Column:
    """The double held by ``text`` after trimming spaces, or null when it is not a
    finite decimal number (empty, 'n/a', 'NaN', 'ERR', overflow...)."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    finite = (number != F.lit(float("inf"))) & (number != F.lit(float("-inf")))
    return F.when(trimmed.rlike(DECIMAL_TEXT) & finite, number)


def whole_number(text: Column) -> Column:
    """The BIGINT held by ``text`` when it spells a whole number (7, 7.0, +7, 1e3), else null."""
    integral = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(WHOLE_TEXT), integral.try_cast("bigint")).when(text.rlike(DECIMAL_TEXT), whole_double(text.try_cast("double")))


def whole_double(number: Column) -> Column:
    """The BIGINT equal to a double, or null if it has a fraction or does not fit."""
    fits = (number == F.floor(number)) & (number >= F.lit(-(2.0**63))) & (number < F.lit(2.0**63))
    return F.when(fits, number.cast("bigint"))


def signed_digits(text: Column) -> Column:
    """The BIGINT held by ``text`` when it is only digits with an optional leading '-'."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))
