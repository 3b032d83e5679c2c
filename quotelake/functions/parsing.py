"""Strict parsers for the string fields of a Bronze record. Invalid input returns null.

Spark's built-in casts are too lenient for feed data: they accept ``NaN``, ``1d``, ``0x1p3``, ``2024-08``
and ``2024-08-26T``. Each parser therefore validates the format first, which also avoids the expensive
exception that Spark throws and catches internally on every failed ``try_cast``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, regexp_replace, when, zeroifnull

# Possessive quantifiers prevent backtracking, so matching stays linear on long runs of digits.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"
# Fast paths: nearly all values match these patterns, which are much cheaper than the full number pattern.
_DIGITS_PATTERN = r"\A\d+\z"
_UNSIGNED_DECIMAL_PATTERN = r"\A[0-9.]+\z"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a valid calendar date in exactly the format ``yyyy-MM-dd``."""
    return when(
        text.rlike(_ISO_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double in decimal or scientific notation, allowing a sign and surrounding spaces."""
    value = when(
        text.rlike(_UNSIGNED_DECIMAL_PATTERN) | text.rlike(_NUMBER_PATTERN),
        text.try_cast("double"),
    )
    return when(F.abs(value) < float("inf"), value)


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a bigint if it is an integral value in range, such as ``1000``, ``1e3`` or ``1000.0``.

    The value is cast through decimal, so it stays exact beyond 2**53. Its magnitude is checked first,
    because a decimal cast would process every digit of ``1e-999999999``. That cast rounds, so the
    input is integral only if it has the same significant digits as the result.
    """

    def significant_digits(number: Column) -> Column:
        return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))

    rounded = when(
        F.abs(text.cast("double")).between(1, 1e19),
        text.try_cast("decimal(20)").try_cast("bigint"),
    )
    candidate = zeroifnull(rounded)
    exact_value = when(
        significant_digits(text) == significant_digits(candidate.cast("string")),
        candidate,
    )
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN), exact_value
    )
