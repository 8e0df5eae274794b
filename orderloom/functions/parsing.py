"""Parse strings into numbers and timestamps. Invalid input becomes null and never raises, regardless of ANSI mode.

Spark's casts are too permissive in some cases ('NaN', '1d', a bare year) and too strict in others ('3.7' as an
integer), so each cast is guarded by a regex that defines the accepted format. Only spaces may surround a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MONEY_TYPE = "decimal(10,2)"

_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
# Fast path for common formats, which cannot overflow or underflow and so skip the range checks.
_PLAIN_NUMBER_PATTERN = r"^-?\d{1,18}+\.?\d{0,30}+\z"
_PLAIN_INTEGER_PATTERN = r"^\d{1,9}\z"
_NON_FINITE_PATTERN = r"(?i)^ *(?:nan|-?inf|-?infinity) *\z"
_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)? *\z"


def as_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent to the nearest double; null on overflow."""
    value = text.try_cast("double")
    return when(
        text.rlike(_PLAIN_NUMBER_PATTERN)
        | (text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf"))),
        value,
    )


def as_money(text: Column) -> Column:
    """Parse an exact decimal, rounding half away from zero to cents; null if it exceeds eight integer digits."""
    return _parse_decimal(text, MONEY_TYPE)


def as_int(text: Column) -> Column:
    """Parse to an int, rounding the exact value half away from zero ('3.7' is 4); null on signed 32-bit overflow."""
    rounded = _parse_decimal(text, "decimal(10,0)").try_cast("int")
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        rounded
    )


def as_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time (second to microsecond precision) as ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_non_finite_literal(text: Column) -> Column:
    """Check whether the string is an infinity or NaN literal."""
    return text.rlike(_NON_FINITE_PATTERN)


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude as a double first: rounding '1e-999999999' exactly would take a billion digits.
    magnitude = F.abs(text.try_cast("double"))
    range_checked = when(magnitude < 1e-9, "0").when(magnitude < 1e18, text)
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(text.rlike(_NUMBER_PATTERN), range_checked)
        .try_cast(decimal_type)
    )
