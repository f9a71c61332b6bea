"""Strict conversions from text to typed values.

Spark's casts accept far more than the feeds allow ('12d' is a double, '2025' a date), so each
conversion is guarded by a regex. Invalid input returns null instead of raising.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    try_add,
    try_multiply,
    when,
)

# Regex patterns for the formats used in the feeds.
_DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_FRAGMENT}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?Z\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))? *\z"
)
_DURATION_PATTERN = (
    r"\AP(?=[0-9T])(?:([0-9]+)W)?(?:([0-9]+)D)?"
    r"(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.[0-9]+)?S)?)?\z"
)

# Seconds per week, day, hour, minute and second, matching the capture groups of _DURATION_PATTERN.
_DURATION_UNIT_SECONDS = (604_800, 86_400, 3_600, 60, 1)

_BIGINT_DIGITS = 19


def parse_day(text: Column) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a valid YYYY-MM-DDThh:mm:ss[.fraction]Z timestamp as a timestamp_ntz in UTC."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, allowing leading and trailing spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_count(text: Column) -> Column:
    """Parse a decimal number as a bigint, truncating toward zero. Return null on overflow.

    Fractions and exponents are handled with string operations, because a double would lose
    precision on large counts and a decimal cast could round up.
    """
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, n) for n in range(1, 5)
    )
    digits = regexp_replace(concat(int_part, fraction), r"\A0+", "")
    shift = coalesce(exponent.try_cast("double"), lit(0.0)) - length(fraction)
    width = least(greatest(length(digits) + shift, lit(0)), lit(_BIGINT_DIGITS + 1))
    truncated = concat(sign, lit("0"), rpad(digits, width.cast("int"), "0"))
    return (
        when(text.rlike(_INTEGER_PATTERN), text)
        .when(text.rlike(_DECIMAL_PATTERN), truncated)
        .try_cast("long")
    )


def is_duration(text: Column) -> Column:
    """Check whether text is an ISO-8601 duration of the form P[nW][nD][T[nH][nM][n[.n]S]]."""
    return text.rlike(_DURATION_PATTERN)


def parse_duration(text: Column) -> Column:
    """Parse an ISO-8601 duration as whole seconds; null for years or months, whose length varies."""
    parts = (
        try_multiply(
            concat(lit("0"), regexp_extract(text, _DURATION_PATTERN, group)).try_cast(
                "long"
            ),
            lit(seconds),
        )
        for group, seconds in enumerate(_DURATION_UNIT_SECONDS, start=1)
    )
    return when(is_duration(text), reduce(try_add, parts))
