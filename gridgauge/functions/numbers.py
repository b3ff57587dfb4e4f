"""Parsing and formatting of numbers that use a decimal comma.

Spark's casts accept strings such as ``nan``, ``1d`` and ``0x1p3``, so each cast is guarded by a
regex. The common format is checked first, so most values skip the general pattern.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    lit,
    printf,
    regexp_replace,
    repeat,
    replace,
    rpad,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from gridgauge.functions.text import WHITE_SPACE

_DIGITS_PATTERN = r"\A[0-9]+\z"
_SIMPLE_DECIMAL_PATTERN = r"\A-?(?:[0-9]{1,18}[.,]?|[.,][0-9])[0-9]{0,18}\z"
_GROUPED_DECIMAL_PATTERN = r"\A-?(?:[0-9][0-9.]{0,18},?|,[0-9])[0-9]{0,18}\z"
_THOUSANDS_PATTERN = r"(?U)\A\s*[+-]?[1-9][0-9]{0,2}\.[0-9]{3}\s*\z"
_GENERAL_NUMBER_PATTERN = (
    r"(?U)\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer such as ``01`` or ``2025.0``; null if fractional or malformed."""
    number = _parse_finite_number(text)
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("long")).when(
        number % 1 == 0, number.try_cast("long")
    )


def parse_grouped_number(text: Column) -> Column:
    """Parse a number with dot thousands separators: ``1.234,56`` is 1234.56, ``1.57`` is 157."""
    return _parse_decimal(
        text, _GROUPED_DECIMAL_PATTERN, replace(text, lit("."), lit(""))
    )


def parse_measure(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point and no digit grouping; null if invalid."""
    return _parse_decimal(text, _SIMPLE_DECIMAL_PATTERN, text)


def parse_decimal_point(text: Column) -> Column:
    """Parse a number with an unambiguous decimal point, such as ``1.57`` or ``0.125``.

    Returns null otherwise, including when the dot could be a thousands separator.
    """
    return when(
        text.contains(".") & ~text.rlike(_THOUSANDS_PATTERN), _parse_finite_number(text)
    )


def format_decimal_comma(number: Column) -> Column:
    """Format as the shortest round-trip string without an exponent: ``0,5`` or ``12000000,0``."""
    # Spark formats values in this range without scientific notation.
    in_plain_range = (number == 0) | ((F.abs(number) >= 1e-3) & (F.abs(number) < 1e7))
    expanded = get(
        transform(_round_trip_scientific_forms(number), _to_plain_notation), 0
    )
    text = when(in_plain_range, number.cast("string")).when(
        number.isNotNull(), expanded
    )
    return replace(text, lit("."), lit(","))


def _parse_decimal(text: Column, fast_path_pattern: str, ungrouped: Column) -> Column:
    normalized = replace(ungrouped, lit(","), lit("."))
    number = (
        when(text == "0", 0.0)
        .when(text == "", None)
        .when(text.rlike(fast_path_pattern), normalized.try_cast("double"))
        .otherwise(_parse_finite_number(normalized))
    )
    return number + 0.0  # Adding zero normalizes -0.0 to 0.0.


def _parse_finite_number(text: Column) -> Column:
    number = btrim(text, lit(WHITE_SPACE)).try_cast("double")
    return when(
        text.rlike(_GENERAL_NUMBER_PATTERN) & (F.abs(number) < math.inf), number
    )


def _round_trip_scientific_forms(number: Column) -> Column:
    """Return the strings such as ``1.2e+07`` that round-trip to the number, shortest first."""
    formats = split(lit(" ".join(f"%.{precision}e" for precision in range(17))), " ")
    candidates = transform(formats, lambda fmt: printf(fmt, number))
    return F.filter(candidates, lambda text: text.try_cast("double") == number)


def _to_plain_notation(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"^-|\.|e.*", "")
    integer_length = substring_index(scientific, "e", -1).try_cast("int") + 1
    fraction = regexp_replace(substr(digits, integer_length + 1), "^$", "0")
    unsigned = when(
        integer_length > 0,
        concat(rpad(digits, integer_length, "0"), lit("."), fraction),
    ).otherwise(concat(lit("0."), repeat(lit("0"), -integer_length), digits))
    return concat(when(scientific.startswith("-"), "-").otherwise(""), unsigned)
