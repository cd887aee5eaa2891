"""Conversions between raw strings and numbers.

Spark's built-in casts are not enough here. ``try_cast('200.0' AS bigint)`` is null, which would
zero most prices, while the casts to decimal and double accept full-width digits, ``4.5f`` and
``0x1p2``. The parsers are SQL strings so that stored views can share them with DataFrame code.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    isnan,
    lit,
    regexp_replace,
    when,
)

_PLAIN_AMOUNT = r"\A\d{1,18}+(?:\.\d*+)?+\z"
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_NAN = r"(?i)\A\s*+[+-]?nan\s*+\z"
_INFINITY = r"(?i)\A\s*+[+-]?inf(?:inity)?\s*+\z"


def integer_sql(column: str) -> str:
    """Build the SQL expression for :func:`parse_integer`."""
    text = f"`{column}`"
    rounds_up = f"contains({text}, '.') AND substring_index({text}, '.', -1) >= '5'"
    # Nearly all values are plain amounts, which are rounded directly from their digits. For the
    # rest, the cast to double only filters out extreme exponents; the rounding itself is exact.
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_AMOUNT}'
        THEN try_cast(substring_index({text}, '.', 1) AS bigint) + if({rounds_up}, 1, 0)
        WHEN {text} RLIKE r'{_DECIMAL}' THEN CASE
            WHEN abs(try_cast({text} AS double)) < 0.25D THEN 0L
            WHEN abs(try_cast({text} AS double)) < 1E19D
            THEN try_cast(try_cast({text} AS decimal(20, 0)) AS bigint)
        END
    END"""


def double_sql(column: str) -> str:
    """Build the SQL expression for :func:`parse_double`."""
    text = f"`{column}`"
    return f"""CASE
        WHEN {text} RLIKE r'{_DECIMAL}' THEN try_cast({text} AS double)
        WHEN {text} RLIKE r'{_NAN}' THEN double('NaN')
        WHEN {text} RLIKE r'{_INFINITY}'
        THEN if(contains({text}, '-'), double('-Infinity'), double('Infinity'))
    END"""


def parse_integer(column: str) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero.

    Accepts surrounding ASCII whitespace, a sign, a decimal point and an exponent. Returns null
    for any other input, or if the result overflows 64 bits.
    """
    return expr(integer_sql(column))


def parse_double(column: str) -> Column:
    """Parse a decimal string, ``nan``, ``inf`` or ``infinity`` as a double; otherwise null."""
    return expr(double_sql(column))


def double_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``200.0`` or ``1.25E7``."""
    # Before Java 19 the cast emits extra digits for some very large or small numbers:
    # 2e23 becomes 1.9999999999999998E23. Its last digit may itself have been rounded up.
    default_text = number.cast("string")
    truncated_to_16 = regexp_replace(default_text, r"(\.\d{15})\d+", "$1")
    candidates = [
        _format_scientific(number, 15),
        _format_scientific(number, 16),
        truncated_to_16,
        _format_scientific(number, 17),
    ]
    shortest = coalesce(
        *[when(text.try_cast("double") == number, text) for text in candidates]
    )
    return coalesce(when(default_text.like("_" * 16 + "%E%"), shortest), default_text)


def float_text(number: Column) -> Column:
    """Format a float like :func:`double_text`, giving ``4.3`` rather than ``4.300000190734863``."""
    default_text = number.cast("string")
    candidates = [
        _format_scientific(number.cast("double"), digits) for digits in (6, 7, 8)
    ]
    shortest = coalesce(
        *[when(text.try_cast("float") == number, text) for text in candidates]
    )
    return coalesce(when(default_text.like("_" * 7 + "%E%"), shortest), default_text)


def _format_scientific(number: Column, digits: int) -> Column:
    return call_function("format_number", number, lit(f"0.0{'#' * (digits - 2)}E0"))


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)
