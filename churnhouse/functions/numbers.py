"""Exact parsing of numeric strings.

A valid number is ASCII: optional surrounding whitespace, an optional sign, digits with an optional decimal point, and
an optional exponent. Everything else (`NaN`, `inf`, `1,200`, full-width digits or spaces) is invalid. Strings are cast
directly to decimals, never through floating point, to avoid double rounding.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    replace,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType

NumberType = DecimalType | IntegerType

_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER = rf"[+-]?{_DIGITS}(?:[eE][+-]?[0-9]++)?"
_NOT_ZERO = r"(?=[0.]*+[1-9])"
# Excludes zeros and huge negative exponents: a decimal cast rejects `0e50` and expands `1e-999999999` digit by digit.
_MAGNITUDE_PATTERN = rf"{_NOT_ZERO}({_DIGITS}(?:[eE](?:\+?[0-9]++|-0*[0-9]{{1,5}}))?)"
# Fast path: nearly all values match one of these patterns and can be cast directly.
_PLAIN_DECIMAL = r"[0-9]++\.?[0-9]*+\z"
_PLAIN_INT = r"[0-9]++\z"


def is_number(raw: Column) -> Column:
    """Return whether a string is a valid number. Nulls propagate."""
    return raw.rlike(_ascii_padded_pattern(_NUMBER))


def is_negative(raw: Column) -> Column:
    """Return whether a string is a negative number, excluding `-0`. Nulls propagate."""
    return raw.rlike(_ascii_padded_pattern(f"(?=-{_NOT_ZERO}){_NUMBER}"))


def is_non_negative(raw: Column) -> Column:
    """Return whether a string is a non-negative number. Nulls propagate."""
    return raw.rlike(_ascii_padded_pattern(f"(?!-{_NOT_ZERO}){_NUMBER}"))


def parse_rounded(raw: Column, data_type: NumberType) -> Column:
    """Parse a string as `data_type`, rounding half away from zero. Invalid and out-of-range values become null."""
    signed = concat_ws(
        "", when(is_negative(raw), "-"), _magnitude_or_zero(raw, signs="+-")
    )
    text = when(raw.rlike(f"^-?{_PLAIN_DECIMAL}"), raw).when(is_number(raw), signed)
    return (
        text.try_cast("decimal(10,0)") if isinstance(data_type, IntegerType) else text
    ).try_cast(data_type)


def parse_clamped(raw: Column, data_type: NumberType) -> Column:
    """Parse and round a string to `data_type`, clamping to the type's range. Invalid values become null."""
    min_value, max_value = _get_type_bounds(data_type)
    nearest_bound = when(is_negative(raw), lit(min_value)).when(
        is_number(raw), lit(max_value)
    )
    return coalesce(parse_rounded(raw, data_type), nearest_bound.cast(data_type))


def parse_measure(raw: Column, data_type: NumberType) -> Column:
    """Parse a charge or tenure as `data_type`. Missing, invalid and negative values become 0; overflows become null.

    Decimals are rounded half up and integers are truncated.
    """
    magnitude = _magnitude_or_zero(raw, signs="+")
    if isinstance(data_type, DecimalType):
        return (
            when(raw.rlike(f"^{_PLAIN_DECIMAL}"), raw)
            .otherwise(magnitude)
            .try_cast(data_type)
        )
    # Rounding to scale 28 could carry a run of nines into the integer part. No int has twelve digits, so zeroing every
    # twelfth consecutive nine stops the carry without affecting the result.
    no_carry = replace(magnitude, lit("9" * 12), lit("9" * 11 + "0"))
    integer_part = floor(no_carry.try_cast("decimal(38,28)")).cast("string")
    return (
        when(raw.rlike(f"^{_PLAIN_INT}"), raw)
        .otherwise(integer_part)
        .try_cast(data_type)
    )


def measure_overflows(raw: Column, data_type: NumberType) -> Column:
    """Return whether a measure overflows `data_type`. Null input returns false."""
    # Only long strings or those with an exponent can overflow, so very few rows need to be parsed.
    safe_length = len(str(int(_get_type_bounds(data_type)[1]) + 1)) - 1
    may_overflow = (
        (octet_length(raw) > safe_length) | raw.contains("e") | raw.contains("E")
    )
    return may_overflow & isnull(parse_measure(raw, data_type))


def _ascii_padded_pattern(pattern: str) -> str:
    """Return an anchored Java regex that matches `pattern` with optional surrounding ASCII whitespace."""
    return rf"^\s*+(?:{pattern})\s*+\z"


def _magnitude_or_zero(raw: Column, signs: str) -> Column:
    """Extract a number's magnitude as a castable string if it is unsigned or has one of `signs`, otherwise `0`."""
    return concat_ws(
        "",
        lit("0"),
        regexp_extract(
            raw, _ascii_padded_pattern(f"[{signs}]?{_MAGNITUDE_PATTERN}"), 1
        ),
    )


def _get_type_bounds(data_type: NumberType) -> tuple[Decimal, Decimal]:
    if isinstance(data_type, IntegerType):
        return Decimal(-(2**31)), Decimal(2**31 - 1)
    max_value = Decimal((0, (9,) * data_type.precision, -data_type.scale))
    return max_value.copy_negate(), max_value
