"""Parsing and validation of numeric strings and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, when

_DIGITS = r"\A[0-9]+\z"

_SIGN = r"\A *+[+-]?+(?=\.?[0-9])"
_EXPONENT = r"(?:[eE][+-]?+[0-9]++)?+ *+\z"
_ZERO = rf"{_SIGN}0*+\.?+0*+{_EXPONENT}"
_AT_MOST_19_SIGNIFICANT = r"(?![0.]*+(?:[0-9]\.?+){19}[0.]*+[1-9])"
_DECIMAL = rf"{_SIGN}{_AT_MOST_19_SIGNIFICANT}[0-9]*+\.?+[0-9]*+{_EXPONENT}"


def coerce_number(text: Column) -> Column:
    """Parse a string as a bigint, returning null if it is not an integer or is out of range.

    Surrounding spaces, a sign, leading zeros, decimals and an exponent are allowed, so `0012`, `12.0`
    and `1e3` are valid while `12.5`, `12d` and `inf` are not. A bigint has at most 19 significant digits,
    and decimal(38,19) holds such values exactly from 1 up, so a fractional part is always detected.
    """
    decimal_value = text.try_cast("decimal(38,19)")
    is_integer = (
        text.rlike(_DECIMAL)
        & (F.abs(text.try_cast("double")) >= 1)
        & (decimal_value % 1 == 0)
    )
    return (
        when(text.rlike(_DIGITS) & (octet_length(text) < 19), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(is_integer, decimal_value.try_cast("bigint"))
    )


def is_valid_tax_id(text: Column, pattern: str, strict: bool = False) -> Column:
    """Check whether an untrimmed ID starts with `pattern`, or fully matches it if `strict`. Nulls stay null."""
    return text.rlike(rf"\A(?:{pattern})" + (r"\z" if strict else ""))
