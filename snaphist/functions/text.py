"""Text normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    when,
)

# Printable ASCII and Latin letters, where the only possible whitespace is the ASCII space.
_PLAIN_TEXT = r"\A[ -~¡-ſ]*\z"

_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if unicodedata.normalize("NFD", letter)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_text(text: Column) -> Column:
    """Lowercase and trim a string, collapsing each run of Unicode whitespace to a single space.

    Accents and punctuation are preserved. Blank input becomes the empty string, not null. Most values
    already have normalized whitespace, and checking for that is much cheaper than rewriting them.
    """
    is_single_spaced = text.rlike(_PLAIN_TEXT) & ~text.contains("  ")
    normalized = lower(
        trim(
            when(is_single_spaced, text).otherwise(
                regexp_replace(text, r"(?U)\s+", " ")
            )
        )
    )
    # This form lets Spark infer that only null input yields null, so null checks skip the normalization.
    return when(text.isNotNull(), coalesce(normalized, lit("")))


def null_if_longer(text: Column, max_length: int) -> Column:
    """Null out strings longer than `max_length` characters instead of truncating them."""
    return when(length(text) <= max_length, text)


def fold_text(text: Column) -> Column:
    """Reduce a string to lowercase, unaccented, space-separated words for matching spelling variants."""
    unaccented = regexp_replace(
        translate(lower(text), _ACCENTED, _UNACCENTED), r"\p{M}+", ""
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def normalize_nfd(text: Column) -> Column:
    """Apply Unicode NFD normalization with a UDF, as Spark has no built-in. ASCII strings stay in the JVM."""
    nfd_udf = pandas_udf(
        lambda series: series.astype("string").str.normalize("NFD"), "string"
    )
    return coalesce(nfd_udf(when(octet_length(text) > length(text), text)), text)
