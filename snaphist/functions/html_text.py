"""Link extraction from HTML string columns."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    decode,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    try_element_at,
    unhex,
    when,
)

from snaphist.functions.columns import literal_map

_VALUE = r"""(?>"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_NAME_END = r"(?=[\s/>])"

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = (
    rf"(script|style|textarea|title){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}|\z)"
)
_ANCHOR = rf"a{_NAME_END}(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+href\s*+=\s*+({_VALUE}){_ATTRIBUTES}>"
_OTHER_TAG = rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}|[!?][^>]*+"

# Match each markup construct in full, so nothing inside it is mistaken for an anchor.
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_RAW_TEXT}|{_ANCHOR}|{_OTHER_TAG})"
_HREF_GROUP = 2

# A name followed by "=" instead of a semicolon is a query parameter, not an entity, as in "?a=1&copy=2".
_ENTITY_PATTERN = r"\A&(#[0-9]++;?+|#[xX][0-9a-fA-F]++;?+|[0-9a-zA-Z]++(?:;|(?!=)))"


def anchor_targets(html: Column) -> Column:
    """Extract the decoded, non-empty `href` of every anchor, in document order."""
    hrefs = array_remove(regexp_extract_all(html, lit(_MARKUP), _HREF_GROUP), "")
    return transform(hrefs, lambda href: decode_entities(_strip_quotes(href)))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities as a browser does in attribute values."""
    segments = transform(split(text, "(?=&)"), _decode_leading_entity)
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)


def _strip_quotes(value: Column) -> Column:
    return regexp_extract(value, r"""(?s)\A(["']?)(.*)\1\z""", 2)


def _decode_leading_entity(piece: Column) -> Column:
    entity = regexp_extract(piece, _ENTITY_PATTERN, 1)
    named_char = try_element_at(literal_map(html5, "string"), entity)
    decoded = when(piece.startswith("&#"), _decode_numeric_entity(entity)).otherwise(
        named_char
    )
    return coalesce(concat(decoded, regexp_replace(piece, _ENTITY_PATTERN, "")), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = btrim(entity, lit("#xX;"))
    hex_digits = when(entity.rlike("[xX]"), digits).otherwise(
        F.hex(digits.try_cast("int"))
    )
    code_point = regexp_substr(
        hex_digits, lit(r"(?i)(?<=\A0{0,16})[1-9a-f][0-9a-f]{0,5}\z")
    )
    is_valid = ~code_point.rlike(r"(?i)\A(?:d[89a-f]..|(?!10).{6})\z")
    decoded = decode(unhex(lpad(code_point, 8, "0")), "UTF-32")
    return when(is_valid, decoded).when(entity != "", "\N{REPLACEMENT CHARACTER}")
