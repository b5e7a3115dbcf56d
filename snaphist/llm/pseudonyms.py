"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions.

Each value that passes its format's validation is encoded as mixed-radix digits and permuted by a keyed
Feistel network. Equal values therefore get the same pseudonym across documents and runs, and distinct
values of a format never collide. No lookup table or shuffle is needed.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    ifnull,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from snaphist.functions.columns import let
from snaphist.llm.expressions import with_struct_fields
from snaphist.llm.personal_formats import (
    HIGH_RECALL_PII_FORMATS,
    PII_PREFILTER_PATTERN,
    PII_FORMATS,
    PiiFormat,
    interleave,
)

FEISTEL_ROUNDS = 10


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add `pii_kinds`, listing the kind of each replaced value in order.

    Pseudonyms are themselves valid: card numbers pass the Luhn check and dates exist. Separators and case
    are preserved and don't affect the permutation. Invalid matches, such as 30 February, are left unchanged.
    Anyone with `key`, or a query plan containing its digest, can reverse the pseudonyms.

    Each row's full text is processed independently, regardless of its id. Null and empty texts are unchanged.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    alternatives = "|".join(
        f"(?:{fmt.head})(?:{fmt.body})(?:{fmt.tail})" for fmt in formats
    )
    pattern = f"(?<![A-Za-z0-9])(?:{alternatives})(?![A-Za-z0-9])"
    text = col("text").cast("string")

    def replace_matches(matches: Column) -> Column:
        def build_result(values: Column) -> Column:
            pseudonyms = transform(
                values,
                lambda v: when(
                    v.isNotNull(), _generate_pseudonym(v, formats, key_digest)
                ),
            )
            new_text = interleave(
                split(text, pattern), zip_with(pseudonyms, matches, ifnull)
            )
            return _result_struct(
                when(size(matches) > 0, new_text).otherwise(text),
                array_compact(values["kind"]),
            )

        return let(
            transform(matches, lambda match: _parse_match(match, formats)), build_result
        )

    may_contain_pii = (
        text.rlike(PII_PREFILTER_PATTERN)
        if set(formats) <= set(HIGH_RECALL_PII_FORMATS)
        else text.isNotNull()
    )
    result = when(
        may_contain_pii, let(regexp_extract_all(text, lit(pattern), 0), replace_matches)
    )
    return with_struct_fields(
        docs, result.otherwise(_result_struct(text, array().cast("array<string>")))
    )


def feistel_permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to mixed-radix digits.

    The two halves of the Feistel network are the digits at even and odd positions. Each round hashes
    the key and one half with SHA-256 and adds the result to the other half, digit by digit.
    """

    def serialize(numbers: Column) -> Column:
        return array_join(numbers.cast("array<string>"), ",")

    def apply_round(state: Column, round_no: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            shift = conv(
                left(sha2(concat(seed, i.cast("string")), 256), lit(15)), 16, 10
            ).cast("long")
            return when(
                i % 2 == round_no % 2, ((digit + shift) % radices[i]).cast("int")
            ).otherwise(digit)

        fixed_half = F.filter(state, lambda _, i: i % 2 != round_no % 2)
        seed = sha2(
            concat_ws(
                "|",
                key,
                round_no.cast("string"),
                serialize(radices),
                serialize(fixed_half),
            ),
            256,
        )
        return let(
            seed,
            lambda seed: transform(state, lambda digit, i: shift_digit(seed, digit, i)),
        )

    return aggregate(
        sequence(lit(1), lit(FEISTEL_ROUNDS)), digits.cast("array<int>"), apply_round
    )


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.alias("pii_kinds"))


def _parse_match(match: Column, formats: Sequence[PiiFormat]) -> Column:
    """Parse the match using the first format it is valid for, or return null if there is none."""

    def parse_as(format_index: int, fmt: PiiFormat) -> Column:
        anchored_pattern = rf"\A({fmt.head})({fmt.body})({fmt.tail})\z"
        head, body, tail = (
            regexp_extract(match, anchored_pattern, group) for group in (1, 2, 3)
        )

        def parse_body(body: Column) -> Column:
            fields = {
                "format": lit(format_index),
                "kind": lit(fmt.kind),
                "head": head,
                "body": body,
                "tail": tail,
            }
            fields |= {
                "digits": fmt.digits.read(body),
                "radices": fmt.digits.radices(body),
            }
            is_valid = fmt.digits.is_valid(body) & (fmt.with_check(match) == match)
            return when(
                is_valid, struct(*(field.alias(name) for name, field in fields.items()))
            )

        return when(match.rlike(anchored_pattern), let(body, parse_body))

    return coalesce(
        *(parse_as(format_index, fmt) for format_index, fmt in enumerate(formats))
    )


def _generate_pseudonym(
    value: Column, formats: Sequence[PiiFormat], key_digest: str
) -> Column:
    def render_as(fmt: PiiFormat, digits: Column) -> Column:
        return let(
            concat(
                value["head"], fmt.digits.write(value["body"], digits), value["tail"]
            ),
            fmt.with_check,
        )

    def render(digits: Column) -> Column:
        return coalesce(
            *(
                when(value["format"] == i, render_as(fmt, digits))
                for i, fmt in enumerate(formats)
            )
        )

    return let(
        feistel_permute(
            value["digits"], value["radices"], concat(lit(key_digest), value["kind"])
        ),
        render,
    )
