"""PII formats: how each is detected, validated, encoded as digits and decoded back to text."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    char,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    split,
    substr,
    transform,
    try_to_date,
    when,
    zip_with,
)

from snaphist.functions.columns import let
from snaphist.llm.expressions import total

_ALPHANUMERIC = "[A-Za-z0-9]"


def _extract_alphanumerics(text: Column) -> Column:
    return regexp_extract_all(text, lit(_ALPHANUMERIC), 0)


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<int>")


def interleave(outer: Column, inner: Column) -> Column:
    """Concatenate alternating strings from `outer` and `inner`, where `inner` has one fewer element."""
    return array_join(
        zip_with(outer, inner, lambda left, right: concat_ws("", left, right)), ""
    )


class AlphanumericCodec:
    """Converts a value to and from mixed-radix digits. Digits stay digits and letters keep their case."""

    def is_valid(self, body: Column) -> Column:
        return body.rlike(_ALPHANUMERIC)

    def radices(self, body: Column) -> Column:
        return transform(
            _extract_alphanumerics(body),
            lambda symbol: when(symbol <= "9", 10).otherwise(26),
        )

    def read(self, body: Column) -> Column:
        return transform(
            _extract_alphanumerics(body),
            lambda symbol: F.ascii(symbol) - self._origin(symbol),
        )

    def write(self, body: Column, digits: Column) -> Column:
        symbols = zip_with(
            _extract_alphanumerics(body),
            digits,
            lambda symbol, digit: char(self._origin(symbol) + digit),
        )
        return interleave(split(body, _ALPHANUMERIC), symbols)

    def _origin(self, symbol: Column) -> Column:
        return (
            when(symbol <= "9", ord("0"))
            .when(symbol <= "Z", ord("A"))
            .otherwise(ord("a"))
        )


class Ipv4Codec(AlphanumericCodec):
    """Codec for IPv4 addresses that preserves the number of digits in each octet."""

    def is_valid(self, body: Column) -> Column:
        return array_max(_extract_numbers(body)) <= 255

    def radices(self, body: Column) -> Column:
        return transform(
            _extract_numbers(body),
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    def read(self, body: Column) -> Column:
        return transform(
            _extract_numbers(body), lambda octet: octet - self._origin(octet)
        )

    def write(self, body: Column, digits: Column) -> Column:
        octets = zip_with(
            _extract_numbers(body),
            digits,
            lambda octet, digit: self._origin(octet) + digit,
        )
        return array_join(octets.cast("array<string>"), ".")

    def _origin(self, symbol: Column) -> Column:
        return when(symbol < 10, 0).when(symbol < 100, 10).otherwise(100)


class SsnCodec(AlphanumericCodec):
    """Codec for US Social Security numbers: area 001-899 (except 666), group 01-99 and serial 0001-9999."""

    def is_valid(self, body: Column) -> Column:
        return ~body.rlike("^(000|666|9)|-00-|-0000")

    def radices(self, body: Column) -> Column:
        return lit([898, 99, 9999])

    def read(self, body: Column) -> Column:
        area, group, serial = (_extract_numbers(body)[i] for i in range(3))
        return array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def write(self, body: Column, digits: Column) -> Column:
        area = digits[0] + when(digits[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class DateCodec(AlphanumericCodec):
    """Codec for dates from 1900 to 2099. The range has 17 x 4,297 days, so two mixed-radix digits cover it exactly."""

    _FIRST, _LAST = date(1900, 1, 1), date(2099, 12, 31)
    _HIGH, _LOW = 17, 4297

    def __init__(self, date_format: str) -> None:
        self._layout = date_format

    def is_valid(self, body: Column) -> Column:
        return try_to_date(body, self._layout).between(self._FIRST, self._LAST)

    def radices(self, body: Column) -> Column:
        return lit([self._HIGH, self._LOW])

    def read(self, body: Column) -> Column:
        day_offset = datediff(try_to_date(body, self._layout), lit(self._FIRST))
        return array(floor(day_offset / self._LOW).cast("int"), day_offset % self._LOW)

    def write(self, body: Column, digits: Column) -> Column:
        return F.date_format(
            date_add(lit(self._FIRST), digits[0] * self._LOW + digits[1]), self._layout
        )


class UncheckedCardCodec(AlphanumericCodec):
    """Codec for card-like numbers that preserves the first digit and the offset from the correct Luhn check digit.

    This ensures that an invalid card number never gets the same pseudonym as a valid one.
    """

    def radices(self, body: Column) -> Column:
        return super().radices(self._middle(body))

    def read(self, body: Column) -> Column:
        return super().read(self._middle(body))

    def write(self, body: Column, digits: Column) -> Column:
        def last_digit(number: Column) -> Column:
            return F.right(number, lit(1)).cast("int")

        payload = concat(
            F.left(body, lit(1)), super().write(self._middle(body), digits)
        )
        luhn_offset = last_digit(body) - last_digit(with_luhn_digit(body))
        check_digit = last_digit(let(concat(payload, lit("0")), with_luhn_digit))
        return concat(payload, pmod(check_digit + luhn_offset, lit(10)).cast("string"))

    def _middle(self, body: Column) -> Column:
        return substr(body, lit(2), length(body) - 2)


def with_luhn_digit(number: Column) -> Column:
    """Recompute the last digit of a card number so that it passes the Luhn check."""
    payload = F.left(number, length(number) - 1)
    doubled = lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    reversed_digits = reverse(_extract_alphanumerics(payload).cast("array<int>"))
    checksum = total(
        transform(
            reversed_digits,
            lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
        )
    )
    return concat(payload, pmod(-checksum, lit(10)).cast("string"))


def with_iban_digits(iban: Column) -> Column:
    """Recompute an IBAN's check digits (characters 3 and 4) so that it passes the mod-97 check."""
    country = F.left(iban, lit(2))
    account = substr(iban, lit(5))
    symbols = _extract_alphanumerics(concat(account, country, lit("00")))
    values = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format defined by `head`, `body` and `tail` regexes, which must not contain capturing groups.

    Only `body` is permuted. `with_check` recomputes a value's check digits; any value it changes is invalid.
    """

    kind: str
    body: str
    head: str = ""
    tail: str = ""
    digits: AlphanumericCodec = AlphanumericCodec()
    with_check: Callable[[Column], Column] = lambda value: value


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?"""
_SECRET = r"[A-Za-z0-9_+/-]{7,}[A-Za-z0-9]"

# If several formats match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email", r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}", tail="[A-Za-z]{2,24}"
    ),
    PiiFormat("secret", "[A-Z0-9]{16}", head="A[KS]IA"),
    PiiFormat("secret", "[A-Za-z0-9]{36}", head="gh[pousr]_"),
    PiiFormat("secret", _SECRET, head=rf"""{_SECRET_NAME} ?= ?["']?"""),
    PiiFormat(
        "secret", _SECRET, head=rf"""{_SECRET_NAME}: ?(?:["']|(?=[A-Za-z_+/-]*+\d))"""
    ),
    PiiFormat(
        "iban",
        r"[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?",
        head=r"[A-Z]{2}\d\d",
        with_check=with_iban_digits,
    ),
    PiiFormat(
        "card",
        r"\d{11,17}|\d{3}(?:[ -]\d{4}){2}[ -]\d{3}|\d{3}[ -]\d{6}[ -]\d{4}",
        head="[2-6]",
        tail=r"\d",
        with_check=with_luhn_digit,
    ),
    PiiFormat("ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", digits=Ipv4Codec()),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", digits=SsnCodec()),
    PiiFormat(
        "date", r"\d{4}-\d\d-\d\d", tail=r"(?:T\d\d)?", digits=DateCodec("yyyy-MM-dd")
    ),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", digits=DateCodec("dd.MM.yyyy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", digits=DateCodec("MM/dd/yyyy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", digits=DateCodec("dd/MM/yyyy")),
    PiiFormat("date", rf"{_MONTH} \d\d?, \d{{4}}", digits=DateCodec("MMMM d, yyyy")),
    PiiFormat("date", rf"\d\d? {_MONTH} \d{{4}}", digits=DateCodec("d MMMM yyyy")),
    PiiFormat(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}", head=r"(?:\+?1[ .-]?)?"
    ),
    PiiFormat(
        "phone",
        r"\(?\d{1,4}\)?(?:[ .-]?\d\d){3,5}\d?(?!\.\d)",
        head=r"\+[1-9]\d{0,2}[ .-]",
    ),
    PiiFormat("phone", r"\d{2,4}(?:[ .-]\d{3,4}){2}", head=r"\+[1-9]\d{0,2}[ .-]"),
    PiiFormat("phone", r"\d{7,13}", head=r"\+(?:[17]|[2-9]\d)"),
)

# A mistyped card number fails validation but still leaks most of the real one. These formats therefore
# also match any other 16-digit number, at the cost of false positives on order numbers of that length.
HIGH_RECALL_PII_FORMATS = (
    *PII_FORMATS,
    PiiFormat(
        "unchecked_card", r"\d{16}|\d{4}(?:-\d{4}){3}", digits=UncheckedCardCodec()
    ),
)

# Every value in these formats contains a match for this pattern, which is much cheaper to evaluate.
PII_PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA"
