"""Unoptimized pure-Python reference implementation of the registry rules, independent of the Spark code."""

import calendar
import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from html.parser import HTMLParser

from snaphist.registry import ARCHIVE_STEM, REGISTRY
from snaphist.spec import Kind, Rules

# Duplicated on purpose so that tests catch mistakes in the library's own constants.
FIRST_START = date(1900, 1, 1)
OPEN_END = date(2100, 12, 31)
INCREMENTAL = Rules(
    "incremental",
    allow_month_end=False,
    short_text_limit=20,
    reject_malformed_keys=True,
)
INITIAL = Rules(
    "initial", allow_month_end=True, short_text_limit=None, reject_malformed_keys=False
)
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_END_SENTINEL = "\N{END OF TEXT}"


def month(digits: str | None) -> int | None:
    return int(digits) if digits and "01" <= digits[4:] <= "12" else None


def file_period(name: str) -> int | None:
    return month(name[-10:-4]) if re.fullmatch(r"(?s).*[0-9]{6}\.csv", name) else None


def parse_csv(
    content: bytes, columns=REGISTRY.raw_columns
) -> tuple[str, list | None, list[list]]:
    """Parse a CSV file and return its status, header and records."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    has_header = content.split(b",")[0].decode("latin-1") in (
        columns[0],
        f'"{columns[0]}"',
    )
    if not has_header and not content.startswith((b"30", b'"30')):
        return "bad_header", None, []
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return "bad_encoding", None, []
    *lines, last_line = csv.reader(io.StringIO(f"{text}\n{_END_SENTINEL}", newline=""))
    lines = [line for line in lines if line]
    if last_line != [_END_SENTINEL]:
        return "open_quote", None, []
    if any(len(line) > len(columns) for line in lines):
        return "long_record", None, []
    return "ok", lines[0] if has_header else None, lines[has_header:]


def raw_records(
    content: bytes, columns=REGISTRY.raw_columns, by_name: bool = False
) -> list[dict]:
    _, header, lines = parse_csv(content, columns)
    names = header if by_name and header else columns
    rows = (dict(reversed(list(zip(names, line)))) for line in lines)
    return [
        {
            name: None if row.get(name) in NULL_TOKENS else row.get(name)
            for name in columns
        }
        for row in rows
    ]


def read_zip_entries(archive_row: dict) -> list[dict] | None:
    """Return the entries of a ZIP archive, or None if it is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(archive_row["content"]))
    except zipfile.BadZipFile:
        return None
    return [
        {
            "order": (archive_row["archive_id"], position),
            "name": entry.filename,
            "period": month(next(iter(re.findall("[0-9]{6}", entry.filename)), None)),
            "content": archive.read(entry),
        }
        for position, entry in enumerate(archive.infolist(), start=1)
    ]


def extract_archive_links(html: str | None) -> list[tuple[str, int]]:
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                hrefs.append(dict(reversed(attrs)).get("href") or "")

    AnchorParser().feed(html or "")
    matches = (
        (href, re.search(rf"(?s){ARCHIVE_STEM}([0-9]{{4}}).*\.zip", href))
        for href in hrefs
    )
    return [(href, int(match[1])) for href, match in matches if match]


def select_archive_link(
    links: list[tuple[str, int]], period: int
) -> tuple[int, str, str | None]:
    hrefs = [href for href, year in links if year == period // 100]
    semester_pattern = "(?s)semestre.1" if period % 100 <= 5 else "(?s)semestre.2"
    candidates = {
        1: hrefs,
        2: [href for href in hrefs if re.search(semester_pattern, href)],
    }.get(len(hrefs))
    return (
        (len(hrefs), "chosen", candidates[0])
        if candidates
        else (len(hrefs), "error" if hrefs else "none", None)
    )


def parse_integer(text: str) -> int | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def clean_record(raw: dict, period: int, rules=INCREMENTAL) -> dict:
    """Return a record's cleaned values keyed by stored column name, without encoding labels."""
    last_day = date(
        period // 100, period % 100, calendar.monthrange(*divmod(period, 100))[1]
    )
    max_date = last_day if rules.allow_month_end else last_day - timedelta(days=1)

    def clean_value(text: str, kind: Kind):
        if kind is Kind.NUMBER:
            return parse_integer(text)
        if kind is Kind.DATE:
            try:
                day = date(
                    *map(
                        int,
                        re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text).groups(),
                    )
                )
            except (AttributeError, ValueError):
                return None
            return day if date(1677, 9, 22) <= day <= max_date else None
        normalized = " ".join(text.lower().split())
        too_long = (
            kind is Kind.SHORT_TEXT
            and rules.short_text_limit
            and len(normalized) > rules.short_text_limit
        )
        return None if too_long else normalized

    return {
        f.stored: None if raw[f.raw] is None else clean_value(raw[f.raw], f.kind)
        for f in REGISTRY.fields
    }


def encode_valid_records(
    raw_rows: list[dict], period: int, lookups: dict[str, list[dict]], rules=INCREMENTAL
) -> list[dict]:
    """Return the valid records in input order, with labels encoded as lookup codes."""
    result = []
    for raw in raw_rows:
        row = clean_record(raw, period, rules)
        has_required_fields = all(
            row[field.stored] is not None for field in REGISTRY.fields if field.required
        )
        if has_required_fields and (
            re.match("3[034][0-9]{9}", raw["cuit"]) or not rules.reject_malformed_keys
        ):
            for field in REGISTRY.labels:
                label = row[field.stored]
                codes = [
                    e["code"]
                    for e in lookups[field.lookup]
                    if label is not None and e["label"] == label
                ]
                row[field.stored] = max(codes, default=-1)
            result.append(row)
    return result


def merge_period(
    history: list[dict], records: list[dict], period: int, load_id: int, spec=REGISTRY
) -> tuple[int, int]:
    """Apply an SCD Type 2 merge in place, using the last record per key. Return the new and changed key counts."""
    current = defaultdict(list)
    for row in history:
        if row[spec.valid_to] == OPEN_END:
            current[row[spec.key]].append(row)
    first_day = date(period // 100, period % 100, 1)
    start_dates = []
    for key, record in {record[spec.key]: record for record in records}.items():
        if not current[key] or any(
            row[name] != record[name] for row in current[key] for name in spec.tracked
        ):
            for row in current[key]:
                row[spec.valid_to] = first_day - timedelta(days=1)
            start_dates.append(first_day if current[key] else FIRST_START)
            history.append(
                record
                | dict(
                    zip(
                        spec.history_columns[-4:],
                        (start_dates[-1], OPEN_END, load_id, period),
                    )
                )
            )
    return start_dates.count(FIRST_START), start_dates.count(first_day)


def edit_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance, capped at `limit` + 1."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or limit == 0:
        return min(max(len(a), len(b)), limit + 1)
    return 1 + min(
        edit_distance(x, y, limit - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def hops(memberships: set[tuple], start_links: set) -> dict:
    """Return each reachable member's hop count from the start links, using breadth-first search."""
    distances, links, distance = {}, start_links, 0
    while frontier := {
        member
        for member, link in memberships
        if link in links and member not in distances
    }:
        distances |= dict.fromkeys(frontier, distance)
        links, distance = {
            link for member, link in memberships if member in frontier
        }, distance + 1
    return distances


def groups(memberships: set[tuple]) -> set[frozenset]:
    components = {member: {member} for member, _ in memberships}
    first_member_by_link = {}
    for member, link in memberships:
        smaller, larger = sorted(
            (
                components[member],
                components[first_member_by_link.setdefault(link, member)],
            ),
            key=len,
        )
        larger |= smaller
        components |= dict.fromkeys(smaller, larger)
    return set(map(frozenset, components.values()))
