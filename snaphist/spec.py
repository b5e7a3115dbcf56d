"""Specification of a dataset delivered as full snapshots and stored as an SCD Type 2 history.

A *period* is a month, encoded as the integer YYYYMM. The history has one row per key and
version, with a validity date range that is inclusive at both ends.
"""

from dataclasses import dataclass, replace
from datetime import date
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# A key's first version starts on FIRST_START and its current version ends on OPEN_END.
FIRST_START = date(1900, 1, 1)
OPEN_END = date(2100, 12, 31)

# Code assigned to a label that is missing or not found in its lookup table.
UNKNOWN_CODE = -1


class Kind(Enum):
    """Field type that determines how a raw string is cleaned and stored."""

    TEXT = auto()
    SHORT_TEXT = auto()
    LABEL = auto()
    NUMBER = auto()
    DATE = auto()


@dataclass(frozen=True)
class Field:
    """Mapping from a source file column (`raw`) to a history column (`stored`)."""

    raw: str
    stored: str
    kind: Kind
    lookup: str | None = None
    required: bool = False

    def __post_init__(self) -> None:
        if (self.kind is Kind.LABEL) != (self.lookup is not None):
            raise ValueError(f"{self.raw}: labels, and only labels, need a lookup")

    @property
    def cleaned(self) -> str:
        """The column name after cleaning: the stored name for parsed dates, otherwise the raw name."""
        return self.stored if self.kind is Kind.DATE else self.raw

    @property
    def stored_type(self) -> DataType:
        if self.kind is Kind.DATE:
            return DateType()
        return LongType() if self.kind in (Kind.NUMBER, Kind.LABEL) else StringType()


@dataclass(frozen=True)
class Rules:
    """Settings that control the strictness of data cleaning."""

    name: str
    allow_month_end: bool
    short_text_limit: int | None
    reject_malformed_keys: bool


INCREMENTAL = Rules(
    "incremental",
    allow_month_end=False,
    short_text_limit=20,
    reject_malformed_keys=True,
)
INITIAL = Rules(
    "initial", allow_month_end=True, short_text_limit=None, reject_malformed_keys=False
)


@dataclass(frozen=True)
class SnapshotSpec:
    """A dataset's source columns and their mapping to the history schema.

    Attributes:
        raw_columns: source columns in file order, starting with the key.
        fields: fields stored in the history, in schema order, starting with the key.
        key_pattern: regular expression that matches the start of a well-formed key.
        key_flag: name of the column that indicates whether the key is well formed.
        data_prefixes: allowed prefixes for a headerless file, which must start with one to be accepted.
        last_update: tracked column that only records when the publisher last updated the record.
    """

    raw_columns: tuple[str, ...]
    fields: tuple[Field, ...]
    key_pattern: str = "[0-9]"
    key_flag: str = "key_well_formed"
    data_prefixes: tuple[str, ...] = ()
    last_update: str | None = None
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    load_id: str = "load_id"
    load_period: str = "load_period"

    def __post_init__(self) -> None:
        missing_columns = [
            field.raw for field in self.fields if field.raw not in self.raw_columns
        ]
        if missing_columns:
            raise ValueError(f"fields without a raw column: {missing_columns}")
        if not self.key_field.required:
            raise ValueError("the key must be a required field")

    def with_header(self, header: str) -> "SnapshotSpec":
        """Return a copy with `raw_columns` parsed from a comma-separated header line."""
        names = tuple(
            name.strip().strip('"')
            for name in header.removeprefix("\N{BYTE ORDER MARK}").split(",")
        )
        if names[0] != self.key_field.raw or len(set(names)) < len(names):
            raise ValueError(
                f"a header must start with {self.key_field.raw} and name no column twice"
            )
        return replace(self, raw_columns=names)

    def field(self, stored_name: str) -> Field:
        """Return the field with the given history column name."""
        return self.fields[self.business.index(stored_name)]

    @property
    def key_field(self) -> Field:
        return self.fields[0]

    @property
    def key(self) -> str:
        return self.key_field.stored

    @property
    def business(self) -> tuple[str, ...]:
        """The history column names of the key and tracked fields."""
        return tuple(field.stored for field in self.fields)

    @property
    def tracked(self) -> tuple[str, ...]:
        """The columns whose changes create a new version."""
        return self.business[1:]

    @property
    def substantive(self) -> tuple[str, ...]:
        """The tracked columns, excluding the last-update date."""
        return tuple(name for name in self.tracked if name != self.last_update)

    @property
    def required(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.required)

    @property
    def labels(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.kind is Kind.LABEL)

    @property
    def lookups(self) -> tuple[str, ...]:
        return tuple(sorted({field.lookup for field in self.labels}))

    @property
    def fields_in_file_order(self) -> tuple[Field, ...]:
        return tuple(
            sorted(self.fields, key=lambda field: self.raw_columns.index(field.raw))
        )

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (
            *self.business,
            self.valid_from,
            self.valid_to,
            self.load_id,
            self.load_period,
        )

    @property
    def history_schema(self) -> StructType:
        metadata_types = [DateType(), DateType(), LongType(), IntegerType()]
        types = [field.stored_type for field in self.fields] + metadata_types
        return StructType(
            [StructField(*column) for column in zip(self.history_columns, types)]
        )
