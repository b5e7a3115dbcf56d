"""Schemas and locations of the registry's input tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaphist.functions.columns import quoted
from snaphist.operators.lookups import Lookups
from snaphist.registry import ARCHIVE_STEM, REGISTRY
from snaphist.sources import folders
from snaphist.spec import SnapshotSpec
from snaphist.storage import files

SNAPSHOT_ROWS = "snapshot_rows"
SNAPSHOT_FILES = "snapshot_files"
SNAPSHOT_ARCHIVES = "snapshot_archives"
PORTAL_PAGES = "portal_pages"
HISTORY = "company_history"
STAGED_VERSIONS = "staged_versions"
RUN_LOGS = "run_logs"
STEP_LOGS = "step_logs"
RETYPED_HISTORY = "retyped_history"
ABBREVIATIONS = "address_abbreviations"
LABEL_ADDITIONS = "label_additions"

LOOKUP_SCHEMA = "code bigint, label string"
STEP_LOG_SCHEMA = (
    "cd_log_proceso bigint, step_num int, step_name string, period int, step_status string, "
    "registros_procesados bigint, started_at timestamp, ended_at timestamp"
)

_FIXED_SCHEMAS = {
    SNAPSHOT_FILES: "file_id bigint, file_name string, landed_at timestamp, content binary",
    SNAPSHOT_ARCHIVES: "archive_id bigint, url string, fetched_at timestamp, content binary",
    PORTAL_PAGES: "page_id bigint, url string, fetched_at timestamp, html string",
    RUN_LOGS: "log_name string, body string",
    STEP_LOGS: STEP_LOG_SCHEMA,
    ABBREVIATIONS: "abbreviation_id bigint, short_form string, full_form string",
}

# Readers for the tables that can also be loaded from a folder of raw files.
FOLDER_READERS = {
    SNAPSHOT_FILES: folders.landed_files,
    SNAPSHOT_ARCHIVES: folders.downloaded_archives,
    PORTAL_PAGES: folders.fetched_pages,
    RUN_LOGS: folders.json_logs,
}


@dataclass(frozen=True)
class Inputs:
    """Locates and reads a job's input tables.

    Each table defaults to the Parquet file or folder `<folder>/<table>.parquet`. Override this with
    `tables` (another Parquet location), `file_folders` (a folder of raw files) or `frames` (a DataFrame).
    `archive_stem` is the text that precedes the year in the publisher's archive URLs.
    """

    spark: SparkSession
    folder: str
    spec: SnapshotSpec = REGISTRY
    tables: Mapping[str, str] = field(default_factory=dict)
    file_folders: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    archive_stem: str = ARCHIVE_STEM

    def location(self, table: str) -> str:
        if table in self.frames:
            raise ValueError(
                f"this job needs {table} as stored files, not as a DataFrame"
            )
        override_path = self.file_folders.get(table) or self.tables.get(table)
        return override_path or files.join(self.folder, f"{table}.parquet")

    def schema(self, table: str) -> StructType | str:
        if table in (HISTORY, STAGED_VERSIONS, RETYPED_HISTORY):
            return self.spec.history_schema
        if table == LABEL_ADDITIONS:
            return ", ".join(
                [
                    "label string",
                    *(f"{_code_column(name)} bigint" for name in self.spec.lookups),
                ]
            )
        if table == SNAPSHOT_ROWS:
            raw_ddl = ", ".join(
                f"{quoted(name)} string" for name in self.spec.raw_columns
            )
            return f"row_id bigint, period int, landed_at timestamp, {raw_ddl}"
        return LOOKUP_SCHEMA if table in self.spec.lookups else _FIXED_SCHEMAS[table]

    def read(self, table: str) -> DataFrame:
        if table in self.frames:
            return self.frames[table]
        if table in self.file_folders:
            return FOLDER_READERS[table](self.spark, self.location(table))
        return self.spark.read.schema(self.schema(table)).parquet(self.location(table))

    def stream(self, table: str, batch_bytes_per_core: int = 2**30) -> DataFrame:
        """Read a Parquet table as a file stream. A backlog is split across multiple micro-batches."""
        reader = self.spark.readStream.schema(self.schema(table)).options(
            maxBytesPerTrigger=batch_bytes_per_core
            * self.spark.sparkContext.defaultParallelism,
            # By default, Spark skips files more than a week older than the latest file it has seen.
            maxFileAge="36500d",
        )
        # The file source rejects a single-file path, so use a glob that matches either a file or a folder.
        escaped_path = re.sub(
            r"[\\{}\[\]*?,]",
            r"\\\g<0>",
            files.qualify_path(self.spark, self.location(table)),
        )
        parent, _, name = escaped_path.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")

    def lookups(self) -> Lookups:
        return Lookups({name: self.read(name) for name in self.spec.lookups})

    def label_additions(self, lookup: str) -> DataFrame:
        """Return the newly approved (code, label) entries for a lookup table."""
        return (
            self.read(LABEL_ADDITIONS)
            .selectExpr(f"{_code_column(lookup)} AS code", "label")
            .dropna()
        )

    def with_header_file(self, path: str) -> "Inputs":
        """Return a copy that takes its CSV column order from a single-line header file."""
        return replace(
            self, spec=self.spec.with_header(files.read_text(self.spark, path))
        )


# A query's data source: the folder containing the input tables, or `Inputs` for per-table locations.
Data = str | Inputs


def as_inputs(spark: SparkSession, data: Data) -> Inputs:
    return data if isinstance(data, Inputs) else Inputs(spark, str(data))


def _code_column(lookup: str) -> str:
    return quoted(f"cd_{lookup.removeprefix('look_')}")
