"""Access to the tables, logs and reports in a job's output location."""

import json
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators.lookups import Lookups
from snaphist.registry import REGISTRY
from snaphist.sources.folders import json_logs
from snaphist.sources.inputs import HISTORY, RUN_LOGS, STEP_LOGS, Inputs
from snaphist.sources.run_logs import get_current_watermark
from snaphist.spec import SnapshotSpec
from snaphist.storage import files
from snaphist.storage.audit_log import AuditLog
from snaphist.storage.documents import Document
from snaphist.storage.history import HistoryStore
from snaphist.storage.table import Table

# The tables that loads append to.
UNKNOWN_LABELS = "unknown_labels"
FILES_SEEN = "files_seen"

_LOG_NAME = "log_%Y%m%d_%H%M%S.json"


class Warehouse:
    """An output folder containing `history/`, `audit/`, `run_logs/`, `reports/` and other named tables.

    A history update and its run log can't be written atomically. Every commit that moves the
    watermark therefore also records it as `unlogged_watermark`, which is cleared once the log is
    written. If a run crashes between the two writes, the next run resumes from the correct period.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: SnapshotSpec = REGISTRY,
        seed: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.history = HistoryStore(spark, files.join(location, "history"), spec, seed)
        self.audit = AuditLog(spark, files.join(location, "audit"))
        self._log_folder = files.join(location, "run_logs")

    @classmethod
    def seeded(cls, inputs: Inputs, location: str) -> "Warehouse":
        """Open the warehouse at `location`, seeding its history from `inputs` if it has none yet."""
        return cls(inputs.spark, location, inputs.spec, inputs.location(HISTORY))

    @classmethod
    def existing(
        cls, spark: SparkSession, location: str, spec: SnapshotSpec = REGISTRY
    ) -> "Warehouse":
        """Open an existing warehouse for reading.

        Raises FileNotFoundError if it has no history, so a mistyped location isn't read as an empty one.
        """
        warehouse = cls(spark, location, spec)
        if warehouse.history.ledger.is_empty():
            raise FileNotFoundError(f"no job has written a history to {location}")
        return warehouse

    def table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, files.join(self.location, name), partition_by)

    def logs(self) -> DataFrame:
        return json_logs(self.spark, self._log_folder)

    def stored_lookup(self, name: str) -> Table:
        return self.table(f"lookups/{name}")

    def lookup(self, inputs: Inputs, name: str) -> DataFrame:
        """Return a lookup table from `inputs`, including any labels added in this warehouse."""
        stored = self.stored_lookup(name)
        return (
            inputs.read(name).unionByName(stored.read()).distinct()
            if stored.exists()
            else inputs.read(name)
        )

    def lookups(self, inputs: Inputs) -> Lookups:
        return Lookups(
            {name: self.lookup(inputs, name) for name in inputs.spec.lookups}
        )

    def overlay(self, inputs: Inputs) -> Inputs:
        """Return a copy of `inputs` that points queries at this warehouse's history, lookups, logs and audit."""
        stored_lookups = [
            name for name in inputs.spec.lookups if self.stored_lookup(name).exists()
        ]
        overrides = {HISTORY: self.history.read()} | {
            name: self.lookup(inputs, name) for name in stored_lookups
        }
        if "last_log" in self.history.ledger.state:
            overrides[RUN_LOGS] = self.logs()
        if self.audit.exists():
            overrides[STEP_LOGS] = self.audit.read()
        return replace(inputs, frames={**inputs.frames, **overrides})

    def status(self) -> dict[str, Any]:
        """Return the watermark, history totals, active folders and unused folders that can be deleted."""
        return {
            "watermark": self.own_watermark(),
            **asdict(self.history.totals()),
            "folders": self.history.folders(),
            "unused_folders": self.history.unused_folders(),
        }

    def own_watermark(self) -> int | None:
        """Return the last loaded period recorded in this warehouse, if any."""
        state = self.history.ledger.state
        return state.get("unlogged_watermark") or (
            get_current_watermark(self.logs()) if "last_log" in state else None
        )

    def watermark(self, inputs: Inputs) -> int | None:
        """Return this warehouse's watermark, falling back to the run logs in `inputs`."""
        return self.own_watermark() or get_current_watermark(inputs.read(RUN_LOGS))

    def write_log(self, document: Document) -> None:
        self.confirm_log(self.create_log(document))

    def create_log(self, document: Document) -> str:
        """Write a run log and return its file name.

        The name uses the current UTC time, advanced if necessary to sort after the previous log.
        """
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        if last_log := self.history.ledger.state.get("last_log"):
            timestamp = max(timestamp, datetime.strptime(last_log, _LOG_NAME))
        while files.exists(
            self.spark,
            path := files.join(self._log_folder, timestamp.strftime(_LOG_NAME)),
        ):
            timestamp += timedelta(seconds=1)
        document.create(self.spark, path)
        return timestamp.strftime(_LOG_NAME)

    def confirm_log(self, name: str) -> None:
        self.history.ledger.commit(
            last_log=name, unlogged_watermark=None, unlogged_periods=[]
        )

    def write_report(self, name: str, document: dict[str, Any]) -> str:
        """Write a human-readable JSON report and return its path."""
        suffix = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid4().hex[:8]}"
        path = files.join(self.location, "reports", f"{name}_{suffix}.json")
        files.create_text_file(
            self.spark, path, json.dumps(document, ensure_ascii=False, indent=2)
        )
        return path
