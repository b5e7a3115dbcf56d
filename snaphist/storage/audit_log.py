"""Audit log that records a load's steps as they run."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snaphist.operators.partitioning import latest_per_key
from snaphist.session import create_small_df
from snaphist.sources.inputs import STEP_LOG_SCHEMA
from snaphist.storage import files

STEPS = ("read", "clean", "filter", "encode", "diff", "insert", "update", "end")


class AuditLog:
    """Audit log stored as one small JSON file per step transition. Writes don't trigger a Spark job.

    Each step is logged without a status when it starts and again with its outcome, so a killed run's
    step remains unfinished. `step` is the name of the most recently started step.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._rows: list[dict] = []
        self._started_at = datetime.now(UTC)
        self.step = STEPS[0]

    def exists(self) -> bool:
        return files.exists(self._spark, self._location)

    def read(self) -> DataFrame:
        """Return the latest record for each load ID and started step."""
        if not self.exists():
            return create_small_df(self._spark, [], STEP_LOG_SCHEMA)
        logs_df = self._spark.read.schema(STEP_LOG_SCHEMA).json(self._location)
        return latest_per_key(logs_df, ["cd_log_proceso", "step_num"], ["ended_at"])

    def begin(self, step: str, load_ids: Mapping[int, int]) -> None:
        """Log the start of `step` for each period in `load_ids` and flush the previous step's outcome."""
        self.step, self._started_at = step, datetime.now(UTC)
        self._rows += self._describe(load_ids)
        self.flush()

    def end(
        self,
        status: str,
        load_ids: Mapping[int, int],
        counts: Mapping[int, int] | None = None,
    ) -> None:
        """Buffer the current step's outcome until the next `begin` or `flush` writes it."""
        outcome = {"step_status": status, "ended_at": datetime.now(UTC).isoformat()}
        for row in self._describe(load_ids):
            self._rows.append(
                row
                | outcome
                | {"registros_procesados": (counts or {}).get(row["period"])}
            )

    def flush(self) -> None:
        if self._rows:
            path = files.join(
                self._location,
                f"{self._started_at:%Y%m%d_%H%M%S_%f}_{uuid4().hex[:8]}.json",
            )
            files.create_text_file(
                self._spark, path, "\n".join(map(json.dumps, self._rows))
            )
            self._rows = []

    def _describe(self, load_ids: Mapping[int, int]) -> Iterable[dict]:
        step = {"step_num": STEPS.index(self.step) + 1, "step_name": self.step}
        for period, load_id in load_ids.items():
            yield step | {
                "cd_log_proceso": load_id,
                "period": period,
                "started_at": self._started_at.isoformat(),
            }
