"""Maintenance jobs to preview, manually complete, roll back or correct a load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_json, xxhash64

from snaphist.functions.columns import struct_of
from snaphist.operators import upkeep
from snaphist.operators.cleaning import clean_snapshot
from snaphist.operators.encoding import conform_snapshot, recode_unknown
from snaphist.operators.lookups import Lookups
from snaphist.operators.partitioning import repartition_if_needed
from snaphist.operators.versions import (
    append_versions,
    filter_changed_rows,
    close_versions,
)
from snaphist.plans.discovery import discover_parsed_rows
from snaphist.plans.journal import build_watermark_log
from snaphist.plans.warehouse import Warehouse
from snaphist.session import run_concurrently
from snaphist.sources.inputs import SNAPSHOT_ROWS, STAGED_VERSIONS, Inputs
from snaphist.storage.history import HistoryStore
from snaphist.storage.scratch import materialize

STAGING = "staging"


def stage_next_snapshot(inputs: Inputs, output: str) -> DataFrame:
    """Return the change set for the next pending period without modifying the history.

    Overwrites the STAGING table with the changed rows, even if there are none.
    """
    spec = inputs.spec
    warehouse = Warehouse.seeded(inputs, output)
    delivery, lookups, last_id = run_concurrently(
        inputs.spark,
        lambda: discover_parsed_rows(
            inputs, warehouse.watermark(inputs), max_periods=1
        ),
        partial(warehouse.lookups, inputs),
        warehouse.history.last_load_id,
    )
    changes = materialize(
        warehouse.history.diff(delivery.snapshots(spec, lookups), lit(last_id + 1)),
        "changes",
    )
    warehouse.table(STAGING).replace(filter_changed_rows(changes, spec))
    return changes


def apply_staged_versions(inputs: Inputs, output: str) -> bool:
    """Complete an interrupted load by closing the open rows of the staged keys and appending the staged rows.

    Both steps happen in one commit, which records a digest of the staged rows for idempotency.
    Returns False without making changes if those rows have already been applied.
    """
    spec = inputs.spec
    history = Warehouse.seeded(inputs, output).history
    staged = inputs.read(STAGED_VERSIONS)
    row_hash = xxhash64(to_json(struct_of(spec.history_columns))).cast("decimal(38,0)")
    digest = "{}:{}".format(*staged.agg(count("*"), F.sum(row_hash)).first())
    applied_digests = history.ledger.state.get("staged_digests", [])
    if digest in applied_digests:
        return False
    history.rewrite_open(
        lambda versions: append_versions(
            close_versions(versions, staged, spec), staged, spec
        ),
        {"staged_versions": digest},
        staged_digests=[*applied_digests, digest],
    )
    return True


def roll_back(inputs: Inputs, output: str, period: int) -> None:
    """Roll back all loads after `period` and reset the watermark to it, so later periods are reloaded."""
    warehouse = Warehouse.seeded(inputs, output)
    history = warehouse.history
    watermark = warehouse.own_watermark()
    if watermark and period > watermark:
        raise ValueError(
            f"can't roll back to {period}: the loads have only reached {watermark}"
        )
    if period <= (last_restated := _get_last_restated_period(history)):
        raise ValueError(
            f"can't roll back to {period}: versions were cut apart to restate {last_restated}"
        )
    history.replace(
        upkeep.rollback_history(history.read(), inputs.spec, period),
        {"rollback": period},
        unlogged_watermark=period,
        last_load_id=history.last_load_id(),
        staged_digests=[],
    )
    warehouse.write_log(build_watermark_log(watermark, period))


def restate_late_snapshot(inputs: Inputs, output: str, period: int) -> None:
    """Backfill a skipped period into the history from its parsed rows, leaving the watermark unchanged."""
    warehouse = Warehouse.seeded(inputs, output)
    spec, history = inputs.spec, warehouse.history
    lookups, last_id = run_concurrently(
        inputs.spark, partial(warehouse.lookups, inputs), history.last_load_id
    )
    rows = repartition_if_needed(
        inputs.read(SNAPSHOT_ROWS).filter(col("period") == period), "row_id"
    )
    snapshot = conform_snapshot(
        clean_snapshot(rows, spec), spec, lookups, ["row_id"], [period]
    )
    restated_history = upkeep.restate_period(
        history.read(), snapshot, spec, period, last_id + 1
    )
    last_restated = max(period, _get_last_restated_period(history))
    history.replace(
        restated_history,
        {"restatement": period},
        last_load_id=last_id + 1,
        last_restated=last_restated,
    )


def recode_unknown_labels(inputs: Inputs, output: str) -> None:
    """Add newly approved labels to the lookups and update the open versions in place with their codes.

    Without the update, the next load would create a new version for every company with one of these labels.
    Existing labels keep their codes. The lookups are written last, so an interrupted run is safe to retry.
    """
    spec = inputs.spec
    warehouse = Warehouse.seeded(inputs, output)
    known = {name: warehouse.lookup(inputs, name) for name in spec.lookups}
    added = {
        name: inputs.label_additions(name)
        .join(known[name], "label", "left_anti")
        .distinct()
        for name in known
    }
    watermark, new_codes = run_concurrently(
        inputs.spark, partial(warehouse.watermark, inputs), partial(Lookups, added)
    )
    loaded = repartition_if_needed(
        inputs.read(SNAPSHOT_ROWS).filter(col("period") <= (watermark or 0)), "row_id"
    )
    recode = partial(
        recode_unknown, cleaned=clean_snapshot(loaded, spec), spec=spec, added=new_codes
    )
    warehouse.history.rewrite_open(recode, {"recoding": watermark})
    for name in known:
        warehouse.stored_lookup(name).replace(
            known[name].unionByName(added[name]).coalesce(1)
        )


def _get_last_restated_period(history: HistoryStore) -> int:
    """Return the latest restated period, or 0 if there is none.

    When a restatement splits a version, both rows keep its load period, so a rollback would reopen both.
    """
    return history.ledger.state.get("last_restated", 0)
