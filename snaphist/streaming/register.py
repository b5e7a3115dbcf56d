"""Streaming updates to the registry from late and out-of-order snapshot rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from snaphist.functions.columns import select_columns, struct_of
from snaphist.operators.cleaning import clean_snapshot
from snaphist.operators.encoding import get_valid_records
from snaphist.operators.lookups import Lookups
from snaphist.operators.partitioning import (
    attach,
    latest_per_key,
    filter_by_keys,
    repartition_micro_batch,
)
from snaphist.operators.versions import diff_snapshot, is_open
from snaphist.plans.journal import build_watermark_log
from snaphist.plans.warehouse import Warehouse
from snaphist.session import run_concurrently
from snaphist.sources.inputs import Inputs
from snaphist.spec import SnapshotSpec
from snaphist.storage import files
from snaphist.storage.scratch import Workspace, materialize
from snaphist.storage.table import Table
from snaphist.streaming.sinks import UpsertTable, create_checkpointed_writer


def merge_into_history(
    rows: DataFrame, inputs: Inputs, output: str
) -> DataStreamWriter:
    """Merge a stream into the warehouse history, matching a batch catch-up over all rows received so far.

    Late rows and corrections can change versions created by earlier batches. The history as of the first
    start is therefore kept as a fixed baseline, and the latest record per key and period is stored. Each
    batch recomputes and writes changes only for the affected keys. Other jobs can't modify the
    history until `end_stream` is called.
    """
    spec = inputs.spec
    warehouse = Warehouse.seeded(inputs, output)
    history = warehouse.history
    records_table = _streamed_records_table(warehouse)
    lookups, initial_state = run_concurrently(
        inputs.spark,
        partial(warehouse.lookups, inputs),
        partial(_get_or_create_initial_state, warehouse, inputs),
    )
    load_id = col("period").cast("bigint") + initial_state["last_load_id"]
    deduplicate = partial(latest_per_key, keys=[spec.key, "period"], order=["row_id"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= history.ledger.state.get("batch_id", -1):
            return
        incoming_df = deduplicate(
            _valid_records(repartition_micro_batch(batch_df, "row_id"), spec, lookups)
        )
        records_table.append(
            incoming_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        records_df = records_table.read()
        baseline_df = history.consolidated_open_versions()
        if not history.ledger.state["revisions"]:
            history.revise_changes(
                None, diff_snapshot(records_df, baseline_df, spec, load_id), batch_id
            )
            return
        with Workspace(batch_df.sparkSession) as workspace:
            keys_df = workspace.table(
                records_df.filter(col("batch_id") == batch_id)
                .select(spec.key)
                .distinct(),
                "keys",
            )
            snapshots_df = deduplicate(filter_by_keys(records_df, keys_df))
            current_df = filter_by_keys(baseline_df, keys_df)
            history.revise_changes(
                keys_df,
                diff_snapshot(snapshots_df, current_df, spec, load_id),
                batch_id,
            )
        records_table.compact()

    return create_checkpointed_writer(
        rows.filter(col("period") > (initial_state["watermark"] or 0)), output
    ).foreachBatch(merge_batch)


def end_stream(inputs: Inputs, output: str) -> int | None:
    """Release a stopped stream's history for batch loads and return their watermark.

    The watermark is the highest period the stream has merged, so only call this once that period is complete.
    """
    warehouse = Warehouse.existing(inputs.spark, output, inputs.spec)
    history = warehouse.history
    state = warehouse.history.ledger.state
    if not state.get("pinned"):
        raise ValueError(f"no stream keeps the history at {output}")
    initial_state = state["stream_start"]
    last_period = None
    if "batch_id" in state:
        merged_df = (
            _streamed_records_table(warehouse)
            .read()
            .filter(col("batch_id") <= state["batch_id"])
        )
        (last_period,) = merged_df.agg(F.max("period")).first()
    watermark = last_period or initial_state["watermark"]
    history.unpin(
        unlogged_watermark=watermark,
        last_load_id=initial_state["last_load_id"] + (last_period or 0),
    )
    history.consolidate()
    warehouse.write_log(build_watermark_log(initial_state["watermark"], watermark))
    return watermark


def _streamed_records_table(warehouse: Warehouse) -> Table:
    location = files.join(warehouse.location, "streamed_records")
    return Table(warehouse.spark, location, sort_by=[warehouse.history.spec.key])


def _get_or_create_initial_state(warehouse: Warehouse, inputs: Inputs) -> dict:
    """Return the stream's initial watermark and last load id. The first start also copies and pins the history."""
    history = warehouse.history
    if "stream_start" not in history.ledger.state:
        watermark, last_id, _ = run_concurrently(
            inputs.spark,
            partial(warehouse.watermark, inputs),
            history.last_load_id,
            history.sort_open_versions,
        )
        history.pin(stream_start={"watermark": watermark, "last_load_id": last_id})
    if not history.ledger.state["pinned"]:
        raise ValueError(f"the stream at {warehouse.location} has been ended")
    return history.ledger.state["stream_start"]


def track_latest_records(
    rows: DataFrame, spec: SnapshotSpec, lookups: Lookups, output: str
) -> DataStreamWriter:
    """Upsert each key's latest valid record (by period, then row id) with its first period and row count."""
    table = latest_records_table(rows.sparkSession, spec, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = _valid_records(
            repartition_micro_batch(batch_df, "row_id"), spec, lookups
        )
        updates_df = valid_df.withColumns(
            {"first_period": col("period"), "n_rows": lit(1)}
        )
        table.upsert(_combine_latest(updates_df, spec), batch_id)

    return create_checkpointed_writer(rows, output).foreachBatch(upsert_batch)


def latest_records_table(
    spark: SparkSession, spec: SnapshotSpec, output: str
) -> UpsertTable:
    return UpsertTable(
        spark, files.join(output, "table"), partial(_combine_latest, spec=spec)
    )


def _combine_latest(rows: DataFrame, spec: SnapshotSpec) -> DataFrame:
    order_columns = ["period", "row_id"]
    combined_df = rows.groupBy(spec.key).agg(
        max_by(
            struct_of([*spec.tracked, *order_columns]), struct_of(order_columns)
        ).alias("latest"),
        F.min("first_period").alias("first_period"),
        F.sum("n_rows").alias("n_rows"),
    )
    return combined_df.select(spec.key, "latest.*", "first_period", "n_rows")


def emit_change_alerts(
    rows: DataFrame,
    history_df: DataFrame,
    spec: SnapshotSpec,
    lookups: Lookups,
    column_by_flag: Mapping[str, str],
    output: str,
) -> DataStreamWriter:
    """Append a known key's valid rows to `alerts_table` when a monitored value matches none of its open rows.

    `column_by_flag` maps each flag name to the column it monitors; these columns must not be null.
    The history is aggregated once at startup to one open row per key. For the few keys with
    conflicting open rows, the remaining values are stored in a second table.
    """
    table = alerts_table(rows.sparkSession, output)
    columns = list(column_by_flag.values())
    values = struct_of(columns)
    current_df = history_df.filter(is_open(spec)).select(spec.key, *columns)
    baseline_df = materialize(
        current_df.groupBy(spec.key).agg(F.min(values).alias("held")), "watched"
    )
    conflicts_df = (
        attach(current_df, baseline_df, [spec.key], "inner")
        .filter(values != col("held"))
        .drop("held")
    )
    conflicts_df = materialize(conflicts_df, "watched-conflicts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = _valid_records(
            repartition_micro_batch(batch_df, "row_id"), spec, lookups
        )
        candidates_df = attach(valid_df, baseline_df, [spec.key], "inner").filter(
            values != col("held")
        )
        for flag, column in column_by_flag.items():
            known_values_df = conflicts_df.select(
                spec.key, column, lit(False).alias(flag)
            ).distinct()
            is_new = coalesce(flag, col(column) != col("held")[column])
            candidates_df = attach(
                candidates_df, known_values_df, [spec.key, column]
            ).withColumn(flag, is_new)
        alerts_df = candidates_df.filter(" OR ".join(column_by_flag))
        table.append(
            select_columns(
                alerts_df, ["row_id", "period", spec.key, *columns, *column_by_flag]
            ),
            batch_id,
        )

    return create_checkpointed_writer(rows, output).foreachBatch(write_batch)


def alerts_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, files.join(output, "alerts"))


def _valid_records(rows: DataFrame, spec: SnapshotSpec, lookups: Lookups) -> DataFrame:
    return get_valid_records(
        clean_snapshot(rows, spec), spec, lookups, keep=["row_id", "period"]
    )
