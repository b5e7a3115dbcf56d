"""Test that streaming results are unaffected by out-of-order rows, micro-batch boundaries and batch replay."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from snaphist.plans.maintenance import roll_back
from snaphist.plans.warehouse import Warehouse
from snaphist.queries import streams, streams_sql
from snaphist.session import create_small_df
from snaphist.sources.inputs import SNAPSHOT_FILES, SNAPSHOT_ROWS
from snaphist.storage import ledger
from snaphist.streaming.ingest import (
    FileIngest,
    distinct_rows_table,
    deduplicate_stream,
)
from snaphist.streaming.register import merge_into_history
from snaphist.streaming.sinks import UpsertTable, run_available_now
from tests.rough_tables import TABLES
from tests.shops import (
    LANDED_AT,
    SHOPS_SPEC,
    make_snapshot_row,
    make_shop_inputs,
    version,
)
from tests.support import append_rows, assert_same_rows


def remove_first_batch_commit(output: str) -> None:
    """Delete checkpoint commit markers to simulate a crash between the sink write and Spark's commit."""
    for marker in Path(output, "checkpoint", "commits").iterdir():
        marker.unlink()


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (streams.stream_history_merge, "snapshot_rows"),
        (streams.stream_latest_state, "snapshot_rows"),
        (streams.stream_change_alerts, "snapshot_rows"),
        (streams.stream_drop_repeats, "snapshot_rows"),
        (streams.stream_quality_windows, "snapshot_rows"),
        (streams.stream_delivery_sessions, "snapshot_rows"),
        (streams.stream_load_status, "step_logs"),
    ],
)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, duck, data_dir, tmp_path, output, query, source
):
    for name in set(TABLES) - {source}:
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    table = pq.read_table(f"{data_dir}/{source}.parquet")
    rng = random.Random(7)
    early_mask = [rng.random() < 0.9 for _ in range(table.num_rows)]
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir()

    pq.write_table(table.filter(pa.array(early_mask)), source_dir / "early.parquet")
    query(spark, str(tmp_path), output)
    remove_first_batch_commit(output)
    pq.write_table(
        table.filter(pa.array([not is_early for is_early in early_mask])),
        source_dir / "late.parquet",
    )
    actual = query(spark, str(tmp_path), output).toArrow()

    expected = duck.sql(getattr(streams_sql, query.__name__.upper())).to_arrow_table()
    nondeterministic_columns = (
        ["row_id"] if query is streams.stream_drop_repeats else []
    )
    assert_same_rows(
        actual.drop_columns(nondeterministic_columns),
        expected.drop_columns(nondeterministic_columns),
    )


def test_redelivered_file_is_ingested_once(spark, tmp_path, output):
    inputs = make_shop_inputs(spark, tmp_path)
    valid_file = ("a-202001.csv", b"301,a\n302,b")
    corrected_file = ("a-202001.csv", b"301,c")
    invalid_file = ("a-202002.csv", b"")

    def land_and_ingest(first_id, *files):
        rows = [
            (file_id, name, LANDED_AT, content)
            for file_id, (name, content) in enumerate(files, first_id)
        ]
        append_rows(inputs, SNAPSHOT_FILES, rows)
        job = FileIngest(spark, SHOPS_SPEC, output)
        run_available_now(job.follow(inputs.stream(SNAPSHOT_FILES)))
        return job

    land_and_ingest(1, valid_file, valid_file, invalid_file, ("notes.txt", b"301"))
    remove_first_batch_commit(output)
    job = land_and_ingest(11, valid_file, corrected_file, invalid_file)

    assert_same_rows(job.summary(), [(202001, 4, 2, 0, 3), (202002, 2, 1, 1, 0)])
    assert_same_rows(
        job.records.read().select("file_id", "name"), [(1, "a"), (1, "b"), (12, "c")]
    )
    assert_same_rows(
        job.quarantine.read().select("file_id", "status"), [(3, "bad_header")]
    )


def test_late_correction_retracts_version_and_stream_owned_history_rejects_rollback(
    spark, tmp_path, output
):
    inputs = make_shop_inputs(spark, tmp_path, version(301, "old"))
    for row_id, name, n_versions in [(1, "mistake", 2), (2, "old", 1)]:
        append_rows(
            inputs, SNAPSHOT_ROWS, [make_snapshot_row(row_id, 202001, "301", name)]
        )
        run_available_now(
            merge_into_history(inputs.stream(SNAPSHOT_ROWS), inputs, output)
        )
        assert Warehouse(spark, output, SHOPS_SPEC).history.read().count() == n_versions
    with pytest.raises(RuntimeError, match="a stream keeps"):
        roll_back(inputs, output, 201911)


def test_deduplication_compares_values_on_hash_collision(spark, tmp_path, output):
    inputs = make_shop_inputs(spark, tmp_path)
    for row_id, values in enumerate([("a", None), (None, "a"), ("a", None)]):
        append_rows(
            inputs, SNAPSHOT_ROWS, [make_snapshot_row(row_id, 202001, "301", *values)]
        )
        run_available_now(
            deduplicate_stream(inputs.stream(SNAPSHOT_ROWS), SHOPS_SPEC, output)
        )
    stored_df = distinct_rows_table(spark, output).read()
    assert_same_rows(
        stored_df.agg(F.sum("row_id"), count("*"), count_distinct("digest")),
        [(1, 2, 1)],
    )


def test_compaction_preserves_upsert_table_contents(spark, output):
    table = UpsertTable(
        spark,
        output,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    for batch_id in range(4):
        table.upsert(
            create_small_df(
                spark, [("all", 1), (str(batch_id), 1)], "key string, n long"
            ),
            batch_id,
        )
        assert_same_rows(
            table.read(),
            [("all", batch_id + 1), *((str(n), 1) for n in range(batch_id + 1))],
        )
