"""Tests for job output and for behavior on failed, interrupted and repeated runs."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from snaphist.operators.versions import is_open
from snaphist.plans import maintenance
from snaphist.plans.warehouse import Warehouse
from snaphist.sources.inputs import (
    PORTAL_PAGES,
    SNAPSHOT_ARCHIVES,
    SNAPSHOT_FILES,
    SNAPSHOT_ROWS,
    STAGED_VERSIONS,
)
from snaphist.sources.run_logs import find_logged_unknown_labels, parse_run_logs
from tests.shops import (
    LANDED_AT,
    SHOPS_SPEC,
    make_snapshot_row,
    make_shop_inputs,
    version,
)
from tests.support import append_rows, assert_same_rows


def stored(spark, output) -> Warehouse:
    return Warehouse(spark, output, SHOPS_SPEC)


def read_names_and_periods(spark, output):
    return stored(spark, output).history.read().select("name", "load_period")


def read_run_logs(output) -> list[dict]:
    return [
        json.loads(path.read_text())
        for path in sorted(Path(output, "run_logs").glob("log_*.json"))
    ]


def append_snapshot_files(inputs, files: dict[str, bytes], first_id: int = 1):
    rows = [
        (file_id, name, LANDED_AT, files[name])
        for file_id, name in enumerate(files, start=first_id)
    ]
    append_rows(inputs, SNAPSHOT_FILES, rows)


def append_snapshot_archives(inputs, archives: dict[str, bytes | None]):
    append_rows(
        inputs,
        PORTAL_PAGES,
        [(1, "page", LANDED_AT, "".join(f"<a href={url}>" for url in archives))],
    )
    rows = [
        (archive_id, url, LANDED_AT, archives[url])
        for archive_id, url in enumerate(archives)
        if archives[url]
    ]
    append_rows(inputs, SNAPSHOT_ARCHIVES, rows)


@pytest.fixture
def inputs(spark, tmp_path):
    return make_shop_inputs(spark, tmp_path, version(301, "old"))


@pytest.fixture
def three_months(inputs):
    rows = [
        make_snapshot_row(month, 202000 + month, "301", f"name {month}")
        for month in (1, 2, 3)
    ]
    append_rows(inputs, SNAPSHOT_ROWS, rows)
    return inputs


def test_rollback_past_restatement_is_rejected(inputs, output):
    append_rows(inputs, SNAPSHOT_ROWS, [make_snapshot_row(1, 201907, "301", "late")])
    maintenance.restate_late_snapshot(inputs, output, 201907)
    with pytest.raises(ValueError, match="to restate 201907"):
        maintenance.roll_back(inputs, output, 201907)


def test_apply_staged_versions_is_idempotent(spark, inputs, output):
    staged = [
        version(301, "x", "2020-02-01"),
        version(301, "y", "2020-01-01"),
        version(302, "z", "2020-01-01"),
    ]
    append_rows(inputs, STAGED_VERSIONS, staged)
    assert [maintenance.apply_staged_versions(inputs, output) for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(
        stored(spark, output).history.read(),
        [version(301, "old", end="2019-12-31"), *staged],
    )


def test_staging_is_cleared_when_snapshot_has_no_changes(spark, three_months, output):
    assert maintenance.stage_next_snapshot(three_months, output).count() == 1
    assert stored(spark, output).table(maintenance.STAGING).read().count() == 1
    append_rows(
        three_months, SNAPSHOT_ROWS, [make_snapshot_row(9, 202001, "301", " OLD ")]
    )
    assert maintenance.stage_next_snapshot(three_months, output).isEmpty()
    assert stored(spark, output).table(maintenance.STAGING).read().isEmpty()
