import json
from pathlib import Path

import pytest

from snaphist import cli
from snaphist.plans.warehouse import Warehouse
from snaphist.storage.table import Table
from tests.shops import make_zip_bytes
from tests.support import assert_same_rows


def test_loads_raw_files_from_first_period_until_malformed_file(
    spark, sample_dir, tmp_path, output, capsys
):
    # Synthetic company, download page and archive.
    source_files = {
        "snapshot_files/registro-202001.csv": b"30123456789,Alfa,2001-01-01",
        "portal_pages/page.html": b'<a href="https://portal.example/files/registro-2020.zip?v=1">',
        "snapshot_archives/registro-2020.zip": make_zip_bytes(
            {
                "registro-202002.csv": b"30123456789,Beta,2001-01-01",
                "registro-202003.csv": b"no header",
            }
        ),
    }
    args = ["--input", sample_dir, "--output", output, "--archive-stem", "registro-"]
    for name, content in source_files.items():
        path = Path(tmp_path, name)
        path.parent.mkdir()
        path.write_bytes(content)
        args += ["--files", f"{path.parent.name}={path.parent}"]

    assert cli.main(["initial-load", *args]) == 0
    assert json.loads(capsys.readouterr().out)["period"] == 202001
    assert cli.main(["update", *args]) == 1
    assert json.loads(capsys.readouterr().out)["failure"]["period"] == 202003
    assert_same_rows(
        Warehouse(spark, output).history.read().select("nb_razon_social"),
        [("alfa",), ("beta",)],
    )

    assert cli.main(["status", "--output", output]) == 0
    status = json.loads(capsys.readouterr().out)
    assert (status["watermark"], status["history_rows"]) == (202002, 2)
    assert spark.read.parquet(*status["folders"]["open"]).count() == 1

    assert cli.main(["query", "load_reconciliation", "--warehouse", output, *args]) == 0
    reconciliation_df = Table(spark, f"{output}/results/load_reconciliation").read()
    assert_same_rows(
        reconciliation_df.select("stored_updated", "status"), [(1, "ok"), (0, "ok")]
    )


def test_query_writes_result_table(spark, sample_dir, output, capsys):
    assert (
        cli.main(["query", "last_watermark", "--input", sample_dir, "--output", output])
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert (
        Table(spark, f"{output}/{summary['table']}").read().count()
        == summary["rows"]
        == 1
    )


def test_unknown_query_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.main(["query", "nothing", "--input", "in", "--output", "out"])
