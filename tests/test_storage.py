import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from snaphist.session import create_small_df
from snaphist.storage import scratch
from snaphist.storage.csv_export import export_csv, read_csv_export
from snaphist.storage.ledger import CommitLog
from snaphist.storage.table import Table
from tests.support import assert_same_rows


def test_replace_is_atomic_and_can_read_from_target_table(spark, output):
    table = Table(spark, output).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).withColumn(
                "id", when(col("id") > 6, raise_error("made up")).otherwise(0)
            )
        )
    table.replace(table.read().selectExpr("id * 10 AS id"))
    assert_same_rows(Table(spark, output).read(), [(0,), (10,), (20,)])
    assert set(table.unused_folders()).isdisjoint(table.folders)


def test_append_is_idempotent_per_batch_id(spark, output):
    for batch_id in (0, 1, 1):
        Table(spark, output, ["id"]).append(
            spark.range(2).withColumn("batch", lit(batch_id)), batch_id
        )
    assert_same_rows(Table(spark, output).read(), [(0, 0), (1, 0), (0, 1), (1, 1)])


def test_commit_log_loads_latest_state_and_rejects_stale_writer(spark, output):
    stale_log = CommitLog(spark, output)
    for number in range(1, 10):
        CommitLog(spark, output).commit({"step": {"number": number}}, number=number)
        assert CommitLog(spark, output).state == {"number": number}
    with pytest.raises(FileExistsError):
        stale_log.commit(number=0)
    assert_same_rows(
        CommitLog(spark, output).events("step", "number int"), zip(range(1, 10))
    )


def test_csv_export_is_lossless_and_overwrites_previous_export(spark, output):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        ",",
        "\\",
        'x\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#",
        "null",
        "ñ\U0001f3ed",
    ]
    df = create_small_df(
        spark,
        [(text, -1, text) for text in texts],
        "first string, town bigint, last string",
    )
    export_csv(df.withColumn("town", lit(5)), output, "town")
    export_dir = export_csv(df, output, "town")

    assert_same_rows(
        read_csv_export(spark, output), [(text, "-1", text) for text in texts]
    )
    csv_rows = []
    for path in Path(export_dir, "by_town=-1").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    assert_same_rows(csv_rows, [(text or "", "-1", text or "") for text in texts])


def test_csv_export_round_trips_random_text(spark, output):
    rng = random.Random(9)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\x00",
        "\x85",
        "\ufeff",
        "#",
        "a",
        "ñ" * 200,
    ]
    rows = [
        (0, *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in "ab"))
        for _ in range(30_000)
    ]
    export_csv(
        create_small_df(spark, rows, "town int, first string, last string").coalesce(1),
        output,
        "town",
    )
    assert_same_rows(
        read_csv_export(spark, output).drop("town"), [row[1:] for row in rows]
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(
            conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
        )

    assert scratch.new_scratch_path(
        make_fake_session("hdfs:///shared"), "test"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(make_fake_session(None), "test")
