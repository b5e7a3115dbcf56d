"""Check that deduplication results are unchanged under large-corpus query plans and task retries."""

import random

import numpy as np
import pytest
from pyspark import TaskContext

from snaphist.llm.embedding_dedup import embedding_classes
from snaphist.llm.jaccard_join import jaccard_classes
from snaphist.llm.line_dedup import dedup_lines
from snaphist.llm.suffix_dedup import remove_repeats
from snaphist.operators import partitioning
from snaphist.session import create_small_df
from tests.llm.corpus import collect_by_id, apply_random_edits, random_text


def near_duplicates(spark):
    text_rng = random.Random(20)
    vector_rng = np.random.default_rng(20)
    originals = [
        (random_text(text_rng, 100), vector_rng.standard_normal(32)) for _ in range(6)
    ]
    rows = [
        (
            row_id,
            row_id,
            apply_random_edits(text_rng, text, text_rng.randint(0, 4)),
            (vector + vector_rng.normal(0, 0.3, 32)).tolist(),
        )
        for row_id, (text, vector) in enumerate(originals * 10)
    ]
    return create_small_df(
        spark, rows, "doc_id long, vec_id long, text string, embedding array<double>"
    )


def fail_first_task_attempt(df):
    """Make every task that reads `df` fail on its first attempt, after emitting its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    ("operator", "finding"),
    [
        (dedup_lines, "n_removed_lines"),
        (jaccard_classes, "n_links"),
        (remove_repeats, "spans"),
        (embedding_classes, "n_links"),
    ],
)
def test_results_unchanged_with_broadcast_disabled_and_task_retries(
    spark, monkeypatch, operator, finding
):
    expected = collect_by_id(operator(near_duplicates(spark)))
    assert any(row[finding] for row in expected.values())

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    monkeypatch.setattr(partitioning, "_MOST_BROADCAST_VALUES", -1)
    assert (
        collect_by_id(
            operator(fail_first_task_attempt(near_duplicates(session).repartition(3)))
        )
        == expected
    )
