import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snaphist.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_documents_df_from_rows,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    first, second, third, footer = (random_text(rng, 120) for _ in range(4))
    words = first.split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 30]) for start in range(0, 120, 30)
    )
    # The email address is synthetic test data.
    texts = [
        " | ".join(second.split()),
        first,
        f"{second}\n{footer}",
        f"{third} ann@example.com\n{footer}",
        first,
    ]
    docs_df = make_documents_df(
        spark,
        [*texts, f"{rewrapped} indeed", None],
        "kept",
        "n_words",
        "others",
        "copy",
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    docs_df, stage_outputs = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.schema == input_df.schema
        assert all(
            row.n_chars == len(row.text) and row.kept == row.n_words == "extra"
            for row in docs_df.collect()
        )
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    assert [sorted(texts) for texts in stage_outputs] == [
        [1, 2, 3, 4, 5],
        [1, 2, 3, 5],
        [1, 2, 3],
        [1, 2, 3],
    ]
    assert stage_outputs[2] == {
        1: first,
        2: f"{second}\n{footer}",
        3: f"{third} ann@example.com",
    }
    assert (
        stage_outputs[3][3].startswith(third)
        and "ann@example" not in stage_outputs[3][3]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    checksums = {
        i: zlib.crc32(np.array([*tokenizer.encode(text).ids, 1], "<u4"))
        for i, text in stage_outputs[3].items()
    }
    assert (
        dict(
            corpus_pipeline.run(spark, str(tmp_path))
            .select("doc_id", "ids_crc32")
            .collect()
        )
        == checksums
    )


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [3, 10, 10, 11, 11])),
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, n_rows):
    clean_text = random_text(random.Random(16), 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
    ]
    assert (
        len(stage(spark, make_documents_df_from_rows(spark, rows), "").collect())
        == n_rows
    )
    assert stage(spark, make_documents_df(spark, []), "").collect() == []
