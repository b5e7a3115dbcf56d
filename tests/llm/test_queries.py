"""Test the corpus queries against the sample tables."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

from snaphist.llm import queries, queries_sql
from snaphist.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import collect_by_id
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support import assert_same_rows, read_table, records


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    return sorted(read_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"])


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
        (queries.near_copy_classes, queries_sql.NEAR_COPY_CLASSES),
        (
            queries.texts_without_repeated_lines,
            queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
        ),
    ],
    ids=["quality", "near copies", "lines"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_license_scan(spark, sample_dir, docs):
    actual = collect_by_id(queries.license_scan(spark, sample_dir))
    labels_by_name = {
        "Apache License": "apache",
        "General Public License": "gpl",
        "MIT License": "mit",
    }
    for doc in docs:
        row, text = actual[doc["doc_id"]], doc["text"]
        assert row["n_base"] == sum(map(text.count, labels_by_name))
        assert row["base_labels"] == ",".join(
            label for name, label in labels_by_name.items() if name in text
        )
        assert ("cc-by-nc" in row["labels"]) == ("CC BY-NC" in text)
        assert (row["first_word"] is None, row["score"] == 0) == (
            row["n_base"] == 0,
            row["labels"] == "",
        )


def test_replaces_pii_and_leaves_other_texts_unchanged(spark, sample_dir, docs):
    actual = collect_by_id(queries.pseudonymized_texts(spark, sample_dir))
    for doc in docs:
        row = actual[doc["doc_id"]]
        pii_values = re.findall(
            r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|AKIA\w{16}|[0-9a-f]{16,}",
            doc["text"],
        )
        assert [value for value in pii_values if value in row["text"]] == []
        assert row["n_replaced"] == len(pii_values)
        assert len(row["text"]) == len(doc["text"]) and (
            pii_values or row["text"] == doc["text"]
        )


def test_packing_uses_minimum_number_of_sequences(spark, sample_dir):
    sequence_lengths = Counter()
    for chunk in sorted(
        records(queries.packed_pieces(spark, sample_dir)),
        key=lambda chunk: chunk["offset"],
    ):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) == 4096 and len(sequence_lengths) == -(
        -sequence_lengths.total() // 4096
    )


def test_repeated_passages(spark, sample_dir, docs):
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (n_bytes, spans, retained_bytes) in zip(
            docs,
            reference_suffix_dedup([doc["text"] for doc in docs], 100),
            strict=True,
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_token_round_trip(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc in docs:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            b"".join(token.to_bytes(4, "little") for token in ids),
            doc["text"].encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, docs):
    actual = collect_by_id(queries.predicted_languages(spark, sample_dir))
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ) >= 0.99 * len(held_out)
