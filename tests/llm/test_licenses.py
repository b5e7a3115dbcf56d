import random
import re
import string

from snaphist.llm import queries
from snaphist.llm.license_templates import (
    NOTICES,
    STATEMENTS,
    SPDX_TAGS,
    TEMPLATES,
    LicenseTemplate,
)
from snaphist.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    make_documents_df_from_rows,
    uses_python_workers,
)
from tests.support import assert_same_rows

PHRASES = {
    "mit name": "mit license",
    "apache name": "apache license",
    "gpl name": "general public license",
}


def test_finds_license_names_at_exact_word_offsets(spark):
    rng = random.Random(3)
    fragments = "MIT mit License license Apache general public licenses é x1".split()
    separators = [" ", " ", "\n", "-", "_", ", ", "", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit license " * 3_000,
        random_text(rng, 30_000) + " General Public License",
    ]
    texts += [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )
        for _ in range(150)
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, texts, "licenses", "n_words", "word", "record")
    )
    assert not uses_python_workers(scanned_df)
    actual = collect_by_id(scanned_df)
    for doc_id, text in enumerate(texts):
        lowered = (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered)
        expected = [
            (start, name)
            for start in range(len(words))
            for name, phrase in PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        name_matches = [
            match
            for match in actual[doc_id]["licenses"]
            if match["template"] in PHRASES
        ]
        assert [
            (match["start"], match["template"]) for match in name_matches
        ] == expected
        assert all(match["score"] == 1 for match in name_matches)
        assert actual[doc_id]["n_words"] == len(words)


def test_each_template_matches_its_own_text(spark):
    rng = random.Random(4)
    templates = NOTICES + STATEMENTS + SPDX_TAGS
    texts = [
        f"{random_text(rng, 30)}\n# {template.text.upper()}\n{random_text(rng, 30)}"
        for template in templates
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    for doc_id, template in enumerate(templates):
        match = {
            "start": 30,
            "template": template.name,
            "label": template.label,
            "score": 1,
        }
        assert match in actual[doc_id]["licenses"]


def test_fuzzy_match_requires_key_phrases(spark):
    mit_notice = NOTICES[0].text
    texts = [
        mit_notice.replace("any person", "any natural or legal person").replace(
            "associated ", ""
        ),
        mit_notice.replace("without restriction", "with some restrictions"),
        "Permission is hereby granted, free of charge, to park here without restriction",
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    (match,) = actual[0]["licenses"]
    assert match["label"] == "mit" and 0.6 < match["score"] < 1
    assert actual[1]["licenses"] == actual[2]["licenses"] == []


def test_handles_custom_templates_edge_case_ids_and_empty_input(spark):
    docs_df = make_documents_df_from_rows(
        spark, [(None, "WTFPL"), (1, "wtfpl"), (1, "wtfpl")]
    )
    scanned_df = scan_licenses(docs_df, [LicenseTemplate("w", "w", "{wtfpl}")])
    assert [len(row.licenses) for row in scanned_df.collect()] == [1, 1, 1]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_splits_words_on_ascii_non_alphanumerics_without_regex_ranges(spark):
    chars = [
        *map(chr, range(0x180)),
        "\N{LINE SEPARATOR}",
        "\N{KELVIN SIGN}",
        "\U0001f600",
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, [*(f"MIT{char}License" for char in chars), None, ""])
    )
    expected = [
        (2, 1) if char.isascii() and not char.isalnum() else (1, 0) for char in chars
    ] + [(0, 0), (0, 0)]
    assert [
        (row["n_words"], len(row["licenses"]))
        for _, row in sorted(collect_by_id(scanned_df).items())
    ] == expected
    (separators,) = set(
        re.findall(
            r"\[\^(.*?)\]\+", scanned_df._jdf.queryExecution().executedPlan().toString()
        )
    )
    assert "-" not in separators


def test_query_reads_materialized_outlines_instead_of_source_texts(spark, sample_dir):
    input_files = queries.license_scan(spark, sample_dir).inputFiles()
    assert input_files and all("license-outlines" in path for path in input_files)


def test_materialized_outlines_match_direct_scan(spark):
    rng = random.Random(5)
    notices = [
        f"{random_text(rng, 9)} {apply_random_edits(rng, template.text, 2)} {random_text(rng, 9)}"
        for template in TEMPLATES * 4
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, *notices], "outline")
    assert collect_by_id(
        scan_licenses(docs_df, keep=["doc_id", "outline"])
    ) == collect_by_id(scan_licenses(docs_df).drop("text"))


def test_materialized_outlines_handle_edge_case_rows_and_templates_without_key_phrases(
    spark,
):
    rows = [
        (None, "do what you want"),
        (1, "so do as you want"),
        (1, "so do as you want"),
        (1, None),
        (2, ""),
    ]
    scanned_df = scan_licenses(
        make_documents_df_from_rows(spark, rows),
        [LicenseTemplate("w", "w", "do what you want")],
        keep=["doc_id"],
    )
    expected = [(None, 4, 0), (1, 5, 1), (1, 5, 1), (1, 0, None), (2, 0, None)]
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "n_words", "explode_outer(licenses.start)"),
        expected,
    )
    assert scan_licenses(make_documents_df(spark, []), keep=["doc_id"]).collect() == []
