"""Files, archives, pages and logs. Every broken one here is made up for the test."""

import io
import json
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length, lit, spark_partition_id

from snaphist.session import create_small_df
from snaphist.sources import archives, csv_files, folders, portal, run_logs, unzip
from tests import plain
from tests.shops import SHOPS_SPEC, make_zip_bytes
from tests.support import assert_same_rows


def make_files_df(spark, *contents):
    return create_small_df(spark, enumerate(contents), "file_id bigint, content binary")


def make_volumes_df(spark, *contents):
    rows = [
        (archive_id, "link", content) for archive_id, content in enumerate(contents)
    ]
    return create_small_df(spark, rows, "archive_id bigint, url string, content binary")


def test_parses_quoted_fields_null_tokens_and_short_records(spark):
    content = '﻿"id",name\r\n\r\n301,"A, ""B""","C\\",NA\n302,"two\r\nlines" tail,5" disc,na\n\n"",a\rb'
    expected = [
        (0, 1, "301", 'A, "B"', "C\\", None),
        (0, 2, "302", "two\r\nlines tail", '5" disc', "na"),
        (0, 3, None, "a\rb", None, None),
    ]
    assert_same_rows(
        csv_files.read_snapshot(make_files_df(spark, content.encode()), SHOPS_SPEC),
        expected,
    )


def test_parses_all_null_tokens_as_null(spark):
    content = "".join(
        f'301,{token},"{token}"\n' for token in plain.NULL_TOKENS
    ).encode()
    parsed_df = csv_files.read_snapshot(make_files_df(spark, content), SHOPS_SPEC)
    assert_same_rows(parsed_df.select("name", "town"), [(None, None)] * 19)


def generate_random_files(count: int, most_pieces: int) -> list[bytes]:
    rng = random.Random(2)
    tokens = [
        b",",
        b'"',
        b'""',
        b',"',
        b'",',
        b"\n",
        b"\n",
        b"\r\n",
        b"a",
        b" ",
        b"\\",
        b"NA",
        "ñ".encode(),
    ]
    prefixes = [b"30", b'"30', b"id,", b'\xef\xbb\xbf"id",town,', b"30\xff", b"33", b""]
    return [
        b"".join(
            rng.choices(prefixes, [9, 9, 9, 3, 1, 1, 1])
            + rng.choices(tokens, k=rng.randint(0, most_pieces))
        )
        for _ in range(count)
    ]


def assert_matches_stdlib_csv(scan_df, contents: list[bytes], by_name: bool = False):
    statuses = [
        plain.parse_csv(content, SHOPS_SPEC.raw_columns)[0] for content in contents
    ]
    assert len(set(statuses)) == 5
    assert_same_rows(
        csv_files.get_scan_files(scan_df, ["file_id"]), enumerate(statuses)
    )
    expected = [
        (file_id, record_no, *record.values())
        for file_id, content in enumerate(contents)
        for record_no, record in enumerate(
            plain.raw_records(content, SHOPS_SPEC.raw_columns, by_name), start=1
        )
    ]
    assert_same_rows(csv_files.get_scan_records(scan_df), expected)


def test_scan_csv_matches_stdlib_on_random_files(spark):
    contents = generate_random_files(3000, most_pieces=20)
    files_df = make_files_df(spark, *contents)
    scan_df = csv_files.scan_csv(files_df, SHOPS_SPEC)
    assert_matches_stdlib_csv(scan_df, contents)
    unreadable_df = csv_files.get_scan_files(scan_df, ["file_id"]).filter(
        "status != 'ok'"
    )
    assert_same_rows(
        csv_files.find_unreadable_files(files_df, SHOPS_SPEC).drop("content"),
        unreadable_df,
    )


def test_large_file_is_fully_read_across_multiple_partitions(spark):
    long_name = '"' + 'x""\n' * 100_000 + '"'
    content = "".join(f"30{i},shop\n" for i in range(20_000)) + f"30,{long_name}"
    parsed_df = csv_files.read_snapshot(
        make_files_df(spark, content.encode()), SHOPS_SPEC
    )
    with_partition_df = parsed_df.withColumn("task", spark_partition_id())
    stats_df = with_partition_df.agg(
        F.count("*"),
        F.max("record_no"),
        F.max(length("name")),
        count_distinct("task") > 1,
    )
    assert_same_rows(stats_df, [(20_001, 20_001, 300_000, True)])


def test_read_by_name_uses_first_duplicate_column_and_ignores_unknown_columns(spark):
    files_df = make_files_df(
        spark, b"id,town,extra,town\n301,north,x,south", b"302,Bo,south"
    )
    expected = [(0, 1, "301", None, "north", None), (1, 1, "302", "Bo", "south", None)]
    assert_same_rows(
        csv_files.read_snapshot(files_df, SHOPS_SPEC, by_name=True), expected
    )


def test_header_detection_checks_only_leading_bytes(spark):
    cases = {
        b"id,\xff": (False, "header"),
        b'\xef\xbb\xbf"id",x': (True, "header"),
        b'"301",x': (False, "no_header"),
        b"\xef\xbb\xbf": (True, "invalid"),
        **dict.fromkeys(
            [b"", b"ID,x", b" id,x", b"\nid,x", b"id\n301,x", b"331,x"],
            (False, "invalid"),
        ),
    }
    expected = [(file_id, *result) for file_id, result in enumerate(cases.values())]
    assert_same_rows(
        csv_files.detect_headers(make_files_df(spark, *cases), SHOPS_SPEC), expected
    )


@pytest.mark.parametrize(
    "block_bytes", [archives.BLOCK_BYTES, 9], ids=["whole", "in blocks"]
)
def test_corrupt_member_does_not_fail_archive_or_job(spark, block_bytes):
    members = {
        "a-202001.csv": b"301,sound",
        "a-202002.csv": b"302,flipped",
        "a-201912.csv": b"old",
        "note": b"",
    }
    corrupt_zip = make_zip_bytes(members, zipfile.ZIP_STORED).replace(
        b"flipped", b"flopped"
    )
    archives_df = make_volumes_df(
        spark,
        corrupt_zip,
        corrupt_zip[:60],
        make_zip_bytes({}),
        make_zip_bytes({"202003": b'303,"never closed'}),
    )
    scan_df = archives.scan_archives(archives_df, SHOPS_SPEC, 202001, block_bytes)
    assert_same_rows(
        csv_files.get_scan_records(scan_df).select("period", "name"),
        [(202001, "sound")],
    )
    assert_same_rows(
        archives.find_unreadable_members(scan_df).select(
            "archive_id", "member_no", "status"
        ),
        [(0, 2, "no_content"), (1, 0, "corrupt"), (3, 1, "open_quote")],
    )


def test_extracts_only_members_with_valid_requested_period():
    archive = zipfile.ZipFile(
        io.BytesIO(
            make_zip_bytes(
                dict.fromkeys(["201912", "202001", "202013", "999999"], b"301")
            )
        )
    )
    requested_periods = range(202001, 10**6)
    assert [
        m.filename
        for m in archive.infolist()
        if list(unzip.whole_if_small(archive, m, requested_periods, 9))
    ] == ["202001"]


def test_scan_archives_in_small_blocks_matches_stdlib_on_random_members(spark):
    contents = generate_random_files(2000, most_pieces=40)
    zip_bytes = make_zip_bytes(
        {f"202001-{i}.csv": content for i, content in enumerate(contents)}
    )
    scan_df = archives.scan_archives(
        make_volumes_df(spark, zip_bytes), SHOPS_SPEC, 202001, block_bytes=4
    )
    file_scan_df = scan_df.selectExpr("member_no - 1 AS file_id", "*").drop(
        *archives.MEMBER_COLUMNS
    )
    assert_matches_stdlib_csv(file_scan_df, contents)


def test_archives_over_content_size_limit_are_read_in_place(spark, tmp_path):
    small_zip = make_zip_bytes({"202001": b"301,small"})
    large_zip = make_zip_bytes({"202001": b"302,large", "202002": b"303,larger"})
    for name, content in {
        "small": small_zip,
        "large +%ñ": large_zip,
        "cut off": large_zip[:-5],
        "empty": b"",
    }.items():
        (tmp_path / f"{name}.zip").write_bytes(content)
    archives_df = folders.downloaded_archives(
        spark, str(tmp_path), largest_content=len(small_zip)
    )
    assert_same_rows(
        archives_df.filter("content IS NULL").select("url"),
        [("large +%ñ.zip",), ("cut off.zip",)],
    )
    scan_df = archives.scan_archives(archives_df, SHOPS_SPEC, 202001).filter(
        "record_no > 0 OR status != 'ok'"
    )
    expected = [
        ("ok", "small"),
        ("ok", "large"),
        ("ok", "larger"),
        ("corrupt", None),
        ("corrupt", None),
    ]
    assert_same_rows(scan_df.select("status", "name"), expected)


def test_select_archive(spark):
    links = {
        1: [],
        2: ["s-2020.zip", "s-2019.zip"],
        3: ["s-2020-semestre-2.zip", "s-2020_semestre_1.zip"],
        4: ["s-2020-semestre-1.zip", "s-2020-SEMESTRE-2.zip"],
        5: ["s-2020.zip"] * 3,
    }
    page_rows = [
        (page_id, "".join(f"<a href={href}>" for href in hrefs) or None)
        for page_id, hrefs in links.items()
    ]
    pages_df = create_small_df(spark, page_rows, "page_id bigint, html string")
    expected = [
        *((1, period, 0, "none", None) for period in (202005, 202006)),
        *((2, period, 1, "chosen", "s-2020.zip") for period in (202005, 202006)),
        (3, 202005, 2, "chosen", "s-2020_semestre_1.zip"),
        (3, 202006, 2, "chosen", "s-2020-semestre-2.zip"),
        (4, 202005, 2, "chosen", "s-2020-semestre-1.zip"),
        (4, 202006, 2, "error", None),
        *((5, period, 3, "error", None) for period in (202005, 202006)),
    ]
    assert_same_rows(
        portal.select_archive(pages_df, "s-", lit([202005, 202006])), expected
    )


def test_watermark_is_read_from_latest_valid_log(spark):
    def make_log(status, start, end):
        fields = {"periodo_actual_en_mysql": start, "ultimo_periodo_actualizado": end}
        return json.dumps(fields | {"descargas": {"status": status}})

    def make_logs_df(*bodies):
        return create_small_df(
            spark,
            [(f"{n:03d}", body) for n, body in enumerate(bodies)],
            "log_name string, body string",
        )

    invalid_logs = [
        "",
        make_log("OK", "202001", 202013),
        make_log(None, "202001", 202002),
        make_log("OK", 1, 202002)[:-1],
    ] * 20
    failed_discovery_df = make_logs_df(
        make_log("OK", "202001", 202103),
        make_log("ERROR", "201912", 202103),
        *invalid_logs,
    )
    assert_same_rows(
        run_logs.last_watermark(failed_discovery_df), [("001", 201912, 202001)]
    )
    assert run_logs.get_current_watermark(failed_discovery_df) == 201912
    assert_same_rows(
        run_logs.last_watermark(make_logs_df(*invalid_logs)), [(None, None, None)]
    )
    assert run_logs.get_current_watermark(make_logs_df(*invalid_logs)) is None


def test_landed_files_are_numbered_by_arrival_and_include_empty_files(spark, tmp_path):
    for name, mtime, content in [
        ("b +%ñ.csv", 1000, "301"),
        ("a-202001.csv", 2000, "302"),
        ("c.csv", 3000, ""),
    ]:
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = folders.landed_files(spark, str(tmp_path)).drop("landed_at")
    assert_same_rows(
        files_df,
        [(1, "c.csv", b""), (2, "b +%ñ.csv", b"301"), (3, "a-202001.csv", b"302")],
    )
