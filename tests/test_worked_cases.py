"""Test queries on small synthetic datasets against hand-computed results."""

import json
from datetime import UTC, date, datetime

from snaphist.queries import history, operations, snapshots
from snaphist.registry import PLACEHOLDER_ID
from snaphist.spec import FIRST_START, OPEN_END
from tests.companies import (
    A,
    B,
    C,
    D,
    make_history_row,
    day,
    make_inputs,
    make_snapshot_row,
)
from tests.support import assert_same_rows


def test_recoverable_tax_ids(spark):
    recoverable_ids = [
        "30-12345678-1",
        " 30123456782\xa0",
        "30123456783x",
        "030123456781",
    ]
    excluded_ids = [
        "3000042154.0",
        "3.07123457E+10",
        "3012345678",
        "20-12345678-1",
        "301234567e81",
        str(A),
        None,
    ]
    rows = [
        make_snapshot_row(row_id, 202110, cuit)
        for row_id, cuit in enumerate(recoverable_ids + excluded_ids)
    ]
    versions = [
        make_history_row(A),
        make_history_row(A),
        make_history_row(B, "other"),
        make_history_row(C, end="2020-01-31"),
    ]
    actual_df = snapshots.recoverable_tax_ids(
        spark, make_inputs(spark, snapshot_rows=rows, company_history=versions)
    )
    expected = [
        (0, A, "same_name"),
        (1, B, "other_name"),
        (2, C, "unknown"),
        (3, A, "same_name"),
    ]
    assert_same_rows(actual_df.select("row_id", "nu_cuit", "evidence"), expected)


def test_duplicate_keys(spark):
    rows = [
        make_snapshot_row(1, 202110, A, "Alfa  SA"),
        make_snapshot_row(2, 202110, A, "alfa sa", numero_inscripcion="7"),
        make_snapshot_row(3, 202110, A, "alfa sa", dom_legal_calle=""),
        make_snapshot_row(4, 202110, A, None),
        make_snapshot_row(5, 202111, A),
        make_snapshot_row(6, 202111, PLACEHOLDER_ID, tipo_societario="unknown one"),
        make_snapshot_row(7, 202111, PLACEHOLDER_ID, tipo_societario="unknown two"),
    ]
    expected = [(202110, A, 3, 2, 1, 3), (202111, PLACEHOLDER_ID, 2, 2, 6, 7)]
    assert_same_rows(
        snapshots.duplicate_keys(spark, make_inputs(spark, snapshot_rows=rows)),
        expected,
    )


def test_duplicate_keys_distinguishes_variants_that_collide_when_concatenated(spark):
    # These synthetic values would collide under naive string concatenation.
    locations = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    locations += [
        ("a,b", "c"),
        ("a", "b,c"),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("a\x00", "c"),
        ("a\\u0000", "c"),
    ]
    rows = [
        make_snapshot_row(
            row_id,
            202110,
            A,
            dom_fiscal_provincia=province,
            dom_fiscal_localidad=locality,
        )
        for row_id, (province, locality) in enumerate(locations)
    ]
    rows += [
        make_snapshot_row(20, 202110, None),
        make_snapshot_row(21, 202110, B, None),
        make_snapshot_row(22, 202110, C),
    ]
    actual_df = snapshots.duplicate_keys(
        spark, make_inputs(spark, snapshot_rows=rows * 2)
    )
    assert_same_rows(actual_df, [(202110, A, 28, 14, 0, 13), (202110, C, 2, 1, 22, 22)])
    assert_same_rows(
        snapshots.duplicate_keys(spark, make_inputs(spark, snapshot_rows=[])), []
    )


def test_cleaning_losses(spark):
    rows = [
        make_snapshot_row(
            1, 202110, "30x", dom_fiscal_numero="S/N", fecha_actualizacion="2021-10-31"
        ),
        make_snapshot_row(
            2,
            202110,
            None,
            dom_fiscal_numero="12.5",
            fecha_actualizacion="2021-10-30",
            dom_legal_piso="x" * 21,
        ),
        make_snapshot_row(
            3,
            202110,
            A,
            dom_fiscal_numero="0012",
            fecha_actualizacion="2021-02-30",
            dom_legal_piso="x" * 20,
        ),
        *(
            make_snapshot_row(row_id, 202111, A, dom_legal_cp=code)
            for row_id, code in [(4, "b"), (5, "b"), (6, "a")]
        ),
    ]
    expected = [
        (202110, "cuit", "not_integer", 1, "30x"),
        (202110, "dom_fiscal_numero", "not_integer", 2, "12.5"),
        (202110, "fecha_actualizacion", "future", 1, "2021-10-31"),
        (202110, "fecha_actualizacion", "bad_date", 1, "2021-02-30"),
        (202110, "dom_legal_piso", "too_long", 1, "x" * 21),
        (202111, "dom_legal_cp", "not_integer", 3, "b"),
    ]
    assert_same_rows(
        snapshots.cleaning_losses(spark, make_inputs(spark, snapshot_rows=rows)),
        expected,
    )


def test_resolve_placeholder_ids(spark):
    known_companies = [
        (A, "Alfa"),
        (A, "alfa"),
        (B, "beta"),
        (C, "beta"),
        (D, " "),
        ("20123456781", "gama"),
    ]
    rows = [
        make_snapshot_row(10 + i, 202111, *company)
        for i, company in enumerate(known_companies)
    ]
    names = [" ALFA", "álfa", "beta", " ", "gama", None]
    rows += [
        make_snapshot_row(row_id, 202110, PLACEHOLDER_ID, name)
        for row_id, name in enumerate(names)
    ]
    expected = [(0, 1, A), (1, 0, None), (2, 2, None), (3, 0, None), (4, 0, None)]
    actual_df = snapshots.resolve_placeholder_ids(
        spark, make_inputs(spark, snapshot_rows=rows)
    )
    assert_same_rows(actual_df.drop("period"), expected)


def test_period_coverage(spark):
    on_time = datetime(2022, 1, 31, 23, 59, 59, tzinfo=UTC)
    late = datetime(2022, 2, 1, tzinfo=UTC)
    rows = [
        make_snapshot_row(1, 202112, A, landed_at=on_time),
        make_snapshot_row(2, 202112, None, landed_at=late),
    ]
    rows += [make_snapshot_row(3, 202202, A, landed_at=late)]
    expected = [
        (
            202112,
            day("2021-12-01"),
            day("2021-12-31"),
            202111,
            202201,
            2,
            1,
            on_time,
            late,
        ),
        (
            202201,
            day("2022-01-01"),
            day("2022-01-31"),
            202112,
            202202,
            0,
            0,
            None,
            None,
        ),
        (
            202202,
            day("2022-02-01"),
            day("2022-02-28"),
            202201,
            202203,
            1,
            0,
            late,
            late,
        ),
    ]
    assert_same_rows(
        snapshots.period_coverage(spark, make_inputs(spark, snapshot_rows=rows)),
        expected,
    )


def test_column_changes(spark):
    rows = [
        make_snapshot_row(1, 202110, B, "earlier"),
        make_snapshot_row(2, 202111, A, "corrected"),
        make_snapshot_row(3, 202111, A, "new"),
        make_snapshot_row(4, 202111, C),
    ]
    versions = [
        make_history_row(A),
        make_history_row(A),
        make_history_row(A, "other", nb_calle_dom_legal=""),
        make_history_row(A, "x", end="2020-01-31"),
    ]
    inputs = make_inputs(
        spark, snapshot_rows=rows, company_history=[*versions, make_history_row(B)]
    )
    expected = [
        (A, "nb_razon_social", "alfa", "new"),
        (A, "nb_razon_social", "other", "new"),
        (A, "nb_calle_dom_legal", "", None),
    ]
    assert_same_rows(snapshots.column_changes(spark, inputs), expected)


def test_absent_companies(spark):
    rows = [
        make_snapshot_row(1, 202110, A),
        make_snapshot_row(2, 202111, A, None),
        make_snapshot_row(3, 202111, B, None),
        make_snapshot_row(4, 202111, B),
    ]
    versions = [
        make_history_row(A),
        make_history_row(B),
        make_history_row(C),
        make_history_row(C),
        make_history_row(D, end="2020-01-31"),
    ]
    actual_df = snapshots.absent_companies(
        spark, make_inputs(spark, snapshot_rows=rows, company_history=versions)
    )
    assert_same_rows(actual_df, [(A, "rejected", 202110), (C, "absent", None)])


def test_snapshot_churn_and_presence_spells(spark):
    rows = [
        make_snapshot_row(row_id, 202110, key)
        for row_id, key in enumerate([A, B, C, D])
    ]
    rows += [
        make_snapshot_row(10, 202201, A, "ALFA"),
        make_snapshot_row(11, 202201, B, "x"),
        make_snapshot_row(12, 202201, C, fecha_actualizacion="2021-12-01"),
    ]
    rows += [
        make_snapshot_row(13, 202201, D, None),
        make_snapshot_row(20, 202202, D),
        make_snapshot_row(21, 202202, D),
    ]
    inputs = make_inputs(spark, snapshot_rows=rows)
    expected_churn = [(202201, 202110, 0, 1, 2, 1, 1), (202202, 202201, 1, 3, 0, 0, 0)]
    assert_same_rows(snapshots.snapshot_churn(spark, inputs), expected_churn)
    expected_intervals = [(key, 1, 202110, 202201, 2, False) for key in (A, B, C)]
    expected_intervals += [
        (D, 1, 202110, 202110, 1, False),
        (D, 2, 202202, 202202, 1, True),
    ]
    assert_same_rows(snapshots.presence_spells(spark, inputs), expected_intervals)


def test_lookup_audit(spark):
    provinces = [(1, "north"), (2, "north"), (3, None), (4, "South ")]
    versions = [
        make_history_row(A, cd_provincia_dom_fiscal=2, cd_provincia_dom_legal=2)
    ] * 2
    versions += [make_history_row(B, end="2020-01-31", cd_provincia_dom_fiscal=9)]
    audit_df = history.lookup_audit(
        spark, make_inputs(spark, company_history=versions, look_provincia=provinces)
    )
    expected = [
        (-1, None, "unknown", 1, 0),
        (1, "north", "shadowed", 0, 0),
        (2, "north", "ok", 4, 4),
        (3, None, "null_label", 0, 0),
        (4, "South ", "unclean_label", 0, 0),
        (9, None, "unlisted", 1, 0),
    ]
    assert_same_rows(
        audit_df.filter("lookup = 'look_provincia'").drop("lookup"), expected
    )


def test_history_as_of(spark):
    versions = [
        make_history_row(A, "first", end="2020-06-30"),
        make_history_row(A, "second", "2020-07-01"),
    ]
    versions += [
        make_history_row(B, "early"),
        make_history_row(B, "z", "2020-01-01", "2020-12-31"),
        make_history_row(B, "long", "2020-01-01"),
    ]
    versions += [
        make_history_row(C, "z"),
        make_history_row(C, "é"),
        make_history_row(C, "é"),
    ]
    versions += [make_history_row(D, "reversed", "2020-07-01", "2020-06-30")]
    actual_df = history.history_as_of(
        spark, make_inputs(spark, company_history=versions), [date(2020, 6, 30)]
    )
    expected = [(A, "first", 1), (B, "long", 3), (C, "é", 3)]
    assert_same_rows(
        actual_df.select("nu_cuit", "nb_razon_social", "n_covering"), expected
    )


def test_compact_history(spark):
    versions = [
        *[make_history_row(A, end="2019-12-31")] * 2,
        make_history_row(
            A, "alfa", "2020-01-01", "2020-03-31", fh_actualizacion=date(2020, 1, 1)
        ),
        make_history_row(A, "alfa", "2020-02-01", "2020-02-29"),
        make_history_row(A, "beta", "2020-04-01", "2020-04-01"),
        make_history_row(A, "alfa", "2020-04-02"),
        make_history_row(A, "alfa", "2020-04-01", "2020-03-31"),
    ]
    actual_df = history.compact_history(
        spark, make_inputs(spark, company_history=versions)
    )
    expected = [
        ("alfa", FIRST_START, day("2020-03-31"), 4),
        ("beta", day("2020-04-01"), day("2020-04-01"), 1),
        ("alfa", day("2020-04-02"), OPEN_END, 1),
    ]
    assert_same_rows(
        actual_df.select(
            "nb_razon_social", "fh_inicio_registro", "fh_fin_registro", "n_versions"
        ),
        expected,
    )


def test_province_moves(spark):
    province_intervals = [
        *[(A, 1, None, "2019-12-31")] * 2,
        (A, 2, "2020-01-01", "2020-01-31"),
        (A, 1, "2020-02-01", "2020-02-29"),
        (A, 2, "2020-03-01", "2020-12-31"),
        (A, 3, "2021-01-01", None),
        (B, 1, None, "2020-01-31"),
        (B, -1, "2020-02-01", None),
        (B, 2, "2020-02-02", None),
    ]
    versions = [
        make_history_row(key, "alfa", *date_range, cd_provincia_dom_fiscal=code)
        for key, code, *date_range in province_intervals
    ]
    expected = [(2020, 1, 2, 2, 1, 1), (2020, 2, 1, 1, 1, -1), (2021, 2, 3, 1, 1, 1)]
    assert_same_rows(
        history.province_moves(spark, make_inputs(spark, company_history=versions)),
        expected,
    )


def test_version_survival(spark):
    versions = [
        make_history_row(A),
        *[make_history_row(A, "x", "2021-01-01", "2021-02-28")] * 2,
        make_history_row(B, "x", "2021-07-15"),
    ]
    versions += [
        make_history_row(C, "x", "2021-01-01", "2021-03-31"),
        make_history_row(D, "x", "2021-01-01", "2021-09-30"),
    ]
    versions += [
        make_history_row(D, "too late", "2021-10-01"),
        make_history_row(D, "reversed", "2021-03-01", "2021-02-28"),
    ]
    expected = [(-1, 2, 4, 1, 0.75), (-1, 3, 2, 1, 0.375), (-1, 8, 1, 0, 0.375)]
    assert_same_rows(
        history.version_survival(spark, make_inputs(spark, company_history=versions)),
        expected,
    )


def test_incorporation_rollup(spark):
    versions = [
        make_history_row(A),
        make_history_row(A),
        make_history_row(A, cd_tipo_societario=1),
        make_history_row(C, end="2020-01-31"),
    ]
    versions += [
        make_history_row(
            B, fh_contrato_social=date(2002, 12, 31), cd_provincia_dom_legal=5
        )
    ]
    expected = [
        (0, None, None, None, 2),
        *[
            (1, 2001, None, None, 1),
            (2, 2001, -1, None, 1),
            (3, 2001, -1, -1, 1),
            (3, 2001, -1, 1, 1),
        ],
        *[(1, 2002, None, None, 1), (2, 2002, 5, None, 1), (3, 2002, 5, -1, 1)],
    ]
    assert_same_rows(
        history.incorporation_rollup(
            spark, make_inputs(spark, company_history=versions)
        ),
        expected,
    )


def test_shared_addresses(spark):
    def make_rows_at_address(keys, province, street, street_number):
        address = {
            "nb_localidad_dom_legal": "town",
            "nb_calle_dom_legal": street,
            "nu_calle_dom_legal": street_number,
        }
        return [
            make_history_row(key, cd_provincia_dom_legal=province, **address)
            for key in keys
        ]

    versions = (
        make_rows_at_address([A, B, C], 1, "z", 1)
        + make_rows_at_address([A, A], 2, "a", 1)
        + make_rows_at_address([A, B], -1, "a", 1)
    )
    versions += make_rows_at_address([A, B], 3, "", 1) + [
        version
        for n in range(12)
        for version in make_rows_at_address([A, B], 1, "a", n)
    ]
    expected = [
        (1, 1, "town", "z", 1, 3),
        *((1, number + 1, "town", "a", number, 2) for number in range(1, 10)),
    ]
    assert_same_rows(
        history.shared_addresses(spark, make_inputs(spark, company_history=versions)),
        expected,
    )


def test_logged_unknown_labels(spark):
    def make_log(**labels_by_period):
        entries = {
            period[1:]: {"valores_no_registrados": labels}
            for period, labels in labels_by_period.items()
        }
        return json.dumps({"archivo_procesado": entries})

    column = "dom_legal_provincia"
    logs = [
        (
            "a",
            make_log(
                p202001={column: ["north", "North", None, ""]}, p202003={column: [""]}
            ),
        ),
        (
            "b",
            make_log(
                p202002={column: ["", ""], "other": ["x"]},
                p2020={"tipo_societario": ["x"]},
            ),
        ),
        ("c", make_log(p202004={"tipo_societario": ["cut off"]})[:-1]),
    ]
    actual_df = operations.logged_unknown_labels(
        spark, make_inputs(spark, run_logs=logs, look_provincia=[(1, "north")])
    )
    assert_same_rows(
        actual_df.drop("column_name"),
        [("North", 1, 202001, 202001, "a"), ("", 2, 202001, 202003, "b")],
    )


def test_watermark_chain_breaks(spark):
    def make_log(start, end, status="OK"):
        fields = {"periodo_actual_en_mysql": start, "ultimo_periodo_actualizado": end}
        return json.dumps(fields | {"descargas": {"status": status}})

    bodies = [
        make_log("201901", 202001),
        make_log(202001, 209912, "ERROR"),
        "",
        make_log("202002", 202003),
        make_log("202002", 202002),
    ]
    logs = list(zip("abcdef", [*bodies, make_log("202013", 202004)], strict=True))
    expected = [
        ("d", "b", 202001, 202002, "jumped"),
        ("e", "d", 202003, 202002, "rewound"),
    ]
    expected += [("f", "e", 202002, None, "unknown")]
    assert_same_rows(
        operations.watermark_chain_breaks(spark, make_inputs(spark, run_logs=logs)),
        expected,
    )


def test_real_moves(spark):
    def make_address_change(key, old_addresses, new_addresses):
        address_columns = [
            "cd_provincia_dom_legal",
            "nb_localidad_dom_legal",
            "nb_calle_dom_legal",
            "nu_calle_dom_legal",
        ]
        closed_versions = [
            make_history_row(
                key, end="2019-12-31", **dict(zip(address_columns, address))
            )
            for address in old_addresses
        ]
        return closed_versions + [
            make_history_row(
                key, "alfa", "2020-01-01", **dict(zip(address_columns, address))
            )
            for address in new_addresses
        ]

    versions = make_address_change(
        1, [(1, "Peña", "Av. Gral. Paz", 5)], [(-1, "peña", "avenida generl paz", 0)]
    )
    versions += make_address_change(
        2, [(1, "-", "calle 14", 5)], [(1, "town", "calle 15", 6)]
    )
    versions += make_address_change(3, [(1, "salto", "a", 1)], [(1, "salta", "b", 1)])
    versions += make_address_change(
        4,
        [(1, "b", "a", 1), (2, "z", "a", 1), (2, None, "a", 1)],
        [(1, "c", "a", 1), (1, "d", "a", 1)],
    )
    versions += make_address_change(
        5, [(1, "lomitas", "a", 1), (1, "lomitos x", "a", 1)], [(1, "lomitos", "a", 2)]
    )
    abbreviations = [
        (1, "av", "aviador"),
        (2, "av", "avenida"),
        (3, "gral", "general"),
        (4, "general", "twice"),
    ]
    inputs = make_inputs(
        spark,
        company_history=versions[::2],
        retyped_history=versions,
        address_abbreviations=abbreviations,
    )
    expected = [
        (2, "legal", "street", 1, None, "calle 14", 5, 1, "town", "calle 15", 6),
        (3, "legal", "locality", 1, "salto", "a", 1, 1, "salta", "b", 1),
        (4, "legal", "province", 2, None, "a", 1, 1, "c", "a", 1),
        (5, "legal", "locality", 1, "lomitos x", "a", 1, 1, "lomitos", "a", 2),
    ]
    assert_same_rows(history.real_moves(spark, inputs).drop("changed_on"), expected)
