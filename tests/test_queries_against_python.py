"""Compare queries with no SQL equivalent against row-by-row, month-by-month Python reference implementations."""

import json
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, product

import pytest
import regex

from snaphist.functions.periods import add_months, period_range
from snaphist.queries import (
    deliveries,
    history,
    loads,
    operations_sql,
    snapshots,
    snapshots_sql,
    streams,
)
from snaphist.registry import ADDRESS_ROLES, REGISTRY
from tests import plain
from tests.plain import FIRST_START, INITIAL, OPEN_END
from tests.support import assert_same_rows, read_table, records


@pytest.fixture(scope="module")
def lookups(data_dir):
    return {name: read_table(data_dir, name) for name in REGISTRY.lookups}


@pytest.fixture(scope="module")
def watermark(duck):
    return duck.sql(operations_sql.LAST_WATERMARK).fetchall()[0][1]


@pytest.fixture(scope="module")
def landed(data_dir):
    files = read_table(data_dir, "snapshot_files")
    enriched = (
        file
        | {"order": file["file_id"], "period": plain.file_period(file["file_name"])}
        for file in files
    )
    return [file for file in enriched if file["period"]]


@pytest.fixture(scope="module")
def volumes(data_dir):
    return [
        volume | {"members": plain.read_zip_entries(volume)}
        for volume in read_table(data_dir, "snapshot_archives")
    ]


@pytest.fixture(scope="module")
def pages(data_dir):
    return [
        page | {"links": plain.extract_archive_links(page["html"])}
        for page in read_table(data_dir, "portal_pages")
    ]


@pytest.fixture
def versions(data_dir):
    return read_table(data_dir, "company_history")


def load_files(versions, files, lookups):
    """Merge files into `versions` by month. Return row counts per applied period and the failed period, if any."""
    load_id = max(row["cd_log_proceso"] or 0 for row in versions)
    period_counts = {}
    for period in sorted({file["period"] for file in files}):
        contents = [
            file["content"]
            for file in sorted(files, key=lambda f: f["order"])
            if file["period"] == period
        ]
        if any(plain.parse_csv(content)[0] != "ok" for content in contents):
            return period_counts, period
        raw_rows = [row for content in contents for row in plain.raw_records(content)]
        valid_rows = plain.encode_valid_records(raw_rows, period, lookups)
        load_id += 1
        period_counts[period] = (
            len(raw_rows),
            len(valid_rows),
            *plain.merge_period(versions, valid_rows, period, load_id),
        )
    return period_counts, None


def find_archive(pages, volumes, watermark):
    """Return the status, URL and pending members of the publisher's archive."""
    latest_page = max(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    _, status, url = plain.select_archive_link(
        latest_page["links"], add_months(watermark, 1)
    )
    listings = [volume["members"] for volume in volumes if volume["url"] == url]
    if status == "error" or (url and (not listings or None in listings)):
        return "ERROR", url, []
    pending = [
        member
        for listing in listings
        for member in listing
        if (member["period"] or 0) > watermark
    ]
    return "OK" if pending else "Sin actualizaciones", url, pending


def test_read_snapshot_files(result_of, landed):
    expected = [
        (file["file_id"], row_number, file["period"], *row.values())
        for file in landed
        for row_number, row in enumerate(plain.raw_records(file["content"]), start=1)
    ]
    assert_same_rows(result_of(deliveries.read_snapshot_files), expected)


def test_validate_snapshot_files(result_of, landed):
    expected = []
    for file in landed:
        status, header, lines = plain.parse_csv(file["content"])
        mismatches = header and 22 - sum(
            name == column for name, column in zip(header, REGISTRY.raw_columns)
        )
        counts = (
            (len(lines), sum(len(line) < 22 for line in lines))
            if status == "ok"
            else (None, None)
        )
        expected.append((file["file_id"], file["period"], status, *counts, mismatches))
    assert_same_rows(result_of(deliveries.validate_snapshot_files), expected)


def test_stream_file_ingest(result_of, landed):
    expected = []
    for period, n_deliveries in Counter(file["period"] for file in landed).items():
        distinct_files = {
            (file["file_name"], file["content"])
            for file in landed
            if file["period"] == period
        }
        parsed = [plain.parse_csv(content) for _, content in distinct_files]
        n_unreadable = sum(status != "ok" for status, _, _ in parsed)
        expected.append(
            (
                period,
                n_deliveries,
                len(parsed),
                n_unreadable,
                sum(len(p[2]) for p in parsed),
            )
        )
    assert_same_rows(result_of(streams.stream_file_ingest), expected)


def test_list_archive_members(result_of, volumes):
    corrupt = [
        (v["archive_id"], 0, v["url"], "corrupt", None, None, None)
        for v in volumes
        if v["members"] is None
    ]
    entries = [
        (
            *member["order"],
            volume["url"],
            "ok",
            member["name"],
            member["period"],
            len(member["content"]),
        )
        for volume in volumes
        for member in volume["members"] or []
    ]
    assert_same_rows(result_of(deliveries.list_archive_members), corrupt + entries)


def test_read_archives(result_of, volumes):
    expected = [
        (*member["order"], row_number, member["period"], *row.values())
        for volume in volumes
        for member in volume["members"] or []
        if (member["period"] or 0) >= 202110
        for row_number, row in enumerate(plain.raw_records(member["content"]), start=1)
    ]
    assert_same_rows(result_of(deliveries.read_archives), expected)


def test_extract_archive_links(result_of, pages):
    expected = [
        (page["page_id"], i, *link)
        for page in pages
        for i, link in enumerate(page["links"], start=1)
    ]
    assert_same_rows(result_of(deliveries.extract_archive_links), expected)


def test_select_archive(result_of, pages):
    expected = [
        (page["page_id"], period, *plain.select_archive_link(page["links"], period))
        for page in pages
        for period in (
            add_months(int(f"{page['fetched_at']:%Y%m}"), -months_back)
            for months_back in range(12)
        )
    ]
    assert_same_rows(result_of(deliveries.select_archive), expected)


def test_latest_archive(result_of, pages):
    expected = []
    for page in pages:
        for year in {year for _, year in page["links"]}:
            hrefs = sorted(
                (href for href, link_year in page["links"] if link_year == year),
                key=lambda href: href[-14:],
            )
            selection = ("chosen", hrefs[-1]) if len(hrefs) <= 2 else ("error", None)
            expected.append((page["page_id"], year, len(hrefs), *selection))
    assert_same_rows(result_of(deliveries.latest_archive), expected)


def test_discover_updates(result_of, landed, pages, volumes):
    expected = []
    for watermark in period_range(202109, 202212):
        n_landed = sum(file["period"] > watermark for file in landed)
        status, url, pending = find_archive(pages, volumes, watermark)
        portal_source = (
            "portal",
            status,
            url,
            None if status == "ERROR" else len(pending),
        )
        source = ("local", "OK", None, n_landed) if n_landed else portal_source
        expected.append((watermark, add_months(watermark, 1), *source))
    assert_same_rows(result_of(deliveries.discover_updates), expected)


def test_initial_load(result_of, landed, lookups):
    period = min(file["period"] for file in landed)
    contents = [file["content"] for file in landed if file["period"] == period]
    raw_rows = [
        row for content in contents for row in plain.raw_records(content, by_name=True)
    ]
    valid_rows = plain.encode_valid_records(raw_rows, period, lookups, INITIAL)
    expected = [
        (*record.values(), FIRST_START, OPEN_END, None, None) for record in valid_rows
    ]
    assert_same_rows(result_of(loads.initial_load), expected)


def test_incremental_load_and_step_audit(
    result_of, versions, landed, lookups, watermark
):
    existing_ids = {row["cd_log_proceso"] for row in versions} | {None}
    period_counts, failed_period = load_files(
        versions, [file for file in landed if file["period"] > watermark], lookups
    )
    assert_same_rows(result_of(loads.incremental_load), versions)

    expected = [(failed_period, 1, "read", "ERROR", None)] if failed_period else []
    for period, (n_read, n_valid, n_inserted, n_updated) in period_counts.items():
        counts = {
            "read": n_read,
            "clean": n_read,
            "filter": n_valid,
            "encode": n_valid,
            "diff": n_inserted + n_updated,
        }
        counts |= {"insert": n_inserted, "update": n_updated, "end": None}
        expected += [
            (period, step_num, step, "OK", counts[step])
            for step_num, step in enumerate(counts, start=1)
        ]
    assert_same_rows(
        result_of(loads.step_audit).drop_columns("cd_log_proceso"), expected
    )
    audited_loads = {
        (row["period"], row["cd_log_proceso"])
        for row in records(result_of(loads.step_audit))
    }
    assert (
        len(audited_loads)
        == len(dict(audited_loads))
        == len(set(dict(audited_loads).values()) - existing_ids)
    )
    new_versions = (
        row for row in versions if row["cd_log_proceso"] not in existing_ids
    )
    assert {
        (row["cd_periodo_proceso"], row["cd_log_proceso"]) for row in new_versions
    } <= audited_loads


def test_audit_load_attempts(result_of, data_dir, versions, lookups, watermark):
    rows = sorted(read_table(data_dir, "snapshot_rows"), key=lambda row: row["row_id"])
    period = min(row["period"] for row in rows if row["period"] > watermark)
    last_load_id = max(row["cd_log_proceso"] or 0 for row in versions)
    raw_rows = [row for row in rows if row["period"] == period]
    valid_rows = plain.encode_valid_records(raw_rows, period, lookups)
    n_inserted, n_updated = plain.merge_period(versions, valid_rows, period, 0)
    step_names = [
        "read",
        "clean",
        "filter",
        "encode",
        "diff",
        "insert",
        "update",
        "end",
    ]
    ok_steps = [
        ("OK", n)
        for n in [len(raw_rows)] * 2
        + [len(valid_rows)] * 2
        + [n_inserted + n_updated, n_inserted, n_updated, None]
    ]
    attempts = {
        1: [*ok_steps[:3], ("ERROR", None)],
        2: [*ok_steps[:6], (None, None)],
        3: ok_steps,
    }
    expected = [
        (
            attempt,
            last_load_id + attempt,
            index + 1,
            step_names[index],
            period,
            *outcome,
        )
        for attempt, outcomes in attempts.items()
        for index, outcome in enumerate(outcomes)
    ]
    audit = result_of(loads.audit_load_attempts)
    assert_same_rows(audit.drop_columns(["started_at", "ended_at"]), expected)
    steps = sorted(records(audit), key=lambda row: (row["attempt"], row["step_num"]))
    assert all(
        (row["ended_at"] is None) == (row["step_status"] is None) for row in steps
    )
    timestamps = [
        ts for row in steps for ts in (row["started_at"], row["ended_at"]) if ts
    ]
    assert all(earlier < later for earlier, later in pairwise(timestamps))


def test_database_bootstrap_and_update(result_of, landed, lookups):
    period = min(file["period"] for file in landed)
    raw_rows = [
        row
        for f in landed
        if f["period"] == period
        for row in plain.raw_records(f["content"], by_name=True)
    ]
    scd_metadata = dict(
        zip(
            REGISTRY.history_columns[-4:],
            [FIRST_START, OPEN_END, None, None],
            strict=True,
        )
    )
    versions = [
        record | scd_metadata
        for record in plain.encode_valid_records(raw_rows, period, lookups, INITIAL)
    ]
    load_files(versions, [file for file in landed if file["period"] > period], lookups)
    assert_same_rows(result_of(loads.database_bootstrap_and_update), versions)


def test_recode_unknown_labels(result_of, data_dir, versions, lookups, watermark):
    additions = read_table(data_dir, "label_additions")
    rows = sorted(
        read_table(data_dir, "snapshot_rows"),
        key=lambda row: (row["period"], row["row_id"]),
    )
    loaded = (
        row
        for row in rows
        if row["period"] <= watermark
        and plain.encode_valid_records([row], row["period"], lookups)
    )
    sources = {
        (clean := plain.clean_record(row, row["period"]))["nu_cuit"]: (
            row["period"],
            clean,
        )
        for row in loaded
    }
    n_recoded = 0
    for row, field in product(versions, REGISTRY.labels):
        period, source = sources.get(row["nu_cuit"], (-1, None))
        if (row["fh_fin_registro"], row[field.stored]) == (OPEN_END, -1) and period >= (
            row["cd_periodo_proceso"] or 0
        ):
            label, column = source[field.stored], field.lookup.replace("look_", "cd_")
            codes = [
                entry[column]
                for entry in additions
                if entry["label"] == label and entry[column] is not None
            ]
            if (
                codes
                and label is not None
                and all(entry["label"] != label for entry in lookups[field.lookup])
            ):
                row[field.stored], n_recoded = max(codes), n_recoded + 1
    assert n_recoded
    assert_same_rows(result_of(loads.recode_unknown_labels), versions)


def test_verify_history_against_archives(
    result_of, versions, volumes, lookups, watermark
):
    archived = {}
    versions_by_key = defaultdict(list)
    expected = []
    for member in sorted(
        (m for volume in volumes for m in volume["members"] or []),
        key=lambda m: m["order"],
    ):
        if (period := member["period"]) and period <= watermark:
            valid_rows = plain.encode_valid_records(
                plain.raw_records(member["content"]), period, lookups
            )
            archived |= {(period, record["nu_cuit"]): record for record in valid_rows}
    for row in versions:
        versions_by_key[row["nu_cuit"]].append(row)
    for (period, key), record in archived.items():
        as_of = date(period // 100, period % 100, 1)
        active = (
            row
            for row in versions_by_key[key]
            if row["fh_inicio_registro"] <= as_of <= row["fh_fin_registro"]
        )
        matches = [record.items() <= row.items() for row in active]
        status = {(): "missing", (False,): "differs", (True,): "ok"}.get(
            tuple(set(matches)), "conflicting"
        )
        expected.append((period, key, len(matches), sum(matches), status))
    assert_same_rows(result_of(history.verify_history_against_archives), expected)


def test_detect_address_changes(result_of, data_dir, versions):
    entries = sorted(
        read_table(data_dir, "address_abbreviations"),
        key=lambda entry: entry["abbreviation_id"],
    )
    expansions = {entry["short_form"]: entry["full_form"] for entry in entries}

    def normalize(text):
        unaccented = regex.sub(
            r"\p{M}", "", unicodedata.normalize("NFD", (text or "").lower())
        )
        words = regex.findall(r"[\p{L}0-9]+", unaccented)
        return " ".join(expansions.get(word, word) for word in words) or None

    def extract_address(row, role):
        province = row[f"cd_provincia_dom_{role}"]
        number = row[f"nu_calle_dom_{role}"] or 0
        names = (
            normalize(row[f"nb_{name}_dom_{role}"]) for name in ("localidad", "calle")
        )
        return (
            None if province == -1 else province,
            *names,
            number if number > 0 else None,
        )

    def values_differ(a, b):
        if isinstance(a, str) and isinstance(b, str) and min(len(a), len(b)) > 5:
            return (
                regex.sub("[^0-9]", "", a) != regex.sub("[^0-9]", "", b)
                or plain.edit_distance(a, b, 1) > 1
            )
        return None not in (a, b) and a != b

    transitions = defaultdict(lambda: (set(), set()))
    expected = []
    for row, role in product(
        versions + read_table(data_dir, "retyped_history"), ADDRESS_ROLES
    ):
        if row["fh_inicio_registro"] <= row["fh_fin_registro"]:
            transitions[row["nu_cuit"], row["fh_fin_registro"] + timedelta(1), role][
                0
            ].add(extract_address(row, role))
            transitions[row["nu_cuit"], row["fh_inicio_registro"], role][1].add(
                extract_address(row, role)
            )
    for transition_key, address_sets in transitions.items():
        comparisons = (
            (list(map(values_differ, old, new)), *old, *new)
            for old, new in product(*address_sets)
        )
        if changes := [
            (diff_flags.index(True), *fields)
            for diff_flags, *fields in comparisons
            if any(diff_flags)
        ]:
            scope, *fields = min(
                changes,
                key=lambda change: [(value is not None, value) for value in change],
            )
            expected.append(
                (
                    *transition_key,
                    ["province", "locality", "street", "number"][scope],
                    *fields,
                )
            )
    assert_same_rows(result_of(history.real_moves), expected)


def test_archive_refresh_load(result_of, versions, pages, volumes, lookups, watermark):
    load_files(versions, find_archive(pages, volumes, watermark)[2], lookups)
    assert_same_rows(result_of(loads.archive_refresh_load), versions)


def build_run_summary(run_no, watermark, url, status, period_counts, failed_period):
    new_watermark = (
        add_months(failed_period, -1)
        if failed_period
        else max(period_counts, default=watermark)
    )
    totals = (
        sum(counts[index] for counts in period_counts.values()) for index in (2, 3)
    )
    return (run_no, watermark, url, status, failed_period, new_watermark, *totals)


def test_monthly_update(result_of, versions, landed, lookups, watermark):
    period_counts, failed_period = load_files(
        versions, [file for file in landed if file["period"] > watermark], lookups
    )
    assert_same_rows(
        result_of(loads.monthly_update),
        [build_run_summary(1, watermark, None, "OK", period_counts, failed_period)],
    )


def test_scheduled_refresh_runs(
    result_of, versions, pages, volumes, lookups, watermark
):
    expected = []
    period_counts = True
    failed_period = None
    while period_counts and not failed_period:
        status, url, pending = find_archive(pages, volumes, watermark)
        period_counts, failed_period = load_files(versions, pending, lookups)
        expected.append(
            build_run_summary(
                len(expected) + 1, watermark, url, status, period_counts, failed_period
            )
        )
        watermark = max(period_counts, default=watermark)
    assert_same_rows(result_of(loads.scheduled_refresh_runs), expected)


def test_run_report(result_of, duck, data_dir, versions, lookups, watermark):
    rows = sorted(read_table(data_dir, "snapshot_rows"), key=lambda row: row["row_id"])
    null_rates = defaultdict(dict)
    unknown_labels = defaultdict(lambda: {field.raw: [] for field in REGISTRY.labels})
    for period, column, _, _, rate in duck.sql(snapshots_sql.NULL_PROFILE).fetchall():
        null_rates[period][column] = rate
    for period, column, label, _, _ in sorted(
        duck.sql(snapshots_sql.UNKNOWN_LABELS).fetchall()
    ):
        unknown_labels[period][column].append(label)
    invalid_rates = dict(
        duck.sql(
            f"SELECT period, invalid_rate FROM ({snapshots_sql.TAX_ID_AUDIT})"
        ).fetchall()
    )

    reports = {row.pop("period"): row for row in records(result_of(loads.run_report))}
    assert set(reports) == {row["period"] for row in rows if row["period"] > watermark}
    for period, actual in sorted(reports.items()):
        raw_rows = [row for row in rows if row["period"] == period]
        valid_rows = plain.encode_valid_records(raw_rows, period, lookups)
        n_inserted, n_updated = plain.merge_period(versions, valid_rows, period, 0)
        counts = {
            "registros_validos": len(valid_rows),
            "registros_a_actualizar": n_inserted + n_updated,
            "registros_insertados": n_inserted,
            "registros_updateados": n_updated,
        }
        read_stats = {"registros_iniciales": len(raw_rows)}
        rate = {"p_cuits_invalidos": invalid_rates[period]}
        assert json.loads(actual.pop("report")) == counts | {
            "inicio": read_stats | {"load_status": "OK"},
            "resumen": rate | {"nulos": null_rates[period], "load_status": "OK"},
            "valores_no_registrados": unknown_labels[period],
            "load_status": "OK",
            "fin_proceso_archivo": "OK",
        }
        assert actual == read_stats | counts | rate | {
            "n_unknown_labels": sum(map(len, unknown_labels[period].values()))
        }


def test_suggest_label_codes(result_of, duck, lookups):
    lookup_by_column = {field.raw: field.lookup for field in REGISTRY.labels}
    totals = Counter()
    for _, column, label, n_rows, _ in duck.sql(
        snapshots_sql.UNKNOWN_LABELS
    ).fetchall():
        totals[lookup_by_column[column], label] += n_rows
    expected = []
    for (lookup, label), total in totals.items():
        entries = [entry for entry in lookups[lookup] if entry["label"] is not None]
        distance, neg_code, nearest = min(
            (
                plain.edit_distance(label, entry["label"], 2),
                -entry["code"],
                entry["label"],
            )
            for entry in entries
        )
        expected.append(
            (
                lookup,
                label,
                total,
                *((-neg_code, nearest, distance) if distance <= 2 else [None] * 3),
            )
        )
    assert_same_rows(result_of(snapshots.suggest_label_codes), expected)


def test_similar_company_names(result_of, versions):
    companies_by_date = defaultdict(set)
    min_distances = {}
    for row in versions:
        if row["fh_fin_registro"] == OPEN_END and row["nb_razon_social"]:
            companies_by_date[row["fh_contrato_social"]].add(
                (row["nu_cuit"], row["nb_razon_social"])
            )
    for companies in companies_by_date.values():
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(companies), 2):
            if id_a != id_b and (
                distance := plain.edit_distance(name_a, name_b, 2)
            ) < min_distances.get((id_a, id_b), 3):
                min_distances[id_a, id_b] = distance
    assert_same_rows(
        result_of(history.similar_company_names),
        [(*pair, dist) for pair, dist in min_distances.items()],
    )


def extract_valid_addresses(versions):
    fields = ("cd_provincia", "nb_localidad", "nb_calle", "nu_calle")
    pairs = {
        (row["nu_cuit"], tuple(row[f"{field}_dom_{role}"] for field in fields))
        for row in versions
        for role in ADDRESS_ROLES
    }
    return {
        (key, address)
        for key, address in pairs
        if address[0] != -1 and all(address[1:]) and address[3] > 0
    }


def test_linked_company_groups(result_of, versions):
    current = [row for row in versions if row["fh_fin_registro"] == OPEN_END]
    groups = plain.groups(
        extract_valid_addresses(current)
        | {(row["nu_cuit"], row["nu_cuit"]) for row in current}
    )
    expected = [(key, min(group), len(group)) for group in groups for key in group]
    assert_same_rows(result_of(history.linked_company_groups), expected)


def test_address_link_distance(result_of, versions):
    memberships = extract_valid_addresses(versions)
    company_counts = Counter(address for _, address in memberships)
    hops = plain.hops(
        memberships,
        {min(company_counts, key=lambda address: (-company_counts[address], address))},
    )
    expected = {(row["nu_cuit"], hops.get(row["nu_cuit"])) for row in versions}
    assert_same_rows(result_of(history.address_link_distance), expected)
