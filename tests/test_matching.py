"""Tests for spelling standardization and company entity resolution against known ground truth."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_replace, when

from snaphist.analytics import identity, spelling
from snaphist.operators.cleaning import filter_valid
from snaphist.queries import history, snapshots
from snaphist.queries.common import (
    read_cleaned_rows,
    company_history,
    get_delivered_periods,
)
from snaphist.registry import PLACEHOLDER_ID, REGISTRY
from snaphist.session import create_small_df
from tests.support import assert_same_rows, read_table, records


def test_corrects_rare_misspellings_and_preserves_distinct_similar_names(spark):
    common_names = ["av. general peña", "villa lomas", "ruta 201", "sol"]
    occurrences = [
        (company, "north", name) for name in common_names for company in range(10)
    ]
    occurrences += [(company, "north", "villa limas") for company in range(4)]
    rare_to_standard = {
        "avda. gral. pena": "avenida general pena",
        "avenida generl peña": "avenida general pena",
        "villa lomsa": "villa lomsa",
        "vila lomas": "villa lomas",
        "ruta 202": "ruta 202",
        "sal": "sal",
        "": "",
    }
    occurrences += [(99, "north", name) for name in rare_to_standard for _ in range(20)]
    occurrences += [
        (None, "south", "villa lomaz"),
        (98, None, "vila lomas"),
        (97, "north", None),
    ]
    df = create_small_df(
        spark, occurrences, "company long, area string, spelling string"
    )
    corrections_df = spelling.learn_spelling_corrections(df, dominance=5)
    unchanged = {
        name: name for name in [*common_names[1:], "villa limas", "villa lomaz"]
    }
    assert_same_rows(
        corrections_df,
        (
            rare_to_standard | unchanged | {common_names[0]: "avenida general pena"}
        ).items(),
    )


def test_standardization_preserves_addresses_and_reduces_distinct_spellings(
    spark, data_dir
):
    addresses = records(snapshots.standardize_addresses(spark, data_dir))
    assert len(addresses) == 2 * len(read_table(data_dir, "snapshot_rows"))
    for field in ("locality", "street"):
        spelling_pairs = {
            (address[field], address[f"standard_{field}"]) for address in addresses
        }
        assert (
            len(spelling_pairs)
            == len(dict(spelling_pairs))
            > len(set(dict(spelling_pairs).values()))
        )
        assert all(
            (name is None) == (standard is None) for name, standard in spelling_pairs
        )


def test_address_variants_standardize_to_same_form_as_originals(spark, sample_dir):
    original_df = read_cleaned_rows(spark, sample_dir)
    localities_df = original_df.groupBy("dom_fiscal_localidad", "dom_fiscal_cp").agg(
        F.min("row_id").alias("row_id"), count_distinct("cuit").alias("n_companies")
    )
    sample_df = original_df.join(
        localities_df.dropna().filter("n_companies >= 3").select("row_id"), "row_id"
    )
    # Synthetic variants: double the locality's last letter and use another abbreviation for the street type.
    variants_df = sample_df.filter("length(dom_fiscal_localidad) >= 5").withColumns(
        {
            "row_id": -col("row_id"),
            "dom_fiscal_localidad": regexp_replace(
                "dom_fiscal_localidad", "(.)$", "$1$1"
            ),
            "dom_fiscal_calle": regexp_replace(
                "dom_fiscal_calle", r"^(av\.|avenida) ", "avda "
            ),
        }
    )
    standardized_df = spelling.standardize_addresses(
        original_df.unionByName(variants_df)
    ).filter("role = 'fiscal'")
    addresses = {
        row["row_id"]: (row["standard_locality"], row["standard_street"])
        for row in records(standardized_df)
    }
    matches = [
        addresses[row_id] == addresses[-row_id] for row_id in addresses if row_id < 0
    ]
    assert len(matches) >= 50 and sum(matches) >= 0.95 * len(matches)


def test_records_with_masked_tax_ids_link_to_correct_entities(spark, sample_dir):
    valid_df = filter_valid(read_cleaned_rows(spark, sample_dir))
    is_latest_period = col("period") == max(get_delivered_periods(spark, sample_dir))
    masked_df = valid_df.withColumn(
        "cuit", when(is_latest_period, PLACEHOLDER_ID).otherwise(col("cuit"))
    )
    linked_rows = records(
        identity.link_records(masked_df, company_history(spark, sample_dir))
    )
    by_id = {row["real_id"]: row["entity"] for row in linked_rows if row["real_id"]}
    rows_without_id = (row for row in linked_rows if not row["real_id"])
    by_name = {
        (row["nb_razon_social"], row["fh_contrato_social"]): row["entity"]
        for row in rows_without_id
    }

    labeled = [
        row
        for row in records(valid_df.filter(is_latest_period))
        if row["cuit"] in by_id
    ]
    outcomes = [
        (
            by_name.get((row["razon_social"], row["fh_contrato_social"])),
            by_id[row["cuit"]],
        )
        for row in labeled
    ]
    entities_with_id = set(by_id.values())
    n_correct = sum(predicted == expected for predicted, expected in outcomes)
    n_linked = sum(predicted in entities_with_id for predicted, _ in outcomes)
    assert n_correct >= 0.95 * len(outcomes) and n_correct >= 0.995 * n_linked


def test_records_of_same_company_resolve_to_one_entity(spark):
    def make_record(tax_id, name, year, street, period=202201):
        return (tax_id, name, date(year, 1, 1), "town", street, 1, period)

    id_a, id_b, id_c, id_d, id_e, id_f = (
        30_000_000_010 + offset for offset in range(6)
    )
    cleaned_rows = [
        make_record(PLACEHOLDER_ID, "alfa s.r.l.", 2001, "first", 202110),
        make_record(id_a, "álfa srl", 2001, "second", 202111),
        make_record(id_a, "renamed sa", 2001, "third", 202112),
        make_record(id_a, "", 2001, None),
        make_record(id_b, "transportes beta sa", 2002, "fourth", 202112),
        make_record(id_c, "transportes betta sa", 2002, "fourth"),
        make_record(PLACEHOLDER_ID, "gama", 2003, "fifth", 202112),
        make_record(PLACEHOLDER_ID, "delta", 2003, "fifth"),
        make_record(id_d, "neighbour one", 2004, "office"),
        make_record(id_e, "another tenant", 2004, "office"),
        make_record(30_700_000_000, "neighbour one", 2004, "office"),
        make_record(30_700_000_000, "another tenant", 2004, "office"),
        make_record(id_f, "alfa s.r.l.", 2005, "first"),
        (None, None, None, None, None, None, 202201),
    ]
    shelf_companies = {
        30_500_000_000 + number: f"inversora del sur {number} s.a."
        for number in range(100, 300)
    }
    shelf_companies |= {
        30_600_000_001 + i: f"inversora del sur {letter} s.a."
        for i, letter in enumerate("bdefg")
    }
    numbered_companies = {
        30_700_000_001: "torre del parque 1",
        30_700_000_002: "torre del parque 2",
    }
    cleaned_rows += [
        make_record(*company, 2006, "agent") for company in shelf_companies.items()
    ]
    cleaned_rows += [
        make_record(*company, 2007, "agent") for company in numbered_companies.items()
    ]
    schema = (
        "cuit long, razon_social string, fh_contrato_social date, dom_fiscal_localidad string, "
        "dom_fiscal_calle string, dom_fiscal_numero long, period int"
    )
    linked_df = identity.link_records(
        create_small_df(spark, cleaned_rows, schema),
        create_small_df(spark, [], REGISTRY.history_schema),
    )
    columns = [
        "nu_cuit",
        "nb_razon_social",
        "nb_calle_dom_fiscal",
        "n_tax_ids",
        "n_rows",
        "n_placeholder_rows",
    ]
    expected = [
        (id_a, "renamed sa", "third", 1, 4, 1),
        (id_c, "transportes betta sa", "fourth", 2, 2, 0),
        (None, "delta", "fifth", 0, 2, 2),
        (id_d, "neighbour one", "office", 1, 2, 0),
        (id_e, "another tenant", "office", 1, 2, 0),
        (id_f, "alfa s.r.l.", "first", 1, 1, 0),
        *(
            (*company, "agent", 1, 1, 0)
            for company in (shelf_companies | numbered_companies).items()
        ),
    ]
    assert_same_rows(identity.build_golden_records(linked_df).select(columns), expected)


def test_placeholder_id_and_shared_addresses_do_not_over_merge_entities(
    spark, sample_dir
):
    entities = records(history.resolve_company_entities(spark, sample_dir))
    tax_ids = [entity["nu_cuit"] for entity in entities if entity["nu_cuit"]]
    assert len(tax_ids) == len(set(tax_ids)) and PLACEHOLDER_ID not in tax_ids
    assert 2 <= max(entity["n_tax_ids"] for entity in entities) <= 4
    assert any(
        entity["n_placeholder_rows"] and entity["nu_cuit"] for entity in entities
    )
