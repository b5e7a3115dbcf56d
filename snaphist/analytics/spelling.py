"""Standardize street and locality names so that spelling variants are not mistaken for address changes.

Rule-based normalization first removes accents and punctuation and expands abbreviations. Typo corrections
are then learned from the registry itself, by finding rare spellings one edit away from a common one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    greatest,
    length,
    lit,
    max_by,
    split,
    struct,
    transform,
    try_element_at,
)

from snaphist.functions.columns import literal_map
from snaphist.functions.text import extract_digits, fold_text
from snaphist.operators.partitioning import attach
from snaphist.operators.similarity import find_similar_pairs
from snaphist.registry import ADDRESS_ROLES
from snaphist.session import run_concurrently
from snaphist.storage.scratch import materialize

# Words in Spanish place names, mapped to their abbreviations and variant spellings.
ABBREVIATIONS = {
    "almirante": ("alte",),
    "avenida": ("av", "avd", "avda"),
    "barrio": ("bº",),
    "bulevar": ("bv", "bvar", "blvd", "boulevard", "bulevard"),
    "colonia": ("col", "cnia"),
    "coronel": ("cnel",),
    "diagonal": ("diag",),
    "doctor": ("dr",),
    "general": ("gral",),
    "gobernador": ("gdor",),
    "ingeniero": ("ing",),
    "pasaje": ("pje", "psje"),
    "presidente": ("pte",),
    "puerto": ("pto",),
    "santa": ("sta",),
    "santo": ("sto",),
    "teniente": ("tte",),
    "villa": ("vla",),
}

# A spelling is treated as a typo only if another is used by at least this many times as many companies.
# A postal code rarely has two localities with near-identical names, but a locality may well have such streets.
LOCALITY_DOMINANCE = 2
STREET_DOMINANCE = 5


def normalize_place_name(name: Column) -> Column:
    """Remove accents and punctuation from a place name and expand its abbreviations."""
    abbreviation_map = literal_map(
        {
            variant: word
            for word, variants in ABBREVIATIONS.items()
            for variant in variants
        },
        "string",
    )
    tokens = split(fold_text(name), " ")
    return array_join(
        transform(
            tokens,
            lambda token: coalesce(try_element_at(abbreviation_map, token), token),
        ),
        " ",
    )


def learn_spelling_corrections(
    occurrences: DataFrame, dominance: int, min_length: int = 5
) -> DataFrame:
    """Build a (spelling, standard) lookup with one row per spelling from (company, area, spelling) rows.

    A normalized form is corrected to a target that is one edit away, has the same digits, and has at least
    `dominance` times as many companies in one area as the form has across all areas. The correction then
    applies everywhere, so a company with a mistyped area still gets the same standard name. Forms shorter
    than `min_length` are not corrected: "sol" and "sal" are one edit apart but are different words.
    """
    spellings = (
        occurrences.dropna(subset=["spelling"])
        .groupBy("area", "spelling")
        .agg(greatest(count_distinct("company"), lit(1)).alias("n"))
    )
    spellings = materialize(
        spellings.withColumn("form", normalize_place_name(col("spelling"))), "spellings"
    )
    candidates = spellings.filter(
        col("area").isNotNull() & (length("form") >= min_length)
    )
    similar_pairs = (
        find_similar_pairs(candidates, ["area"], "form", max_edits=1)
        .filter(extract_digits(col("text_a")) == extract_digits(col("text_b")))
        .selectExpr(
            "area", "stack(2, text_a, text_b, text_b, text_a) AS (form, target)"
        )
    )
    area_counts = candidates.groupBy("area", col("form").alias("target")).agg(
        F.sum("n").alias("n_target")
    )
    global_counts = candidates.groupBy("form").agg(F.sum("n").alias("n_form"))
    corrections = materialize(
        similar_pairs.join(area_counts, ["area", "target"])
        .join(global_counts, "form")
        .filter(col("n_target") >= dominance * col("n_form"))
        .groupBy("form")
        .agg(max_by("target", struct("n_target", "target")).alias("target")),
        "corrections",
    )
    terminal_corrections = corrections.join(
        corrections.select(col("form").alias("target")), "target", "left_anti"
    )
    normalized_forms = spellings.select("spelling", "form").distinct()
    return normalized_forms.join(terminal_corrections, "form", "left").selectExpr(
        "spelling", "coalesce(target, form) AS standard"
    )


def standardize_addresses(cleaned: DataFrame) -> DataFrame:
    """Unpivot both addresses of each cleaned row and add `standard_locality` and `standard_street`."""
    role_exprs = (
        f"'{role}', dom_{role}_cp, dom_{role}_localidad, dom_{role}_calle"
        for role in ADDRESS_ROLES
    )
    stack_expr = f"stack({len(ADDRESS_ROLES)}, {', '.join(role_exprs)}) AS (role, postal_code, locality, street)"
    addresses = materialize(
        cleaned.selectExpr("row_id", "period", "cuit AS nu_cuit", stack_expr),
        "addresses",
    )

    def build_spelling_lookup(
        name_col: str, area_col: str, dominance: int, min_length: int = 5
    ) -> DataFrame:
        occurrences = addresses.select("nu_cuit", area_col, name_col).toDF(
            "company", "area", "spelling"
        )
        return learn_spelling_corrections(occurrences, dominance).toDF(
            name_col, f"standard_{name_col}"
        )

    locality_lookup, street_lookup = run_concurrently(
        cleaned.sparkSession,
        lambda: build_spelling_lookup("locality", "postal_code", LOCALITY_DOMINANCE),
        lambda: build_spelling_lookup("street", "locality", STREET_DOMINANCE),
    )
    return attach(
        attach(addresses, locality_lookup, ["locality"]), street_lookup, ["street"]
    )
