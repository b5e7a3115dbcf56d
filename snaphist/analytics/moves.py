"""Detect address changes, ignoring differences in spelling and formatting."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from snaphist.functions.columns import prevent_pushdown, literal_map
from snaphist.functions.text import normalize_nfd, extract_digits
from snaphist.operators.lookups import INLINE_LIMIT
from snaphist.operators.partitioning import (
    TILE_ROWS,
    attach,
    broadcast_if_small,
    tiled_join,
)
from snaphist.operators.successions import get_transition_sides, get_version_transitions
from snaphist.registry import ADDRESS_ROLES, REGISTRY
from snaphist.spec import UNKNOWN_CODE
from snaphist.storage.scratch import materialize

# Address fields from coarsest to finest, and the subset entered as free text.
PARTS = ("province", "locality", "street", "number")
_TYPED_PARTS = ("locality", "street")

_SIDES = ("old", "new")
_DAY = (REGISTRY.key, "changed_on")
_CHANGE = (*_DAY, "address")
_PART_CHANGE = (*_CHANGE, "part")


def detect_address_changes(
    history: DataFrame, abbreviations: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per key, date and role whose address differs from the version that ended the day before.

    Names are normalized as in `standard_names` before comparison. Two names longer than five characters also
    match if they have the same digits and are one edit apart. Unknown fields are returned as null and never
    count as a change. `scope` is the coarsest field that changed. If a date has several rows, the minimum
    (old, new) pair with that scope is returned.

    Almost all transitions are one-to-one and are compared within a single row. The history is read again
    only for the remaining transitions, to compare the distinct values of each field.
    """
    transitions = materialize(
        get_version_transitions(history, REGISTRY, _addresses_by_role()).filter(
            "NOT (is_plain AND old = new)"
        ),
        "days",
    )
    changes = _detect_one_to_one_changes(transitions.filter("is_plain"), abbreviations)
    multi_version_days = materialize(
        transitions.filter("NOT is_plain").select(*_DAY), "crowded-days"
    )
    if not multi_version_days.isEmpty():
        changes = changes.unionByName(
            _detect_changes_by_field(
                history, multi_version_days, abbreviations, tile_rows
            )
        )
    address_cols = (
        col(side)[field].alias(f"{side}_{field}")
        for side, field in product(_SIDES, PARTS)
    )
    return changes.select(
        *_CHANGE, lit(list(PARTS))[col("part")].alias("scope"), *address_cols
    )


def standard_names(names: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Return (name, standard) for each distinct `name` with at least one token (a run of letters and ASCII digits).

    In `standard`, tokens are lowercased and stripped of accents. Each abbreviation is expanded once, using
    its entry with the highest `abbreviation_id`.
    """
    tokens = posexplode(_tokenize_name(col("name"))).alias("place", "short_form")
    expanded = attach(
        names.distinct().select("name", tokens),
        _build_abbreviation_lookup(abbreviations),
        ["short_form"],
    )
    ordered_tokens = sort_array(
        collect_list(struct("place", coalesce("full_form", "short_form").alias("word")))
    )
    return expanded.groupBy("name").agg(
        _join_words(ordered_tokens["word"]).alias("standard")
    )


def _detect_one_to_one_changes(days: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Detect changes in transitions with one `old` and one `new` address per role.

    `part` is the index of the coarsest field that changed.
    """
    candidates = days.select(*_DAY, _explode_address_roles(*_SIDES)).filter(
        "old != new"
    )
    changed_field_indexes = (
        when(
            _field_differs(
                lit(index), *(col(side)[field].cast("string") for side in _SIDES)
            ),
            index,
        )
        for index, field in enumerate(PARTS)
    )
    compared = _standardize_address_columns(
        candidates, _SIDES, abbreviations
    ).withColumn("part", coalesce(*changed_field_indexes))
    return compared.filter("part IS NOT NULL")


def _detect_changes_by_field(
    history: DataFrame, days: DataFrame, abbreviations: DataFrame, tile_rows: int
) -> DataFrame:
    """Detect changes for the given keys and dates, allowing any number of old and new addresses.

    Each field's new values are first compared only with its value in the minimum old address, which resolves
    most dates. The rest use a tiled join to avoid skew from keys with many versions on the same date.
    """
    field_values = materialize(
        _explode_address_fields(history, days, abbreviations), "address-parts"
    )
    old_values, new_values = (
        field_values.filter(col("side") == side).selectExpr(
            *_PART_CHANGE, f"value AS {side}_value", f"parts AS {side}"
        )
        for side in _SIDES
    )
    min_old = old_values.groupBy(*_PART_CHANGE).agg(
        F.min("old").alias("old"),
        min_by("old_value", "old").alias("old_value"),
        count("*").alias("n_old"),
    )
    is_changed = _field_differs(col("part"), col("old_value"), col("new_value"))
    min_change = F.min(when(is_changed, struct("part", *_SIDES))).alias("move")
    first_pass = materialize(
        attach(new_values, min_old, _PART_CHANGE, "inner")
        .groupBy(*_PART_CHANGE, "n_old")
        .agg(min_change),
        "moves",
    )
    changes, unresolved = first_pass.drop("n_old"), first_pass.filter(
        "move IS NULL AND n_old > 1"
    ).select(*_PART_CHANGE)
    if not unresolved.isEmpty():
        unresolved = materialize(unresolved, "unsettled-parts")
        sides = (
            attach(side, unresolved, _PART_CHANGE, "left_semi")
            for side in (old_values, new_values)
        )
        changes = changes.unionByName(
            tiled_join(*sides, _PART_CHANGE, tile_rows)
            .groupBy(*_PART_CHANGE)
            .agg(min_change)
        )
    return (
        changes.filter("move IS NOT NULL")
        .groupBy(*_CHANGE)
        .agg(F.min("move").alias("move"))
        .select(*_CHANGE, "move.*")
    )


def _explode_address_fields(
    history: DataFrame, days: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Return each distinct non-null `value` per field (`part`) and `side` of the transitions in `days`.

    `parts` holds the minimum address that has that value.
    """
    transition_keys = broadcast_if_small(days)
    old_addresses, new_addresses = (
        attach(versions, transition_keys, _DAY, "left_semi")
        .select(*_DAY, lit(side).alias("side"), _explode_address_roles(side))
        .withColumnRenamed(side, "parts")
        for side, versions in get_transition_sides(
            history, REGISTRY, _addresses_by_role()
        ).items()
    )
    standardized = _standardize_address_columns(
        materialize(old_addresses.union(new_addresses), "addresses"),
        ["parts"],
        abbreviations,
    )
    exploded_fields = posexplode(
        array(*(col("parts")[field].cast("string") for field in PARTS))
    ).alias("part", "value")
    field_values = standardized.select(
        *_CHANGE, "side", "parts", exploded_fields
    ).filter("value IS NOT NULL")
    return field_values.groupBy(*_PART_CHANGE, "side", "value").agg(
        F.min("parts").alias("parts")
    )


def _standardize_address_columns(
    rows: DataFrame, columns: Sequence[str], abbreviations: DataFrame
) -> DataFrame:
    """Apply the `standard_names` normalization to each address struct in `columns`.

    A small abbreviation lookup is inlined as a literal map to avoid a shuffle. A large one is joined.
    """
    lookup_rows = _build_abbreviation_lookup(abbreviations).take(INLINE_LIMIT + 1)
    if len(lookup_rows) <= INLINE_LIMIT:
        abbreviation_map = literal_map(dict(lookup_rows), "string")
        standardized = struct(
            *(
                _standardize_address(col(column), abbreviation_map).alias(column)
                for column in columns
            )
        )
        other_cols = [name for name in rows.columns if name not in columns]
        return rows.select(
            *other_cols, prevent_pushdown(standardized).alias("standard")
        ).select(*other_cols, "standard.*")
    text_fields = list(product(columns, _TYPED_PARTS))
    names = rows.select(
        explode(array(*(col(column)[field] for column, field in text_fields))).alias(
            "name"
        )
    )
    name_lookup = materialize(standard_names(names, abbreviations), "standard-names")
    for column, field in text_fields:
        joined = attach(
            rows.withColumn("name", col(column)[field]), name_lookup, ["name"]
        )
        rows = joined.withColumn(
            column, col(column).withField(field, col("standard"))
        ).drop("name", "standard")
    return rows


def _standardize_address(address: Column, abbreviation_map: Column) -> Column:
    def expand_abbreviation(token: Column) -> Column:
        return coalesce(try_element_at(abbreviation_map, token), token)

    names = {
        field: _join_words(
            transform(_tokenize_name(address[field]), expand_abbreviation)
        )
        for field in _TYPED_PARTS
    }
    return struct(*(names.get(field, address[field]).alias(field) for field in PARTS))


def _build_abbreviation_lookup(abbreviations: DataFrame) -> DataFrame:
    return (
        abbreviations.groupBy("short_form")
        .agg(max_by("full_form", "abbreviation_id").alias("full_form"))
        .dropna()
    )


def _tokenize_name(name: Column) -> Column:
    normalized = regexp_replace(normalize_nfd(lower(name)), r"\p{M}+", "")
    return regexp_extract_all(normalized, lit(r"[\p{L}0-9]+"), 0)


def _join_words(words: Column) -> Column:
    return nullif(array_join(words, " "), lit(""))


def _addresses_by_role() -> Column:
    return struct(*(_address_struct(role).alias(role) for role in ADDRESS_ROLES))


def _address_struct(role: str) -> Column:
    return expr(
        f"struct(nullif(cd_provincia_dom_{role}, {UNKNOWN_CODE}) AS province, "
        f"nb_localidad_dom_{role} AS locality, nb_calle_dom_{role} AS street, "
        f"if(nu_calle_dom_{role} > 0, nu_calle_dom_{role}, NULL) AS number)"
    )


def _explode_address_roles(*sides: str) -> Column:
    """Explode `_addresses_by_role` structs into one row per role, with the role name in `address`."""
    role_structs = (
        struct(
            lit(role).alias("address"), *(col(side)[role].alias(side) for side in sides)
        )
        for role in ADDRESS_ROLES
    )
    return inline(array(*role_structs))


def _field_differs(field_index: Column, old: Column, new: Column) -> Column:
    is_typo = (
        field_index.isin([PARTS.index(field) for field in _TYPED_PARTS])
        & (least(length(old), length(new)) > 5)
        & (levenshtein(old, new, 1) == 1)
        & (extract_digits(old) == extract_digits(new))
    )
    return (old != new) & ~is_typo
