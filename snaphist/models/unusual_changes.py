"""Detect anomalous changes between versions.

A change's type is the combination of column groups that it modifies. Some combinations are routine,
such as a new address with a new address status. Others, such as a new name, legal form and address at
once, usually mean that a record was overwritten with another company's. The frequency of each type is
learned from the history itself.
"""

from collections.abc import Iterable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    max_by,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from snaphist.functions.columns import count_differences, struct_of
from snaphist.operators.partitioning import TILE_ROWS, attach, tiled_join
from snaphist.operators.successions import get_transition_sides, get_version_transitions
from snaphist.registry import PLACEHOLDER_ID, REGISTRY
from snaphist.session import create_small_df
from snaphist.storage.scratch import materialize

# The rarest change types are flagged, up to this cumulative share of all changes.
FLAGGED_SHARE = 0.01

_ADDRESS_PARTS = (
    "cd_provincia",
    "nb_localidad",
    "cd_postal",
    "nb_calle",
    "nu_calle",
    "tx_piso",
    "tx_depto",
)

# The last-update date is excluded because it is updated with every change.
COLUMN_GROUPS = {
    "name": ["nb_razon_social"],
    "legal_form": ["cd_tipo_societario"],
    "incorporation_date": ["fh_contrato_social"],
    "tax_address": [f"{part}_dom_fiscal" for part in _ADDRESS_PARTS],
    "legal_address": [f"{part}_dom_legal" for part in _ADDRESS_PARTS],
    "address_status": ["cd_estado_dom_fiscal", "cd_estado_dom_legal"],
}


def flag_unusual_changes(
    history: DataFrame, flagged_share: float = FLAGGED_SHARE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Score changes by rarity, returning one row per key and change date.

    Each row has the changed column groups (`aspects`), their surprisal in bits (`surprise`) and `is_unusual`.

    When several distinct rows end or start on the same date, all old/new pairs are compared and the
    rarest change type is reported. The placeholder ID refers to a different company every month, so
    its changes are scored but excluded from the frequency counts.
    """
    keys = [REGISTRY.key, "changed_on"]
    mask = _change_type_bitmask(
        count_differences("old", "new", columns) > 0
        for columns in COLUMN_GROUPS.values()
    )
    dates = get_version_transitions(history, REGISTRY).select(
        *keys, when(col("is_plain"), mask).alias("kind")
    )
    dates = materialize(dates, "change-kinds")
    changes = dates.filter("kind IS NOT NULL")
    ambiguous = dates.filter("kind IS NULL").drop("kind")
    if not ambiguous.isEmpty():
        changes = changes.unionByName(
            materialize(
                _distinct_change_types(history, ambiguous, tile_rows), "change-kinds"
            )
        )
    counts = dict(
        changes.filter(col(REGISTRY.key) != PLACEHOLDER_ID)
        .groupBy("kind")
        .count()
        .collect()
    )
    schema = (
        "kind int, aspects string, n_alike bigint, surprise double, is_unusual boolean"
    )
    scores = create_small_df(
        history.sparkSession, _score_change_types(counts, flagged_share), schema
    )
    rarest = max_by(
        struct_of(scores.columns[1:]), expr("struct(surprise, bit_count(kind), kind)")
    ).alias("rarest")
    return (
        changes.join(broadcast(scores), "kind")
        .groupBy(*keys)
        .agg(rarest)
        .select(*keys, "rarest.*")
    )


def _change_type_bitmask(change_flags: Iterable[Column]) -> Column:
    return sum(
        shiftleft(flag.cast("int"), bit) for bit, flag in enumerate(change_flags)
    )


def _distinct_change_types(
    history: DataFrame, dates: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the distinct change types for the given keys and dates. Column groups are hashed before the join."""
    hashes = struct(
        *(
            xxhash64(to_json(struct_of(columns))).alias(name)
            for name, columns in COLUMN_GROUPS.items()
        )
    )
    old_df, new_df = (
        materialize(
            attach(side_df, dates, dates.columns, "left_semi").distinct(), "aspects"
        )
        for side_df in get_transition_sides(history, REGISTRY, hashes).values()
    )
    mask = _change_type_bitmask(
        col("old")[name] != col("new")[name] for name in COLUMN_GROUPS
    )
    return (
        tiled_join(old_df, new_df, dates.columns, tile_rows)
        .select(*dates.columns, mask.alias("kind"))
        .distinct()
    )


def _score_change_types(counts: dict[int, int], flagged_share: float) -> list[tuple]:
    """Return a scored row for each of the 64 possible change types, including unobserved ones."""
    total = sum(counts.values())
    n_types = 2 ** len(COLUMN_GROUPS)
    scores = []
    for mask in range(n_types):
        type_count = counts.get(mask, 0)
        changed_groups = (
            "+".join(name for bit, name in enumerate(COLUMN_GROUPS) if mask >> bit & 1)
            or "none"
        )
        surprisal = -log2((type_count + 0.5) / (total + 0.5 * n_types))
        cumulative_count = sum(
            count for count in counts.values() if count <= type_count
        )
        scores.append(
            (
                mask,
                changed_groups,
                type_count,
                surprisal,
                cumulative_count <= flagged_share * total,
            )
        )
    return scores
