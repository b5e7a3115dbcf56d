"""Analysis of companies that share addresses.

An address consists of the province code, locality, street and street number, exactly as stored.
Only complete addresses, where all four are known, are considered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    row_number,
    struct,
    when,
)

from snaphist.operators.graphs import compute_hop_distances, group_connected_members
from snaphist.operators.partitioning import attach
from snaphist.operators.versions import is_open
from snaphist.registry import ADDRESS_ROLES, REGISTRY
from snaphist.spec import UNKNOWN_CODE
from snaphist.storage.scratch import materialize

_ADDRESS_FIELD_PREFIXES = {
    "province": "cd_provincia",
    "locality": "nb_localidad",
    "street": "nb_calle",
    "number": "nu_calle",
}


def address_columns(role: str) -> list[str]:
    return [f"{prefix}_dom_{role}" for prefix in _ADDRESS_FIELD_PREFIXES.values()]


def is_complete_address(role: str) -> Column:
    province, locality, street, number = address_columns(role)
    return expr(
        f"{province} != {UNKNOWN_CODE} AND {locality} != '' AND {street} != '' AND {number} > 0"
    )


def find_top_shared_addresses(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each province's `top_n` legal addresses by number of current companies (minimum two)."""
    province, *location_cols = address_columns("legal")
    shared_addresses = (
        history.filter(is_open(REGISTRY) & is_complete_address("legal"))
        .groupBy(province, *location_cols)
        .agg(count_distinct(REGISTRY.key).alias("n_companies"))
        .filter("n_companies >= 2")
    )
    position = row_number().over(
        Window.partitionBy(province).orderBy(desc("n_companies"), *location_cols)
    )
    ranked = shared_addresses.select(
        province, position.alias("position"), *location_cols, "n_companies"
    )
    return ranked.filter(col("position") <= top_n)


def group_companies_by_address(history: DataFrame) -> DataFrame:
    """Group current companies into connected components linked by shared tax or legal addresses.

    `group_id` is the lowest company key in the component.
    """
    key = REGISTRY.key
    current = history.filter(is_open(REGISTRY))
    components = group_connected_members(
        _build_address_edges(current)
    ).withColumnRenamed("member", key)
    all_companies = current.select(key).distinct().join(components, key, "left")
    members = materialize(
        all_companies.select(key, coalesce("group", key).alias("group_id")), "groups"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return attach(members, group_sizes, ["group_id"], "inner")


def compute_address_hops(history: DataFrame) -> DataFrame:
    """Compute each company's hop distance from the most used address via past or current shared addresses.

    `hops` is 0 for companies that ever had that address, and null for unreachable companies.
    """
    edges = materialize(_build_address_edges(history).distinct(), "memberships")
    address_counts = edges.groupBy("link").count()
    source_address = address_counts.orderBy(desc("count"), "link").limit(1)
    traversable_links = (
        address_counts.filter("count > 1").unionByName(source_address).select("link")
    )
    shared_edges = materialize(
        attach(edges, traversable_links, ["link"], "left_semi"), "shared-memberships"
    )
    hops = compute_hop_distances(shared_edges, source_address).withColumnRenamed(
        "member", REGISTRY.key
    )
    return history.select(REGISTRY.key).distinct().join(hops, REGISTRY.key, "left")


def _build_address_edges(history: DataFrame) -> DataFrame:
    """Return a (member, link) edge for each complete tax or legal address."""
    addresses = [
        when(is_complete_address(role), _address_struct(role)) for role in ADDRESS_ROLES
    ]
    edges = history.select(
        col(REGISTRY.key).alias("member"), explode(array(*addresses)).alias("link")
    )
    return edges.filter("link IS NOT NULL")


def _address_struct(role: str) -> Column:
    return struct(
        *(
            col(column).alias(field)
            for field, column in zip(_ADDRESS_FIELD_PREFIXES, address_columns(role))
        )
    )
