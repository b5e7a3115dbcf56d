"""Cluster near-duplicates from the edges found by each task, without shuffling the edges themselves.

Exact duplicates are searched once, via their *leader*: the row with the lowest id. Each task emits
one row per linked leader, so its output never grows quadratically with cluster size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from snaphist.operators.graphs import connected_components
from snaphist.operators.partitioning import attach

EDGE_SUMMARY_SCHEMA = "leader long, root long, n_links long"


def summarize_edges(
    src: np.ndarray, dst: np.ndarray, ids: np.ndarray, copy_counts: np.ndarray
) -> pa.RecordBatch:
    """Return each endpoint's linked row count and the lowest id in its component. `src` and `dst` index into `ids`."""
    n_links = np.bincount(src, copy_counts[dst], len(ids)) + np.bincount(
        dst, copy_counts[src], len(ids)
    )
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    src = node_indices[src]
    dst = node_indices[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    link_counts = np.bincount(node_indices, n_links, len(nodes)).astype(np.int64)
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "leader": nodes[has_links],
            "root": nodes[roots[has_links]],
            "n_links": link_counts[has_links],
        }
    )


def assign_components(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Replace the `leader` and `copies` columns of `members` with `component_id` and `n_links`.

    `summaries` is read twice.
    """
    components = connected_components(
        summaries.selectExpr("leader AS a", "root AS b")
    ).toDF("leader", "component")
    leader_stats = (
        summaries.groupBy("leader")
        .agg(F.sum("n_links").alias("n_near"))
        .join(components, "leader", "left")
    )
    clustered = attach(members, leader_stats, ["leader"]).withColumns(
        {
            "component_id": coalesce("component", "leader"),
            "n_links": expr("copies - 1 + coalesce(n_near, 0)"),
        }
    )
    return clustered.drop("leader", "copies", "component", "n_near")
