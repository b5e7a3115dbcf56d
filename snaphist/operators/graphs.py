"""Graph algorithms for members linked by a shared attribute, such as companies with the same address.

A graph is a bipartite edge list of *memberships*: rows of a bigint `member` and a non-null `link` of any
type. Members of a link are never joined pairwise, so the cost stays linear even for heavily skewed links.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from snaphist.operators.partitioning import attach
from snaphist.storage import files
from snaphist.storage.scratch import Workspace, materialize, new_scratch_path


def group_connected_members(memberships: DataFrame) -> DataFrame:
    """Return (member, group) for every member, where transitively linked members share a group.

    The group ID is its lowest member ID. `memberships` is read twice.
    """
    hubs = memberships.groupBy("link").agg(
        F.min("member").alias("hub"), F.max("member").alias("last")
    )
    shared_links = hubs.filter("hub < last").drop("last")
    member_hubs = materialize(
        attach(memberships, shared_links, ["link"]).select("member", "hub"), "spokes"
    )
    min_hubs = member_hubs.groupBy("member").agg(
        coalesce(F.min("hub"), col("member")).alias("home")
    )
    hub_edges = attach(member_hubs, min_hubs, ["member"], "inner").selectExpr(
        "home AS a", "hub AS b"
    )
    components = connected_components(hub_edges).withColumnRenamed("node", "home")
    return attach(min_hubs, components, ["home"]).selectExpr(
        "member", "coalesce(component, home) AS group"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to a lower one through edges (a, b).

    The component ID is its lowest node ID. Alternates large-star and small-star steps (Kiveris et al.,
    SoCC 2014), which never increase the edge count and converge in a logarithmic number of iterations
    even on long chains. Each step is a minimum with map-side aggregation and a join that Spark can
    split, so high-degree nodes do not cause skew.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    with Workspace(edges.sparkSession) as workspace:
        current_edges = workspace.table(directed_edges.distinct(), "edges")
        while True:
            next_edges = workspace.table(
                _small_star(_large_star(current_edges)), "edges"
            )
            workspace.discard(current_edges)
            current_edges = next_edges
            if _has_converged(current_edges):
                return workspace.keep(current_edges).toDF("node", "component")


def compute_hop_distances(memberships: DataFrame, start_links: DataFrame) -> DataFrame:
    """Return (member, hops) for every reachable member, using breadth-first search with no depth limit.

    Members of a start link are at 0 hops, and members that share a link with them are at 1. Each iteration
    reads `memberships`, which should be materialized, and writes only the new frontier. Neighbors differ
    by at most one hop, so checking the last two levels is enough to exclude visited members.
    """
    spark = memberships.sparkSession
    output_dir = new_scratch_path(spark, "hops")
    links = start_links.select("link")
    level_paths = []
    for hops in count():
        reached = (
            attach(memberships, links.distinct(), ["link"], "left_semi")
            .select("member")
            .distinct()
        )
        if level_paths:
            reached = reached.join(
                spark.read.schema(reached.schema).parquet(*level_paths[-2:]),
                "member",
                "left_anti",
            )
        level_paths.append(files.join(output_dir, f"hops={hops}"))
        reached.write.parquet(level_paths[-1])
        frontier = spark.read.schema(reached.schema).parquet(level_paths[-1])
        if frontier.isEmpty():
            return spark.read.schema("member bigint, hops int").parquet(output_dir)
        links = attach(memberships, frontier, ["member"], "left_semi").select("link")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's lowest parent, if it has one."""
    joined = attach(edges, _min_parents(edges).toDF("parent", "lowest"), ["parent"])
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its lowest parent and reconnect its other parents to that parent."""
    joined = attach(edges, _min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, n_parents)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(n_parents) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
