"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
is logarithmic in the length of the longest path, and the edge count never grows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.functions.frames import sql
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.tasks import get_num_partitions
from barledger.sources.scratch import Materializer, materialize, workspace

# Every step waits for its slowest task, so a node whose degree exceeds this multiple of the average
# edges per task is salted even if it would fit in one task.
HUB_SKEW_FACTOR = 2

JoinFunction = Callable[..., DataFrame]


def connected_components(
    links: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map links ``(a, b)`` to rows ``(node, root)``, where root is the component's minimum node.

    Roots have no row of their own. A job that needs the result only temporarily can pass its own
    workspace's ``materializer``.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    with workspace(links.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.distinct(), "edges")
        while True:
            converged, max_degree, num_edges = _compute_graph_stats(edges)
            if converged:
                return materializer(edges, "roots")
            hub_degree = HUB_SKEW_FACTOR * -(
                -num_edges // get_num_partitions(links.sparkSession)
            )
            join = partial(salted_join, at_most=max_degree, hot_above=hub_degree)
            edges = checkpoint(_large_star(edges, join), "edges")
            edges = checkpoint(_small_star(edges, join), "edges")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _find_min_neighbours(edges).toDF("root", "least")
    joined = join(edges, parents, ["root"], spread_by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    joined = join(edges, min_neighbours, ["node"], spread_by="root")
    siblings = joined.filter("root != least").select("root", "least")
    return min_neighbours.union(siblings).toDF("node", "root").distinct()


def _compute_graph_stats(edges: DataFrame) -> tuple[bool, int, int]:
    """Return whether each component is a star around its root, the max degree and edge count."""
    endpoints = edges.selectExpr("node", "1 AS is_leaf").union(
        edges.selectExpr("root", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        *sql("max(is_leaf) AS is_leaf", "count(*) AS degree")
    )
    converged_sql = "count_if(is_leaf = 1 AND degree > 1) = 0"
    return degrees.selectExpr(converged_sql, "max(degree)", "sum(degree) DIV 2").first()
