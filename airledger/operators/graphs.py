"""Connected components of a graph of any size or diameter.

Uses the alternating "large star" and "small star" steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), until every component is a star centred on its smallest vertex. Each
iteration shortens paths by a constant factor and never adds edges. Neighbours are only combined in
aggregations and joins that Spark can split, so a high-degree vertex does not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.scratch import materialize_with_metrics, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `vertex`, with the smallest vertex reachable from it as `component`.

    `edges` has two columns of the same orderable type. Direction, self-loops and duplicates are ignored.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) as child", "least(a, b) as parent"
        ).distinct()
    )
    while True:
        adjacency = edges.union(edges.select("parent", "child")).toDF(
            "vertex", "neighbour"
        )
        vertex_stats = adjacency.groupBy("vertex").agg(
            F.least("vertex", F.min("neighbour")).alias("smallest"),
            F.count("*").alias("degree"),
        )
        vertex_stats, metrics = materialize_with_metrics(
            vertex_stats,
            n_unsettled=F.expr("count_if(smallest < vertex and degree > 1)"),
        )
        if not metrics["n_unsettled"]:
            return vertex_stats.select("vertex", F.col("smallest").alias("component"))
        large_star = adjacency.filter("neighbour > vertex").join(vertex_stats, "vertex")
        edges = _gather_parents(
            materialize(
                large_star.selectExpr("neighbour as child", "smallest as parent")
            )
        )


def _gather_parents(edges: DataFrame) -> DataFrame:
    """Run the small-star step: link each child and its other parents to its smallest parent."""
    min_parents = materialize(
        edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    )
    other_parents = (
        edges.join(min_parents, "child")
        .filter("parent > smallest")
        .select("parent", "smallest")
    )
    return materialize(
        min_parents.union(other_parents).toDF("child", "parent").distinct()
    )
