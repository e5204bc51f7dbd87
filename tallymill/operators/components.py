"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.operators.columns import alias_exprs
from tallymill.operators.joins import Lookup, get_max_task_rows
from tallymill.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its component representative as ``label``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    neighbour with the smallest hash until no edges remain. Even a long chain shrinks by a constant
    factor per iteration. Nodes that have only self-loops are omitted.
    """
    spark = edges.sparkSession
    remaining_edges = materialize(_normalize_edges(edges))
    mappings = []
    while edge_count := remaining_edges.count():
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            edge_count // get_max_task_rows(spark),
        )
        hashed_endpoints = ", ".join(
            f"(xxhash64({endpoint}, {len(mappings)}), {endpoint} AS id)"
            for endpoint in "ab"
        )
        candidates = remaining_edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS offer"
        )
        representatives = candidates.groupBy("node").agg(
            *alias_exprs(label="min(offer).id")
        )
        mappings.append(Lookup.of(representatives.coalesce(num_partitions)))
        for endpoint in "ab":
            remaining_edges = (
                mappings[-1]
                .renamed(endpoint, f"new_{endpoint}")
                .join(remaining_edges, [endpoint])
            )
        remaining_edges = materialize(
            _normalize_edges(
                remaining_edges.selectExpr("new_a AS a", "new_b AS b")
            ).coalesce(num_partitions)
        )
    if not mappings:
        return remaining_edges.toDF("node", "label")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = labels.renamed("label", "later").join(mapping.rows, ["label"], "left")
        labels = Lookup.of(joined.selectExpr("node", "coalesce(later, label) AS label"))
    return labels.rows
