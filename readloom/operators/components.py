"""Connected components of a graph stored as a DataFrame of edges."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from readloom.workspace import materialize_as_parquet, materialize


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` of an undirected (`source`, `target`) edge list.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration reseeds a hash and merges every node
    into the lowest-hashed node in its neighbourhood, so even a long chain converges in O(log n) iterations.
    """
    edges = materialize(edges.filter("source != target"))
    labels = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .distinct()
        .selectExpr("*", "node AS component")
    )
    for seed in itertools.count():
        if edges.isEmpty():
            return labels
        min_hash_endpoint = least(
            *(
                struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
                for endpoint in edges.columns
            )
        )
        representatives = materialize(
            edges.select(
                explode(array("source", "target")).alias("node"),
                min_hash_endpoint.alias("choice"),
            )
            .groupBy("node")
            .agg(F.min("choice")["node"])
        )
        labels = (
            materialize(_relabel_nodes(labels, "component", representatives))
            if seed
            else representatives.toDF("node", "component")
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", representatives), "target", representatives
        )
        # Join size estimates compound across iterations, so write to Parquet to reset the size statistics.
        edges = materialize_as_parquet(contracted.filter("source != target").distinct())
