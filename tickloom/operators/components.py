"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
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

from tickloom.sources.storage import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`src`, `dst`) with its `component` and the component's `size`.

    A component is identified by its smallest node. Each iteration merges every node into its
    lowest-ranked neighbour, until no edges remain. Iterations alternate between natural node order,
    which collapses dense subgraphs at once, and a reseeded hash order, which shrinks even a long
    chain by a constant factor (Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    for iteration in count():
        mapping = materialize(_first_neighbours(edges, iteration))
        mappings.append(mapping)
        relabelled = _relabel(_relabel(edges, "src", mapping), "dst", mapping)
        remaining_edges = materialize(
            relabelled.filter(col("src") != col("dst")).distinct()
        )
        if iteration:
            release_materialized(edges)
        edges = remaining_edges
        if edges.isEmpty():
            break

    labels = mappings[0].withColumnRenamed("into", "label")
    for mapping in mappings[1:]:
        labels = _relabel(labels, "label", mapping)
    labels = materialize(labels)
    release_materialized(edges, *mappings)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    # Materialize this side so AQE can split the skewed partition of a giant component.
    return labels.join(materialize(components), "label").drop("label")


def _first_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to its merge target `into`: the lowest-ranked of it and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return struct(
            (xxhash64(node_col, lit(iteration)) if iteration % 2 else lit(0)).alias(
                "rank"
            ),
            col(node_col).alias("node"),
        )

    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"),
        least(sort_key("src"), sort_key("dst")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("into"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    joined = df.join(mapping.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("into", column)).select(*df.columns)
