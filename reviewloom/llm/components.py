"""Connected components of a graph, computed by iterative edge contraction."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from reviewloom.operators.joins import skew_join
from reviewloom.session import materialize, scratch_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in the edge list `(node, other)`.

    Each component is identified by one of its nodes. Every iteration maps each node to the node
    with the lowest hash among itself and its neighbours, then drops the resulting self-loops. This
    shrinks even long chains by a constant factor and never adds an edge. It needs only a minimum
    per node, so nodes may have any degree.
    """
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df))

        edges_df, mappings = checkpoint(edges_df), []
        while not mappings or not edges_df.isEmpty():
            mappings.append(checkpoint(_assign_min_hash_neighbours(edges_df)))
            edges_df = checkpoint(_contract_edges(edges_df, mappings[-1]))
        components_df = mappings.pop()
        while mappings:
            components_df = _map_to_components(
                mappings.pop(), "component", components_df
            )
        return materialize(components_df)


def with_component_minimum(
    nodes_df: DataFrame, edges_df: DataFrame, value_col: str
) -> DataFrame:
    """Replace each `node`'s `value_col` with the minimum over its connected component."""
    labelled_df = _map_to_components(
        nodes_df.withColumn("component", col("node")),
        "component",
        connected_components(edges_df),
    )
    minimums_df = labelled_df.groupBy("component").agg(
        F.min(value_col).alias(value_col)
    )
    return skew_join(labelled_df.drop(value_col), minimums_df, "component").drop(
        "component"
    )


def _assign_min_hash_neighbours(edges_df: DataFrame) -> DataFrame:
    node, other = col("node"), col("other")
    min_hash_node = when(xxhash64(node) < xxhash64(other), node).otherwise(other)
    candidates_df = edges_df.select(
        min_hash_node.alias("offer"), explode(array(node, other)).alias("end")
    )
    return candidates_df.groupBy(col("end").alias("node")).agg(
        min_by("offer", xxhash64("offer")).alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    contracted_df = _map_to_components(
        _map_to_components(edges_df, "node", mapping_df), "other", mapping_df
    ).filter("node <> other")
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return contracted_df.select(*endpoints).distinct()


def _map_to_components(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their components, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(column), col("component").alias("target")
    )
    joined_df = skew_join(df, lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("target", column)).select(*df.columns)
