"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018).

Each iteration labels every node with the lowest-hashing node among itself and its neighbours, then
relabels the edges. This shrinks every component by a constant factor on average, so the number of
iterations is logarithmic in component size, even for a long chain. Fully contracted components drop out.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from postingflow.operators.skew import merge_lookup_join
from postingflow.session import materialize, set_aside


def with_component(
    df: DataFrame, node_col: str, labels: DataFrame, into: str = "component"
) -> DataFrame:
    """Set column `into` to the component of `node_col`. A node missing from `labels` is its own component."""
    lookup = labels.select(col("node").alias(node_col), col("component").alias("found"))
    joined = merge_lookup_join(df, lookup, [node_col], "left")
    return joined.withColumn(into, coalesce("found", node_col)).drop("found")


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    return with_component(
        labels.withColumnRenamed("component", "via"), "via", next_labels
    ).drop("via")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    labels = candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )
    return materialize(_compose_labels(labels, labels))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node that has a neighbour in the undirected edges (`a`, `b`).

    Each component is labelled with the id of one of its nodes.
    """
    label_history = []
    with ExitStack() as stack:
        while True:
            # A checkpoint keeps its plan's size estimate and joins multiply estimates, so the estimate on the driver
            # would have five times as many digits after each iteration. Files are estimated by their actual size.
            edges = stack.enter_context(set_aside(_deduplicate_edges(edges), "links"))
            if label_history and edges.isEmpty():
                break
            # Use each seed twice: a hub adopts its lowest-hashing neighbour's label, then propagates it to the rest.
            labels = _assign_labels(edges, seed=len(label_history) // 2)
            label_history.append(labels)
            edges = with_component(
                with_component(edges, "a", labels, into="a"), "b", labels, into="b"
            )

    components = label_history.pop()
    for labels in reversed(label_history):
        components = _compose_labels(labels, components)
    return components
