"""Connected components by iterative graph contraction.

Each iteration merges every node into its neighbour with the smallest hash, itself included. That
shrinks any graph by a constant factor on average, so even a long chain takes O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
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

from dewpoint.operators.lookup import lookup
from dewpoint.sources.scratch import checkpoint, checkpoint_and_count, temporary_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with its connected `component`.

    An isolated node needs a self-loop to be included.
    """
    # A checkpoint inherits Spark's join size estimate, the product of the input sizes. Its digit
    # count would triple with each iteration until query planning dominates the runtime. Temporary
    # tables avoid this because they report their actual size.
    with temporary_tables(input_edges.sparkSession) as materialize:
        edges, mappings = materialize(input_edges.select("a", "b")), []
        for attempt in count():
            mapping, node_count = checkpoint_and_count(_merge_targets(edges, attempt))
            mappings.append((mapping, node_count))
            for endpoint in ("a", "b"):
                edges = _relabel_nodes(edges, endpoint, mapping, node_count)
            remaining_edges = edges.filter(col("a") != col("b")).select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges = materialize(remaining_edges.distinct())
            if edges.isEmpty():
                break

    labels, label_count = mappings.pop()
    for mapping, node_count in reversed(mappings):
        labels = _relabel_nodes(mapping, "into", labels, label_count)
        label_count = node_count
    return checkpoint(labels.select("node", col("into").alias("component")))


def _merge_targets(edges: DataFrame, attempt: int) -> DataFrame:
    def hash_node(column: str):
        return xxhash64(lit(attempt), column)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("into")
    )
    return candidates.groupBy("node").agg(
        min_by("into", hash_node("into")).alias("into")
    )


def _relabel_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, node_count: int
) -> DataFrame:
    """Replace each node in `column` with its merge target from `mapping`, if it has one."""
    targets = mapping.select(col("node").alias(column), col("into").alias("_target"))
    joined = lookup(rows, targets, [column], "left", table_rows=node_count)
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
