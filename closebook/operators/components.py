"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node merges into its neighbor with the lowest hash. The graph shrinks by a constant factor
regardless of topology, so a chain of n nodes takes about log n passes and the total work is linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from closebook.operators.joins import join_skewed
from closebook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by an undirected edge (`a`, `b`).

    Each component is identified by an arbitrary one of its nodes.
    """
    mappings = []
    remaining = materialize(_normalize_edges(edges))
    while not remaining.isEmpty():
        mapping = _choose_representatives(remaining, seed=len(mappings))
        mappings.append(mapping)
        remaining = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(remaining, "a", mapping), "b", mapping)
            )
        )
    components = mappings.pop() if mappings else remaining.toDF("node", "component")
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("node"))
        for name in "ab"
    ]
    candidates = edges.select(
        least(*endpoints).alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    joined = join_skewed(df, labels, [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
