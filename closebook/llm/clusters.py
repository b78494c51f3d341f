"""Find connected components and label each with its smallest ID.

Duplicate clusters are mostly stars and cliques. Hooking each node to its smallest neighbour resolves those in one or
two iterations regardless of size, and pointer jumping halves the length of the rare long chain in each iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from closebook.llm.staging import Stage
from closebook.operators.joins import join_skewed


def connected_components(id_pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each `node` in a two-column edge list to `label`, the smallest ID in its component.

    The smallest node of each component is omitted.
    """
    edges = id_pairs.toDF("node", "label").withColumn("moved", lit(True))
    while True:
        edges = stage(
            edges.mapInArrow(_contract, "node long, label long, moved boolean")
        )
        parents = edges.groupBy("node").agg(F.min("label").alias("parent"))
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "label")
        with_ancestors = join_skewed(edges, parents, ["node"])
        with_ancestors = join_skewed(
            with_ancestors, parents.toDF("label", "grandparent"), ["label"], "left"
        )
        is_non_parent_edge = col("label") != col("parent")
        edges = with_ancestors.select(
            when(is_non_parent_edge, col("parent"))
            .otherwise(col("node"))
            .alias("node"),
            coalesce("grandparent", "label").alias("label"),
            (is_non_parent_edge | col("grandparent").isNotNull()).alias("moved"),
        )


def with_component_label(
    df: DataFrame, id_column: str, labels: DataFrame, label_column: str
) -> DataFrame:
    """Add each row's component label as `label_column`, defaulting to the row's own ID."""
    labelled = join_skewed(
        df, labels.toDF(id_column, label_column), [id_column], "left"
    )
    return labelled.withColumn(label_column, coalesce(label_column, id_column))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each non-root ID directly to the smallest ID in its component."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = ids != ids[parents]
    return ids[is_non_root], ids[parents[is_non_root]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, labels = to_star_edges(
            batch["node"].to_numpy(), batch["label"].to_numpy()
        )
        changed = np.full(len(nodes), batch["moved"].true_count > 0)
        yield pa.record_batch({"node": nodes, "label": labels, "moved": changed})
