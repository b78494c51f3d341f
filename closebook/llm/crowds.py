"""Count similarity links exactly within dense vector clusters, using a ball tree to prune cosine computations.

Binary codes cannot rule out any pair within a dense cluster (the `crowd` column). Its members are instead sorted by
similarity and split into blocks. Consecutive blocks form a ball tree, in which each ball has a centre and an angular
radius. Pairs of balls are traversed from the root down. The triangle inequality classifies each pair as fully linked,
fully unlinked or unresolved, and only unresolved pairs are expanded to their children. Each unresolved pair of leaf
blocks costs one matrix multiplication.

A tight cluster is therefore resolved at its root, and a cluster of tight subclusters at the subcluster level. In a
uniformly spread cluster nothing can be pruned, so each block pair is multiplied once, evenly distributed across tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from closebook.llm.arrays import Batches, run_bounds
from closebook.llm.binary_codes import unit_vectors
from closebook.llm.clusters import to_star_edges
from closebook.llm.staging import Stage
from closebook.operators.joins import join_skewed
from closebook.operators.keys import with_running_offset

LINK_SCHEMA = "original long, links long, linked_to long"
BRANCHING_FACTOR = 16
_BALL_SCHEMA = "crowd long, node long, first long, weight long, centre array<double>, radius double"
# Angles near zero are only accurate to about 1e-8, so bounds need a larger margin than that.
_EPSILON = 1e-6


def find_dense_cluster_links(
    members: DataFrame, threshold: float, block_rows: int, stage: Stage
) -> DataFrame:
    """Return `LINK_SCHEMA` rows with partial link counts and edges that preserve connectivity within each cluster.

    A member's partial counts sum to its total number of links within its cluster.

    `members` is read twice. It must have `crowd`, `vec_id`, `copies` (the number of copies of the vector), `embedding`
    and `likeness` (a sort key that places similar vectors together).
    """
    sort_columns = ("crowd", "likeness", "vec_id")
    sorted_members = members.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    leaf_schema = f"{_BALL_SCHEMA}, ids array<long>, copies array<long>, units binary"
    leaves = sorted_members.mapInArrow(
        partial(_build_leaf_blocks, block_rows), leaf_schema
    )
    leaves = stage(leaves.withColumn("node", monotonically_increasing_id()))
    numbered = with_running_offset(
        leaves.drop("ids", "copies", "units").withColumn("one", lit(1)),
        ["crowd"],
        "node",
        "one",
    )
    levels = [stage(numbered.withColumn("node", col("offset")).drop("one", "offset"))]
    max_leaf_index = levels[0].agg(F.max("node")).first()[0] or 0
    while max_leaf_index >= BRANCHING_FACTOR ** (len(levels) - 1):
        by_parent = (
            levels[-1]
            .withColumn("node", expr(f"node div {BRANCHING_FACTOR}"))
            .groupBy("crowd", "node")
        )
        levels.append(stage(by_parent.applyInArrow(_build_parent_ball, _BALL_SCHEMA)))

    linked_pairs, unresolved_pairs = _traverse_ball_tree(levels, acos(threshold), stage)
    blocks = leaves.select("first", struct("ids", "copies", "units"))
    tiles = unresolved_pairs.selectExpr("x.first AS a", "y.first AS b").repartition(
        "a", "b"
    )
    tiles = join_skewed(
        join_skewed(tiles, blocks.toDF("a", "x"), ["a"]), blocks.toDF("b", "y"), ["b"]
    )
    return tiles.mapInArrow(
        partial(_compare_block_pairs, threshold), LINK_SCHEMA
    ).union(_propagate_link_weights(linked_pairs, levels, leaves))


def _traverse_ball_tree(
    levels: list[DataFrame], max_angle: float, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the fully linked ball pairs (`x`, `y`) with their `level`, and the unresolved pairs of leaf blocks."""
    cosine = expr(
        "aggregate(zip_with(x.centre, y.centre, (p, q) -> p * q), 0D, (total, term) -> total + term)"
    )
    distance = F.acos(greatest(least(cosine, lit(1)), lit(-1)))
    radius_sum = expr("x.radius + y.radius") + _EPSILON
    pairs = levels[-1].selectExpr("crowd", "node AS a", "node AS b")
    linked_by_level = []
    for level in reversed(range(len(levels))):
        balls = levels[level].select(
            "crowd", "node", struct("node", "first", "weight", "centre", "radius")
        )
        for key, side in ("ax", "by"):
            pairs = join_skewed(pairs, balls.toDF("crowd", key, side), ["crowd", key])
        candidates = pairs.filter(distance - radius_sum <= max_angle).withColumn(
            "linked", distance + radius_sum <= max_angle
        )
        candidates = stage(
            candidates.withColumns(
                {side: col(side).dropFields("centre") for side in "xy"}
            )
        )
        linked_by_level.append(
            candidates.filter("linked").withColumn("level", lit(level))
        )
        child_exprs = (
            f"explode(sequence({key} * {BRANCHING_FACTOR}, ({key} + 1) * {BRANCHING_FACTOR} - 1)) AS {key}"
            for key in "ab"
        )
        pairs = (
            candidates.filter("NOT linked")
            .selectExpr("crowd", *child_exprs)
            .filter("a <= b")
        )
    return reduce(DataFrame.union, linked_by_level), candidates.filter("NOT linked")


def _propagate_link_weights(
    linked_pairs: DataFrame, levels: list[DataFrame], blocks: DataFrame
) -> DataFrame:
    """For each member, sum the weights of the balls that are fully linked to a ball containing it."""
    directed_pairs = linked_pairs.selectExpr(
        "crowd",
        "level",
        "inline(array_distinct(array(struct(x, y), struct(y AS x, x AS y))))",
    )
    link_weights = directed_pairs.groupBy("crowd", "level", "x.node").agg(
        F.min("x.first").alias("hub"),
        F.sum("y.weight").alias("gain"),
        expr("bool_or(x = y) AS with_itself"),
    )
    ancestors = array(
        *(expr(f"node div {BRANCHING_FACTOR**level}") for level in range(len(levels)))
    )
    leaf_ancestors = levels[0].select(
        "crowd", "first", posexplode(ancestors).alias("level", "node")
    )
    agg_exprs = (
        F.min("hub").alias("hub"),
        F.sum("gain").alias("gain"),
        bool_or("with_itself").alias("with_itself"),
    )
    leaf_totals = (
        join_skewed(leaf_ancestors, link_weights, ["crowd", "level", "node"])
        .groupBy("first")
        .agg(*agg_exprs)
    )
    members = blocks.join(leaf_totals, "first").selectExpr(
        "hub", "gain", "with_itself", "inline(arrays_zip(ids, copies))"
    )
    link_counts = members.selectExpr("ids", "gain - IF(with_itself, copies, 0)", "hub")
    return link_counts.union(linked_pairs.selectExpr("x.first", "0L", "y.first"))


def _build_leaf_blocks(block_rows: int, batches: Batches) -> Batches:
    for batch in batches:
        cluster_bounds = run_bounds(batch["crowd"].to_numpy())
        for start, stop in zip(cluster_bounds, cluster_bounds[1:]):
            for rows in np.array_split(
                np.arange(start, stop), -(-(stop - start) // block_rows)
            ):
                ids, copy_counts = (
                    batch[name].take(rows).to_numpy() for name in ("vec_id", "copies")
                )
                vectors = unit_vectors(batch["embedding"].take(rows))
                ball = _bounding_ball(
                    batch["crowd"][start].as_py(), 0, ids, copy_counts, vectors, 0
                )
                yield pa.record_batch(
                    ball
                    | {
                        "ids": [ids],
                        "copies": [copy_counts],
                        "units": [vectors.tobytes()],
                    }
                )


def _build_parent_ball(children: pa.Table) -> pa.Table:
    cluster_ids, node_ids, min_ids, weights, _, radii = (
        column.to_numpy() for column in children.columns
    )
    return pa.table(
        _bounding_ball(
            cluster_ids[0],
            node_ids[0],
            min_ids,
            weights,
            unit_vectors(children["centre"].combine_chunks()),
            radii,
        )
    )


def _bounding_ball(
    crowd: int,
    node: int,
    ids: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
) -> dict:
    """Return a ball enclosing the given balls, as a dict of single-row columns."""
    vector_sum = centres.sum(axis=0)
    centre = (
        vector_sum / np.linalg.norm(vector_sum)
        if np.linalg.norm(vector_sum) > _EPSILON
        else centres[0]
    )
    radius = (np.arccos(np.clip(centres @ centre, -1, 1)) + radii).max()
    fields = {
        "crowd": crowd,
        "node": node,
        "first": ids.min(),
        "weight": weights.sum(),
        "centre": centre,
    }
    return {name: [value] for name, value in (fields | {"radius": radius}).items()}


def _compare_block_pairs(threshold: float, batches: Batches) -> Batches:
    for batch in batches:
        link_batches = [
            links
            for x, y in zip(batch["x"], batch["y"])
            for links in tile_links(x, y, threshold)
        ]
        yield pa.concat_batches(link_batches)


def tile_links(
    x: pa.StructScalar, y: pa.StructScalar, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield `LINK_SCHEMA` batches for the links between two blocks, or within a single block."""
    ids, copy_counts = (
        [block[name].values.to_numpy() for block in (x, y)]
        for name in ("ids", "copies")
    )
    x_vectors, y_vectors = (
        np.frombuffer(block["units"].as_buffer()).reshape(len(block["ids"]), -1)
        for block in (x, y)
    )
    adjacency = x_vectors @ y_vectors.T >= threshold
    is_same_block = ids[0][0] == ids[1][0]
    if is_same_block:
        np.fill_diagonal(adjacency, False)
    labels = _label_bipartite_components(adjacency, *ids)
    for side, neighbours in enumerate(
        (adjacency,) if is_same_block else (adjacency, adjacency.T)
    ):
        counts = (neighbours @ copy_counts[1 - side].astype(float)).astype(np.int64)
        yield pa.record_batch(
            {"original": ids[side], "links": counts, "linked_to": labels[side]}
        ).filter(counts > 0)


def _label_bipartite_components(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> list[np.ndarray]:
    """Label each row and column with the smallest ID in its component, following one new edge per node per pass."""
    labels = np.concatenate([row_ids, column_ids])
    row_labels, column_labels = labels_by_side = np.split(labels, [len(row_ids)])
    while (cross_edges := adjacency & (row_labels[:, None] != column_labels)).any():
        has_edge = np.concatenate([cross_edges.any(axis=1), cross_edges.any(axis=0)])
        neighbour_labels = np.concatenate(
            [
                column_labels[cross_edges.argmax(axis=1)],
                row_labels[cross_edges.argmax(axis=0)],
            ]
        )
        old_labels, new_labels = to_star_edges(
            labels[has_edge], neighbour_labels[has_edge]
        )
        needs_update = np.isin(labels, old_labels)
        labels[needs_update] = new_labels[
            np.searchsorted(old_labels, labels[needs_update])
        ]
    return labels_by_side
