"""Traversal of linked lists stored as rows. Lists may be of any length and may contain broken links or cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    element_at,
    isnotnull,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from closebook.operators.columns import drop_null_rows
from closebook.operators.joins import flag_matches, join_skewed
from closebook.storage.scratch import materialize

# Groups with at most this many nodes are aggregated and traversed within a single row.
IN_ROW_LIMIT = 256


def traverse_chains(
    links: DataFrame, group_cols: Sequence[str], in_row_limit: int = IN_ROW_LIMIT
) -> DataFrame:
    """Return `node` and its zero-based position `step` for every node reachable from the head of its group.

    `links` has a unique `node`, its `successor` (in the same group, or null), and `is_head`, true for at most
    one node per group. It is scanned several times and should be materialized. Small groups share a single
    shuffle. Large groups are never collected into one row; they take O(log n) passes of pointer doubling.
    """
    large_groups = materialize(
        links.groupBy(*group_cols)
        .count()
        .filter(col("count") > in_row_limit)
        .drop("count")
    )
    if large_groups.isEmpty():
        return _traverse_in_rows(links, group_cols)
    flagged_links = flag_matches(links, large_groups, "_large")
    small_group_steps = _traverse_in_rows(
        flagged_links.filter(~col("_large")), group_cols
    )
    return small_group_steps.unionByName(
        _traverse_by_pointer_doubling(flagged_links.filter("_large"))
    )


def _traverse_in_rows(links: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        next_node = try_element_at("successors", element_at(path, -1))
        return when(
            ~array_contains(path, next_node), array_append(path, next_node)
        ).otherwise(path)

    grouped = links.groupBy(*group_cols).agg(
        F.max(when(col("is_head"), col("node"))).alias("head"),
        map_from_entries(collect_list(struct("node", "successor"))).alias("successors"),
    )
    path = aggregate(map_keys("successors"), array("head"), extend_path)
    return grouped.filter(isnotnull("head")).select(
        posexplode(path).alias("step", "node")
    )


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Compute each reachable node's `step` by pointer doubling.

    Loop invariant: the first `stride` nodes of each chain have a `step`, and `jump` points `stride` nodes ahead.
    """
    step = when(col("is_head"), 0).cast("long")
    nodes = materialize(
        links.select("node", col("successor").alias("jump"), step.alias("step"))
    )
    stride = 1
    while not nodes.filter(col("step") == stride - 1).isEmpty():
        reached = (
            drop_null_rows(nodes, "jump", "step")
            .groupBy(col("jump").alias("node"))
            .agg((F.min("step") + stride).alias("reached_at"))
        )
        next_jumps = nodes.select(
            col("node").alias("jump"), col("jump").alias("onward")
        )
        joined = join_skewed(
            nodes.join(reached, "node", "left"), next_jumps, ["jump"], "left"
        )
        step = coalesce("step", "reached_at")
        nodes = materialize(
            joined.select("node", col("onward").alias("jump"), step.alias("step"))
        )
        stride *= 2
    return nodes.filter(isnotnull("step")).select("step", "node")
