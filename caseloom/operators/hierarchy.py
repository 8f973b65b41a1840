"""Compute roots, depths and subtree totals for a parent-child table of any depth, even with cycles.

Uses pointer jumping: each node points to an ancestor, and the jump distance doubles per iteration.
A hierarchy of depth d takes about log2(d) iterations over one row per node; the transitive closure
is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.lookup import look_up, update_from
from caseloom.operators.sequences import number_rows
from caseloom.sources.scratch import materialize

# Sorting the output of `walk_hierarchy` by these columns puts every parent before its children.
PARENTS_FIRST_ORDER = ("first_below", "depth")


def walk_hierarchy(
    nodes_df: DataFrame, parent_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Resolve each `_id`'s position in its hierarchy. Nodes with a null or unknown parent are roots.

    `root_id`, `depth`: null for nodes in or below a cycle, which never reach a root.
    `first_below`: the minimum `_id` in the node's subtree, null for the same nodes.
    Each of `sum_cols`: that column summed over the node and all its descendants.
    """
    node_ids_df = nodes_df.select("_id")
    state_df = look_up(nodes_df, parent_col, node_ids_df, {"jump": "_id"}).select(
        "_id",
        "jump",
        F.lit(1).cast("long").alias("covered"),
        *[F.col("_id").alias(name) for name in ("top", "first_above", "first_below")],
        *sum_cols,
    )
    jump_distance = 1
    prev_unresolved_count = None
    prev_target_count = None
    while True:
        state_df = materialize(_pointer_jump_step(state_df, sum_cols), "hierarchy")
        jump_distance *= 2
        unresolved_count, target_count = state_df.agg(
            F.count("jump"), F.count_if("pointed_at")
        ).first()
        # If no node reached a root in this iteration, the rest never will. Totals converge only
        # once all remaining jump targets are in cycles and each cycle has been fully traversed.
        only_cycles_remain = (
            target_count == prev_target_count and jump_distance >= target_count
        )
        converged = (
            only_cycles_remain
            if sum_cols
            else unresolved_count == prev_unresolved_count
        )
        if converged or not unresolved_count:
            return _finalize_hierarchy(nodes_df, state_df, sum_cols)
        prev_unresolved_count = unresolved_count
        prev_target_count = target_count


def _pointer_jump_step(state_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Merge each node's state with that of its `jump` ancestor and of the nodes that jump to it.

    At jump distance r, a node's state covers r nodes from itself upwards, or fewer if it reached a
    root: `covered` is their count, `top` the highest, `first_above` the minimum id and `jump` the
    next ancestor. `first_below` and the totals include descendants fewer than r levels down.
    """
    ancestor_state = F.struct("jump", "covered", "top", "first_above")
    descendants_df = state_df.groupBy(F.col("jump").alias("_id")).agg(
        F.struct(
            F.min("first_below").alias("first_below"),
            *[F.sum(c).alias(c) for c in sum_cols],
        ).alias("below")
    )
    joined_df = look_up(
        state_df.join(descendants_df, "_id", "left"),
        "jump",
        state_df,
        {"above": ancestor_state},
    )
    return joined_df.select(
        "_id",
        "above.jump",
        (F.col("covered") + F.coalesce("above.covered", F.lit(0))).alias("covered"),
        F.coalesce("above.top", "top").alias("top"),
        F.least("first_above", "above.first_above").alias("first_above"),
        F.least("first_below", "below.first_below").alias("first_below"),
        F.col("below").isNotNull().alias("pointed_at"),
        *[
            (F.col(c) + F.coalesce(F.col("below")[c], F.lit(0))).alias(c)
            for c in sum_cols
        ],
    )


def _finalize_hierarchy(
    nodes_df: DataFrame, state_df: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    has_root = F.col("jump").isNull()
    if sum_cols:
        # Pointer jumping traverses a cycle repeatedly and overcounts. A cycle node's total must
        # include each node in or below that cycle once. Cycles are identified by their minimum id.
        rootless_df = look_up(
            state_df.filter(~has_root), "jump", state_df, {"loop": "first_above"}
        )
        rootless_df = rootless_df.select("_id", "loop").join(
            nodes_df.select("_id", *sum_cols), "_id"
        )
        cycle_totals_df = rootless_df.groupBy("loop").agg(
            *[F.sum(c).alias(c) for c in sum_cols]
        )
        cycle_id = F.when(~has_root & F.col("pointed_at"), F.col("first_above"))
        state_df = update_from(
            state_df,
            cycle_id,
            cycle_totals_df,
            {c: c for c in sum_cols},
            table_key="loop",
        )
    return state_df.select(
        "_id",
        F.when(has_root, F.col("top")).alias("root_id"),
        F.when(has_root, F.col("covered") - 1).cast("int").alias("depth"),
        F.when(has_root, F.col("first_below")).alias("first_below"),
        *sum_cols,
    )


def order_parents_first(nodes_df: DataFrame, parent_col: str) -> DataFrame:
    """Return each node's `root_id`, `depth` and gapless `load_order`; null in or below a cycle.

    The topological order is equivalent to visiting nodes by `_id` and emitting each node's unvisited
    ancestors just before it. A node is therefore emitted when its subtree is first visited.
    """
    hierarchy_df = walk_hierarchy(nodes_df, parent_col)
    has_root = F.col("depth").isNotNull()
    numbered_df = number_rows(
        hierarchy_df.filter(has_root), PARENTS_FIRST_ORDER, "load_order"
    )
    all_nodes_df = numbered_df.unionByName(
        hierarchy_df.filter(~has_root), allowMissingColumns=True
    )
    return all_nodes_df.select("_id", "root_id", "depth", "load_order")
