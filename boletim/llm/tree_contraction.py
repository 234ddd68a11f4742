"""Compute subtree sums over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round *rakes* the leaves into their parents and then *compresses* chains by splicing out about a
third of the single-child nodes. The forest shrinks by a constant fraction regardless of its shape, so a
million-node chain takes about 30 rounds, and the total cost is a small multiple of the first round's.
A leaf's total is final when it is raked. A spliced node's total is derived from its child's during
expansion, which replays the rounds in reverse.

Child values are only propagated to parents by aggregation, and every join is one-to-one, so high-degree
nodes do not cause data skew. Every round is materialized to shared storage.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.workspace import RowCounter, stage


def subtree_totals(forest: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum each of ``value_cols`` over the subtree of every ``node``, including the node itself.

    ``forest`` must be staged and have one row per ``node`` with its ``parent`` (null for roots) and
    ``n_children``. Values must be integers, and nulls count as 0. An empty forest returns no rows.
    """
    sum_cols = [f"sum_{i}" for i in range(len(value_cols))]
    initial_sums = (
        F.zeroifnull(column).cast("long").alias(name)
        for column, name in zip(value_cols, sum_cols)
    )
    active_df = initial_df = forest.select(
        "node", "parent", "n_children", *initial_sums
    )
    rounds = []
    for round_number in count():
        non_leaf_counter = RowCounter()
        raked_df = _rake(active_df, sum_cols).withColumn(
            "is_spliced", _should_splice(round_number)
        )
        rounds.append(stage(non_leaf_counter.watch(raked_df, F.col("n_children") > 0)))
        if not non_leaf_counter.rows():
            break
        active_df = _compress(rounds[-1], sum_cols)

    totals_df = _select_leaves(rounds.pop(), sum_cols)
    for raked_df in reversed(rounds):
        totals_df = _expand(
            totals_df.union(_select_leaves(raked_df, sum_cols)),
            raked_df.filter("is_spliced"),
            sum_cols,
        )
    return totals_df.union(_select_leaves(initial_df, sum_cols)).toDF(
        "node", *value_cols
    )


def _select_leaves(nodes_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    return nodes_df.filter("n_children = 0").select("node", *sum_cols)


def _rake(active_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Merge leaves into parents. Return internal nodes with their count of remaining children and one ``child``."""
    is_leaf = F.col("n_children") == 0
    child_stats_df = active_df.groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~is_leaf).alias("n_children"),
        F.max(F.when(~is_leaf, active_df["node"])).alias("child"),
        *(
            F.sum(F.when(is_leaf, F.col(name)).otherwise(0)).alias(f"more_{name}")
            for name in sum_cols
        ),
    )
    return (
        active_df.drop("n_children")
        .join(child_stats_df, "node")
        .select("node", "parent", "n_children", "child", *_accumulate_sums(sum_cols))
    )


def _should_splice(round_number: int) -> Column:
    """Flag chain nodes that hash lower than both neighbours, so adjacent nodes are never spliced together."""
    node_hash, parent_hash, child_hash = (
        F.xxhash64(name, F.lit(round_number)) for name in ("node", "parent", "child")
    )
    return (
        (F.col("n_children") == 1)
        & F.isnotnull("parent")
        & (node_hash < parent_hash)
        & (node_hash < child_hash)
    )


def _compress(raked_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Remove each spliced node, adding its sums to its parent and attaching its child to that parent."""
    spliced_df = raked_df.filter("is_spliced")
    parent_updates_df = spliced_df.select(F.col("parent").alias("node"), *sum_cols)
    child_updates_df = spliced_df.select(
        F.col("child").alias("node"), F.col("parent").alias("new_parent")
    )
    updates_df = (
        parent_updates_df.unionByName(child_updates_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("new_parent").alias("new_parent"),
            *(F.sum(name).alias(f"more_{name}") for name in sum_cols),
        )
    )
    parent = F.coalesce("new_parent", "parent").alias("parent")
    remaining_df = raked_df.filter("NOT is_spliced").join(updates_df, "node", "left")
    return remaining_df.select(
        "node", parent, "n_children", *_accumulate_sums(sum_cols)
    )


def _expand(
    totals_df: DataFrame, spliced_df: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Extend ``totals_df`` with the totals of its nodes' spliced-out parents."""
    parents_df = spliced_df.select("child", "node", *sum_cols).toDF(
        "node", "above", *(f"more_{name}" for name in sum_cols)
    )
    node_and_parent = F.array(
        F.struct("node", *sum_cols),
        F.struct(F.col("above").alias("node"), *_accumulate_sums(sum_cols)),
    )
    return (
        totals_df.join(parents_df, "node", "left")
        .select(F.inline(node_and_parent))
        .dropna(subset="node")
    )


def _accumulate_sums(sum_cols: Sequence[str]) -> list[Column]:
    return [F.expr(f"{name} + coalesce(more_{name}, 0) AS {name}") for name in sum_cols]
