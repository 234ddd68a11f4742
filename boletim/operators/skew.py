"""Skew-resistant joins, rankings and running totals."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import ColumnOrName, quoted
from boletim.workspace import stage

BROADCAST_BYTES = 64 * 1024**2
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 48
_SKETCH_WIDTH = 4096


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` keys that have more than ``rows_per_task`` rows, with their ``count``."""
    counts = rows.groupBy(*keys).count().filter(f"count > {rows_per_task}")
    return counts.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys_from: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of ``rows`` to spread them across tasks.

    The top ``MAX_HOT_KEYS`` keys get salt buckets in proportion to their row counts, and only their
    ``lookup`` rows are replicated. The cap bounds the broadcast size; any other key holds at most
    ``1 / MAX_HOT_KEYS`` of the rows and is not split. The salt is derived from the input partition
    ID, so it separates even identical rows and is stable across task retries.

    Keys are counted in ``rows`` by default. Pass ``hot_keys_from`` if it has the same keys and is cheaper to scan.
    """
    # Compare keys as a struct so that skewed null keys are salted too.
    key_expr = f"struct({', '.join(map(quoted, keys))})"
    key_counts = find_hot_keys(
        rows if hot_keys_from is None else hot_keys_from, keys, rows_per_task
    )
    hot_keys = F.broadcast(
        key_counts.selectExpr(
            f"{key_expr} AS _hot", f"int(ceil(count / {rows_per_task})) AS _ways"
        )
    )

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        return (
            df.join(hot_keys, F.expr(f"{key_expr} = _hot"), "left")
            .withColumn("_salt", F.expr(salt))
            .drop("_hot", "_ways")
        )

    salted_rows = add_salt(rows, "spark_partition_id() % coalesce(_ways, 1)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``lookup`` to a much larger table, using a broadcast join if it fits and a salted join otherwise.

    The size estimate evaluates ``lookup`` once, so stage it first if it is expensive to compute.
    """
    if fits_broadcast(lookup, max_bytes):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    return _estimate_size_bytes(df) <= max_bytes


def _estimate_size_bytes(df: DataFrame) -> int:
    return (
        df.selectExpr(
            f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
        ).first()[0]
        or 0
    )


def chunked_broadcast_join(
    rows: DataFrame, keys_df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> Iterator[DataFrame]:
    """Semi-join ``rows`` to the staged ``keys_df`` in chunks, for rows that are too large to shuffle.

    The keys are broadcast in chunks of about ``max_bytes``. Each yielded DataFrame scans ``rows`` once.
    """
    num_chunks = math.ceil(_estimate_size_bytes(keys_df) / max_bytes)
    for chunk_id in range(num_chunks):
        chunk_keys = keys_df.filter(
            F.pmod(F.xxhash64(*keys_df.columns), F.lit(num_chunks)) == chunk_id
        )
        yield rows.join(F.broadcast(chunk_keys), keys_df.columns, "left_semi")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner-join two staged tables whose join key may be skewed on both sides.

    Adaptive query execution sizes tasks by their input. This join instead salts each key by its output row
    count (the product of its counts on both sides) and scales the number of partitions with the total output.
    """
    tagged_keys = left.selectExpr(key, "1 AS is_left").union(right.selectExpr(key, "0"))
    n_left = F.sum("is_left")
    n_right = F.sum(1 - F.col("is_left"))
    key_counts = tagged_keys.groupBy(key).agg(
        n_left.alias("n_left"), (n_left * n_right).alias("n_pairs")
    )
    max_pairs, total_pairs = key_counts.agg(F.max("n_pairs"), F.sum("n_pairs")).first()
    if (max_pairs or 0) <= rows_per_task:
        return left.join(right, key)
    hot_keys = (
        key_counts.filter(F.col("n_pairs") > rows_per_task)
        .orderBy(F.desc("n_pairs"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        stage(
            hot_keys.selectExpr(
                key, f"int(least(n_left, ceil(n_pairs / {rows_per_task}))) AS _ways"
            )
        )
    )
    num_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism,
        4 * math.ceil(total_pairs / rows_per_task),
    )

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        salted = (
            df.join(hot_keys, key, "left")
            .withColumn("_salt", F.expr(salt))
            .drop("_ways")
        )
        return salted.repartition(num_partitions, key, "_salt")

    salted_left = add_salt(
        left,
        f"int(pmod(xxhash64({', '.join(map(quoted, left.columns))}), coalesce(_ways, 1)))",
    )
    return salted_left.join(
        add_salt(right, "explode(sequence(0, coalesce(_ways, 1) - 1))"), [key, "_salt"]
    ).drop("_salt")


def key_sketch(key: ColumnOrName) -> Column:
    """Aggregate the non-null keys into a count-min sketch of depth 1 and width ``_SKETCH_WIDTH``."""
    return F.count_min_sketch(key, 2 / _SKETCH_WIDTH, 0.5, 0)


def max_join_rows_per_key(left_sketch: bytes, right_sketch: bytes) -> float:
    """Return an upper bound on the join output rows for any one key, given each side's :func:`key_sketch`."""
    left, right = (
        np.frombuffer(sketch[-8 * _SKETCH_WIDTH :], ">i8")
        for sketch in (left_sketch, right_sketch)
    )
    return (left.astype(float) * right).max()


def with_yearly_aggregates(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-year aggregates with a broadcast join, since a window would shuffle a whole year into one task.

    The broadcast side has one row per calendar year. ``rows`` is read twice, so stage it first.
    """
    return rows.join(F.broadcast(rows.groupBy("ano").agg(*aggregates)), "ano")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``pos``.

    Spark applies the limit inside every input partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a whole group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("pos", position).filter(F.col("pos") <= k)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Add running ``totals`` and ``previous`` non-null values within groups of any size.

    Rows are range-partitioned into equal-sized chunks, and windows run within each chunk. A group that
    crosses a chunk boundary carries over one summary row, so there are fewer carry-over rows than
    chunks and they can be broadcast. ``order_by`` must leave no ties within a group.
    """
    previous = previous or {}
    sort_key = [*by, *order_by]
    partitioned = (
        df.repartitionByRange(chunks, *sort_key)
        if chunks
        else df.repartitionByRange(*sort_key)
    )
    indexed = stage(
        partitioned.sortWithinPartitions(*sort_key).withColumns(
            {
                "_chunk": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
                **totals,
                **previous,
            }
        )
    )

    def preceding_rows(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_chunks = preceding_rows(Window.partitionBy(*by).orderBy("_chunk"))
    carryover = (
        indexed.groupBy(*by, "_chunk")
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            *(
                F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_place"))).alias(
                    name
                )
                for name in previous
            ),
        )
        .select(
            F.struct(*by, "_chunk").alias("_continues"),
            F.count("*").over(preceding_chunks).alias("_earlier"),
            *(F.sum(name).over(preceding_chunks).alias(f"_{name}") for name in totals),
            *(
                F.last(name, ignorenulls=True).over(preceding_chunks).alias(f"_{name}")
                for name in previous
            ),
        )
        .filter(F.col("_earlier") > 0)
    )
    chunk_window = Window.partitionBy(*by, "_chunk").orderBy("_place")
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return indexed.join(
        F.broadcast(carryover), F.struct(*by, "_chunk") == F.col("_continues"), "left"
    ).select(
        *df.columns,
        *(
            (F.sum(name).over(running_window) + F.coalesce(f"_{name}", F.lit(0))).alias(
                name
            )
            for name in totals
        ),
        *(
            F.coalesce(
                F.last(name, True).over(preceding_rows(chunk_window)), f"_{name}"
            ).alias(name)
            for name in previous
        ),
    )
