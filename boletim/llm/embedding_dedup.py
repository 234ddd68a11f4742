"""Group near-duplicate embeddings by cosine similarity using an epsilon grid order join.

Follows Böhm, Braunmüller, Krebs and Kriegel, "Epsilon Grid Order" (SIGMOD 2001). For unit vectors, a
minimum cosine similarity is equivalent to a maximum distance, epsilon. Vectors are sorted by their cell
in an epsilon grid over the leading principal components. A pair of intervals in that order is pruned if
their bounding boxes are more than epsilon apart. Otherwise they are split and joined recursively: by
Spark down to block level, then within each task. Leaf intervals are prefiltered on the leading half of
the dimensions before exact similarities are computed. Projection never increases a distance, so no
match is missed.

Pruning depends on the data. If vectors are spread evenly over many dimensions, no bounding boxes are
far apart and the cost is quadratic in the number of distinct vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from boletim.llm.components import connected_components, label_local_components
from boletim.llm.gram import gram_matrix
from boletim.llm.texts import limit_arrow_batch_size, lengths_to_offsets
from boletim.operators.skew import with_running_aggregates
from boletim.workspace import stage

# Prevents rounding error in the projection from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-6
# The equivalent tolerance for the prefilter, which computes dot products in single precision.
_PREFILTER_TOLERANCE = 1e-3
_VALUES_PER_BLOCK = 2**21


@dataclass(frozen=True)
class GridJoinConfig:
    """Similarity join settings. Vectors match if their cosine similarity is at least ``threshold``.

    The other settings only affect performance. Each task joins two blocks of at most ``block`` vectors,
    splitting them down to ``leaf`` vectors. Above block level, intervals split into ``fan_out`` parts.
    """

    threshold: float = 0.9
    dimensions: int = 12
    block: int = 32768
    leaf: int = 512
    fan_out: int = 16

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + _TOLERANCE

    def block_size(self, n_vectors: int, dim: int, n_cores: int) -> int:
        """Return the largest block size that fits in memory and allows two tiles per core.

        Larger blocks reduce shuffle volume, since each vector is replicated once per nearby block.
        """
        target_size = max(self.leaf, math.ceil(n_vectors / (2 * math.sqrt(n_cores))))
        return max(1, min(self.block, _VALUES_PER_BLOCK // dim, target_size))


def find_similar_vector_groups(
    vectors: DataFrame, config: GridJoinConfig = GridJoinConfig()
) -> DataFrame:
    """Group similar vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Cosine similarity of ``embedding`` is computed in double precision, and ``n_links`` counts the matches.
    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of
    different dimensions never match. Identical vectors match each other but are deduplicated before the
    join. Rows with duplicate ids count as separate vectors. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked ``kept``.

    An outlier with very many dimensions does not increase the memory used for other vectors. Empty input
    produces no rows, and other columns are ignored.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    # Casting float to double is lossless, so defer it until a task needs it.
    is_float32 = (
        vectors.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    values = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_values = F.when(
        is_finite & F.exists(values, lambda value: value != 0), values
    )
    digest = F.struct(*(F.xxhash64(F.lit(seed), "values") for seed in range(2)))
    hashed = vectors.select("vec_id", valid_values.alias("values")).withColumn(
        "digest", digest
    )
    by_digest = hashed.dropna(subset="values").groupBy("digest")
    nodes = by_digest.agg(F.first("values"), F.count("*"), F.min("vec_id")).toDF(
        "digest", "values", "copies", "first"
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    axes = _principal_axes(nodes)
    matches = stage(_join_blocks(_sort_by_grid_cell(nodes, axes, config), axes, config))
    components = connected_components(
        matches.filter("node != root").select("node", "root")
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = (
        nodes.drop("values")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    # Stage the aggregate so that Spark can split a skewed component in the join.
    component_ids = stage(
        members.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    labelled_nodes = members.join(component_ids, "component")
    component_id = F.coalesce("component_id", "vec_id")
    return hashed.join(labelled_nodes, "digest", "left").select(
        "vec_id",
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _normalize_rows(values: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``dim`` dimensions."""
    lengths = pc.list_value_length(values).to_numpy()
    flat = pc.list_flatten(values).to_numpy()
    offsets = lengths_to_offsets(lengths)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    exponents = np.frexp(np.maximum.reduceat(np.abs(flat), offsets[:-1]))[1]
    flat = np.ldexp(flat.astype(np.float64), -np.repeat(exponents, lengths))
    flat /= np.repeat(np.sqrt(np.add.reduceat(flat * flat, offsets[:-1])), lengths)
    if (lengths == dim).all():
        return flat.reshape(-1, dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = flat[
        np.arange(len(flat)) - np.repeat(offsets[:-1], lengths) < dim
    ]
    return matrix


def _principal_axes(nodes: DataFrame) -> np.ndarray:
    """Return the covariance eigenvectors of the distinct vectors by descending eigenvalue, using per-task sums."""
    dim = nodes.agg(F.mode(F.size("values"), deterministic=True)).first()[0] or 1

    def to_augmented_matrix(values: pa.Array) -> np.ndarray:
        return np.vstack([_normalize_rows(values, dim).T, np.ones(len(values))])

    gram = gram_matrix(nodes.select("values"), to_augmented_matrix, dim + 1)
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / max(
        gram[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1]


def _sort_by_grid_cell(
    nodes: DataFrame, axes: np.ndarray, config: GridJoinConfig
) -> DataFrame:
    """Add each node's projected ``point``, its ``rank`` in grid cell order and its ``block``."""
    block_size = config.block_size(
        nodes.count(), len(axes), nodes.sparkSession.sparkContext.defaultParallelism
    )
    axes = axes[:, : config.dimensions]

    @F.arrow_udf("array<double>")
    def project(values: pa.Array) -> pa.Array:
        points = _normalize_rows(values, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1, dtype=np.int32) * axes.shape[1], points.ravel()
        )

    projected = nodes.select(
        "node", "copies", "values", project("values").alias("point")
    )
    cell = F.transform("point", lambda coordinate: F.floor(coordinate / config.epsilon))
    ranked = with_running_aggregates(
        projected.withColumn("cell", cell), [], ["cell", "node"], {"rank": F.lit(1)}
    ).drop("cell")
    return stage(ranked.withColumn("block", F.expr(f"(rank - 1) DIV {block_size}")))


def _find_candidate_block_pairs(ranked: DataFrame, config: GridJoinConfig) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` that remain after recursive bounding-box pruning."""
    extents = (
        F.coalesce(F.max(extent), F.lit(1))
        for extent in (F.col("block") + 1, F.size("point"))
    )
    n_blocks, n_dimensions = ranked.agg(*extents).first()

    def agg_per_axis(agg_func, column: str):
        return F.array(*(agg_func(F.col(column)[axis]) for axis in range(n_dimensions)))

    boxes = ranked.groupBy("block").agg(
        agg_per_axis(F.min, "point"), agg_per_axis(F.max, "point")
    )
    boxes = stage(boxes.toDF("block", "low", "high"))
    squared_gaps = (
        f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
        for i in range(n_dimensions)
    )
    within_epsilon = F.expr(" + ".join(squared_gaps)) <= config.epsilon**2

    span = config.fan_out
    while span < n_blocks:
        span *= config.fan_out
    pairs = ranked.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    while span > 1:
        span //= config.fan_out
        intervals = boxes.groupBy(F.expr(f"block DIV {span}")).agg(
            agg_per_axis(F.min, "low"), agg_per_axis(F.max, "high")
        )
        for side in ("a", "b"):
            children = F.expr(
                f"explode(sequence({side} * {config.fan_out}, ({side} + 1) * {config.fan_out} - 1))"
            )
            pairs = pairs.withColumn(side, children).join(
                intervals.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = pairs.filter((F.col("a") <= F.col("b")) & within_epsilon).select(
            "a", "b"
        )
    return pairs


def _join_blocks(
    ranked: DataFrame, axes: np.ndarray, config: GridJoinConfig
) -> DataFrame:
    """Join each candidate block pair and return every matched ``node`` with its local ``n_links`` and component ``root``.

    A cluster of near-duplicates therefore produces one row per member and block pair, not one per edge.
    Recomputing the projection in the task is cheaper than shuffling the projected points.
    """
    leading_axes = axes[:, : max(config.dimensions, len(axes) // 2)]

    def join_tile(tile: pa.Table) -> pa.Table:
        lengths = pc.list_value_length(tile["values"])
        length_groups = (
            tile.filter(pc.equal(lengths, length)) for length in lengths.unique()
        )
        return pa.concat_tables(
            _join_tile(config, leading_axes, group) for group in length_groups
        )

    tile_blocks = _find_candidate_block_pairs(ranked, config).select(
        "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")
    )
    tiles = ranked.drop("point").join(tile_blocks, "block").groupBy("a", "b")
    return tiles.applyInArrow(join_tile, "node bigint, n_links bigint, root bigint")


def _join_tile(config: GridJoinConfig, axes: np.ndarray, tile: pa.Table) -> pa.Table:
    """Run the similarity join between blocks ``a`` and ``b``. All vectors must have the same dimension."""
    tile = tile.sort_by("rank")
    node_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = _normalize_rows(
        tile["values"], max(len(tile["values"][0]), len(axes))
    )
    projected = unit_vectors[:, : len(axes)] @ axes
    points, bound_vectors = np.ascontiguousarray(
        projected[:, : config.dimensions]
    ), _upper_bound_vectors(projected)
    n_links, roots = np.zeros(len(node_ids), np.int64), np.arange(len(node_ids))

    def join_intervals(left: slice, right: slice) -> None:
        nonlocal roots
        pts_a, pts_b = points[left], points[right]
        gap = np.maximum(
            np.maximum(
                pts_a.min(axis=0) - pts_b.max(axis=0),
                pts_b.min(axis=0) - pts_a.max(axis=0),
            ),
            0,
        )
        if gap @ gap > config.epsilon**2:
            return
        if max(len(pts_a), len(pts_b)) > config.leaf:
            for left_half in _bisect_interval(left):
                for right_half in _bisect_interval(right):
                    if left_half.start <= right_half.start:
                        join_intervals(left_half, right_half)
            return
        candidates = (
            bound_vectors[left] @ bound_vectors[right].T
            >= config.threshold - _PREFILTER_TOLERANCE
        )
        if not candidates.any():
            return
        a, b = (
            np.flatnonzero(candidates.any(axis=1)) + left.start,
            np.flatnonzero(candidates.any(axis=0)) + right.start,
        )
        rows, columns = np.nonzero(
            unit_vectors[a] @ unit_vectors[b].T >= config.threshold
        )
        a, b = a[rows], b[columns]
        a, b = a[a < b], b[a < b]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        if (roots[a] != roots[b]).any():
            roots = label_local_components(roots[a], roots[b], len(node_ids))[roots]

    intervals = [
        slice(*np.searchsorted(block_ids, [block, block + 1]))
        for block in (tile["a"][0].as_py(), tile["b"][0].as_py())
    ]
    if all(interval.start < interval.stop for interval in intervals):
        join_intervals(*intervals)
    has_match = n_links > 0
    return pa.table(
        {
            "node": node_ids[has_match],
            "n_links": n_links[has_match],
            "root": node_ids[roots[has_match]],
        }
    )


def _upper_bound_vectors(projected: np.ndarray) -> np.ndarray:
    """Append the residual norm to projected unit vectors, making dot products an upper bound on cosine similarity."""
    residual_norms = np.sqrt(np.maximum(1 - np.square(projected).sum(axis=1), 0))
    return np.column_stack([projected, residual_norms]).astype(np.float32)


def _bisect_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    return (
        [slice(interval.start, middle), slice(middle, interval.stop)]
        if middle > interval.start
        else [interval]
    )
