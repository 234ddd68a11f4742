"""Test the grid order join against brute-force pairwise cosine similarity."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boletim.llm import embedding_dedup, queries
from boletim.llm.embedding_dedup import GridJoinConfig, find_similar_vector_groups
from tests.llm.corpus import (
    SAMPLE_SCALE,
    sort_rows,
    load_sample_table,
    find_component_min_ids,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_sorted_tuples

DDL = "vec_id bigint, embedding array<double>"


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    valid_vectors = [
        (index, vector)
        for index, vector in enumerate(unit_vectors)
        if vector is not None
    ]
    edges = [
        (i, j)
        for i, u in valid_vectors
        for j, v in valid_vectors
        if i != j and len(u) == len(v) and u @ v >= 0.9
    ]
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows)).tolist()
    return sort_rows(
        (vec_id, degree, root, vec_id == root)
        for vec_id, degree, root in zip(
            ids, degrees, find_component_min_ids(ids, edges)
        )
    )


@pytest.mark.parametrize(
    "join",
    [GridJoinConfig(), GridJoinConfig(dimensions=3, block=40, leaf=8, fan_out=4)],
    ids=["one block", "many"],
)
def test_groups_match_brute_force_reference(spark, join):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=8) + rng.normal(0, 0.2, (100, 8))
    vectors = [
        *rng.normal(size=(200, 8)).tolist(),
        *cluster.tolist(),
        *[cluster[0].tolist()] * 40,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [math.inf] * 8,
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [2.0, 4.0],
    ]
    rows = list(
        enumerate(
            vectors
            + edge_cases
            + edge_cases[:3]
            + [(cluster[1] * scale).tolist() for scale in (1e300, 1e-300)]
        )
    )
    rows += [rows[5], (6, vectors[250]), (None, vectors[7]), (None, None)]
    assert collect_sorted_tuples(
        find_similar_vector_groups(
            with_conflicting_columns(create_df(spark, DDL, rows)), join
        )
    ) == reference_duplicate_groups(rows)


def test_distant_blocks_are_pruned(spark):
    angles = np.linspace(0, 2 * np.pi, 640, endpoint=False)
    circle_df = create_df(
        spark,
        DDL,
        enumerate(
            np.column_stack([np.cos(angles), np.sin(angles), 0 * angles]).tolist()
        ),
    )
    nodes_df = circle_df.select(
        F.col("vec_id").alias("node"),
        F.lit(1).alias("copies"),
        F.col("embedding").alias("values"),
    )
    config = GridJoinConfig(threshold=0.999, block=10, fan_out=8)
    sorted_nodes = embedding_dedup._sort_by_grid_cell(
        nodes_df, embedding_dedup._principal_axes(nodes_df), config
    )
    assert (
        embedding_dedup._find_candidate_block_pairs(sorted_nodes, config).count()
        < 64 * 65 / 2 / 4
    )


@pytest.mark.parametrize("element, gap", [("double", 1e-12), ("float", 1e-6)])
def test_pairs_near_threshold_are_compared_in_double_precision(spark, element, gap):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9 - gap, 0.9 + gap] * 40:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    rows = list(
        enumerate(
            np.array(vectors, np.float32 if element == "float" else np.float64).tolist()
        )
    )
    df = create_df(spark, f"vec_id bigint, embedding array<{element}>", rows)
    actual = collect_sorted_tuples(
        find_similar_vector_groups(df, GridJoinConfig(block=50, leaf=16))
    )
    assert (
        actual == reference_duplicate_groups(rows)
        and [degree for _, degree, _, _ in actual] == [0, 0, 1, 1] * 40
    )


def test_block_size_bounds_memory_and_preserves_parallelism():
    config = GridJoinConfig()
    assert config.block_size(10**10, 64, 4000) == config.block
    assert config.block_size(10**10, 4096, 4000) == 512
    assert (
        math.comb(math.ceil(10**6 / config.block_size(10**6, 64, 4000)) + 1, 2)
        >= 2 * 4000
    )
    assert config.block_size(0, 1, 8) == config.leaf


def test_empty_table_returns_no_rows(spark):
    assert find_similar_vector_groups(create_df(spark, DDL, [])).isEmpty()


def test_similar_vectors_query_matches_reference(spark):
    rows = [
        (row["vec_id"], row["embedding"]) for row in load_sample_table("embeddings")
    ]
    assert collect_sorted_tuples(
        queries.similar_vectors(spark, get_data_dir(SAMPLE_SCALE))
    ) == reference_duplicate_groups(rows)


def test_vectors_are_not_padded_to_longest_vector(spark):
    rng = np.random.default_rng(2)
    long_vector = rng.normal(size=1_000_000)
    rows = list(
        enumerate(
            [
                *rng.normal(size=(600, 6)).tolist(),
                long_vector.tolist(),
                (long_vector + 0.1).tolist(),
            ]
        )
    )
    assert collect_sorted_tuples(
        find_similar_vector_groups(create_df(spark, DDL, rows))
    ) == reference_duplicate_groups(rows)

    tracemalloc.start()
    embedding_dedup._normalize_rows(pa.array([row[1] for row in rows]), 6)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 * 1024**2
