"""Near-duplicate detection using HyperMinHash LSH, verified by exact Jaccard similarity on shingle sets.

1. Compute a 512-byte sketch of each text. Texts with the same shingle set collapse into one node,
   so many exact duplicates cost no more than a single document.
2. Assign nodes that match on a band of registers to the same LSH bucket.
3. Compare each node with one pivot from its buckets, which merges large groups of near duplicates
   in linear time.
4. Apply an exact prefix filter to buckets that are still oversized, e.g. pages from one template.
5. Estimate the similarity of the remaining pairs (same bucket, different components) in tiles of
   bounded size. Nodes connected by candidate pairs form a candidate cluster.
6. Tile the texts of each candidate cluster and verify its candidate pairs exactly.

Tiles emit only the edges that merge components, so no step materializes all pairs in a group.
Runtime is quadratic only for a candidate cluster whose members all fall just below the threshold
despite having almost no unique shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm import hyperminhash
from boletim.llm.components import to_star_edges, connected_components
from boletim.llm.hyperminhash import (
    BUCKETS,
    estimate_jaccard,
    decode_registers,
    shingle_sets,
)
from boletim.llm.rows import document_key, replicate_documents, join_findings
from boletim.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    offsets_to_segment_ids,
    make_text_udf,
    release_memory,
    with_memory_release,
    to_struct_array,
)
from boletim.workspace import stage

_SKETCH_DDL = "n_shingles bigint, digest binary, registers binary"
_EDGES_DDL = "node bigint, component bigint"
_MIN_MAX_AGGREGATES = {
    "min_node": F.min,
    "max_node": F.max,
    "min_component": F.min,
    "max_component": F.max,
}
_SHINGLE_STATS_DDL = "shingle bigint, min_node bigint, max_node bigint, min_component bigint, max_component bigint"
_SHINGLE_STATS_CHUNK_BYTES = 1024**2
_SETS_PER_BATCH = 4096
# Long texts get a higher weight so that a tile holds fewer of them.
_SHINGLES_PER_WEIGHT = 2000
# Pairs within a subgroup (the ``camp`` column) are never compared. A subgroup is either a component
# or this sentinel group of nodes that cannot match each other.
_SINGLETON_GROUP = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: documents match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    With the defaults, a pair exactly at the threshold is missed a few times in a million, because
    it shares none of its 51 bands or is underestimated by more than ``deviations`` standard errors.
    More similar pairs are missed far less often. A lower threshold needs fewer ``band_rows``. A bucket
    with more than ``crowd`` components is oversized. ``crowd`` and ``tile_side`` affect only performance.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5
    band_rows: int = 5
    deviations: float = 4.75
    tile_side: int = 512
    crowd: int = 64

    @property
    def least_estimate(self) -> float:
        return self.threshold - self.deviations * math.sqrt(
            self.threshold * (1 - self.threshold) / BUCKETS
        )

    def reached(self, intersection_size, union_size):
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def links(self, one: np.ndarray, other: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(one, other, assume_unique=True))
        return self.reached(
            intersection_size, len(one) + len(other) - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle. Null and blank texts yield none and never match. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. Rows with duplicate ids
    are separate documents, and ``component_id`` is null only if all ids in the component are null.
    Texts are never truncated. Empty input returns no rows, and other columns are ignored.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each group, unchanged. Identical rows are also deduplicated."""
    copies = F.bool_or("stays").cast("int").alias("copies")
    return replicate_documents(
        docs,
        _assign_groups(docs, similarity)
        .groupBy("key")
        .agg(copies, F.count("*").alias("n_rows")),
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(_sketch_texts, similarity.width), _SKETCH_DDL
    )
    sketches = stage(
        docs.select(document_key(), sketch_udf("text").alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    sketches = sketches.withColumn(
        "place", F.struct(F.isnull("key.doc_id").alias("is_unnamed"), "key")
    )
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("place").alias("first"), F.first("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _with_component_labels(
        nodes.select("node", "digest", "first"),
        _find_components(docs, nodes, similarity),
    )
    # Stage aggregates before joining them back; otherwise Spark cannot split a skewed join key.
    representatives = stage(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    digest_groups = members.select("digest", "component").join(
        representatives, "component"
    )
    representative = F.coalesce("first", "place")
    return sketches.join(digest_groups, "digest", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        representative["key"]["doc_id"].alias("component_id"),
        (representative == F.col("place")).alias("stays"),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # A set can match a different set only if it still meets the threshold with one shingle added.
    eligible_nodes = nodes.filter(
        similarity.reached(F.col("n_shingles"), F.col("n_shingles") + 1)
    )
    bands = eligible_nodes.select("node", "registers").mapInArrow(
        with_memory_release(_generate_lsh_bands, similarity.band_rows),
        "node bigint, bucket bigint",
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = stage(bands.join(stage(shared_buckets.drop("size")), "bucket"))

    components = connected_components(
        _verify_pairs(
            docs, nodes, _find_pivot_pairs(members, nodes, similarity), similarity
        )
    )

    members = stage(
        _with_component_labels(
            members.select("bucket", "node", F.lit(1).alias("weight")), components
        )
    )
    pruned_nodes = _loners(docs, nodes, members, similarity)
    sketch_tiles = _build_tiles(
        _assign_subgroups(members, pruned_nodes),
        nodes.select("node", "n_shingles", "registers"),
        similarity.tile_side,
    )
    candidate_clusters = connected_components(
        sketch_tiles.mapInArrow(
            with_memory_release(_find_candidate_edges, similarity), _EDGES_DDL
        )
    )
    if candidate_clusters.isEmpty():
        return components
    cluster_members = candidate_clusters.toDF("node", "bucket").union(
        candidate_clusters.select("component", "component").distinct()
    )
    weights = nodes.select(
        "node", (1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    )
    members = _assign_subgroups(
        _with_component_labels(cluster_members.join(weights, "node"), components),
        pruned_nodes,
    )
    text_tiles = _build_tiles(
        members, _get_node_texts(docs, nodes, cluster_members), similarity.tile_side
    )
    return connected_components(
        components.union(
            text_tiles.mapInArrow(
                with_memory_release(_find_exact_edges, similarity), _EDGES_DDL
            )
        )
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _loners(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes in oversized buckets that cannot match each other unless they already share a component.

    The smaller set in a matching pair shares at least 2t / (1 + t) of its shingles, so the other set
    must contain one of its rarest few (the prefix filter of Xiao et al., 2008). The rarest shingles
    are those exclusive to one component across the oversized buckets. A node whose entire prefix is
    exclusive cannot be the smaller set in a matching pair.
    """
    oversized_buckets = (
        members.groupBy("bucket")
        .agg(F.count_distinct("component").alias("n"))
        .filter(f"n > {similarity.crowd}")
    )
    bucket_nodes = stage(
        members.join(stage(oversized_buckets), "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )
    if bucket_nodes.isEmpty():
        return bucket_nodes.select("node")
    texts = _get_node_texts(docs, nodes, bucket_nodes).join(bucket_nodes, "node")
    by_shingle = texts.mapInArrow(
        with_memory_release(_compute_shingle_stats, similarity.width),
        _SHINGLE_STATS_DDL,
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        *(agg_func(name).alias(name) for name, agg_func in _MIN_MAX_AGGREGATES.items())
    )
    # Counting each shingle for at most two nodes avoids a join on shingles, and can only reduce pruning.
    counted_node = F.explode(F.array_distinct(F.array("min_node", "max_node"))).alias(
        "node"
    )
    exclusive_counts = (
        shingle_stats.filter("min_component = max_component")
        .select(counted_node)
        .groupBy("node")
        .count()
    )
    node_stats = (
        bucket_nodes.join(nodes.select("node", "n_shingles"), "node")
        .join(exclusive_counts, "node", "left")
        .fillna(0, "count")
    )
    may_link = similarity.reached(
        F.col("n_shingles") - F.col("count"), F.col("n_shingles") + F.col("count")
    )
    flagged_nodes = stage(
        node_stats.select("node", "component", may_link.alias("may_link"))
    )
    # Prune whole components only; otherwise the two parts of a component would be paired with each other.
    return stage(
        flagged_nodes.join(
            stage(flagged_nodes.filter("may_link").select("component").distinct()),
            "component",
            "left_anti",
        )
    )


def _assign_subgroups(members: DataFrame, pruned_nodes: DataFrame) -> DataFrame:
    labeled = members.join(
        pruned_nodes.select("node", F.lit(_SINGLETON_GROUP).alias("camp")),
        "node",
        "left",
    )
    return labeled.withColumn("camp", F.coalesce("camp", "component"))


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both sides of each pair ``a``, ``b``, as ``left`` and ``right``."""
    return (
        pairs.select("a", "b")
        .join(node_values.toDF("b", "right"), "b")
        .join(node_values.toDF("a", "left"), "a")
    )


def _find_pivot_pairs(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node with its most frequent pivot across bands, keeping pairs with similar sketches."""

    @F.arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            estimate_jaccard(decode_registers(left), decode_registers(right))
        )

    pairs = (
        members.filter("node != pivot")
        .groupBy("node")
        .agg(F.mode("pivot", deterministic=True))
        .toDF("a", "b")
    )
    sketch_pairs = _join_pair_values(pairs, nodes.select("node", "registers"))
    return stage(
        sketch_pairs.filter(
            estimate_similarity("left", "right") >= similarity.least_estimate
        ).select("a", "b")
    )


def _build_tiles(members: DataFrame, payloads: DataFrame, side: int) -> DataFrame:
    """Split each bucket into tiles covering every pair with a node outside the bucket's largest subgroup.

    Nodes outside that subgroup are hashed to the rows of a grid and all members to its columns, with a
    total ``weight`` of about ``side`` per row or column. A tile is a list of nodes with their ``payloads``.
    """
    subgroup_weights = members.groupBy("bucket", "camp").agg(
        F.sum("weight").alias("weight")
    )
    largest_subgroup = F.max(F.struct("weight", "camp")).alias("main")
    buckets = subgroup_weights.groupBy("bucket").agg(
        F.sum("weight").alias("total"), largest_subgroup
    )
    grids = buckets.filter("total > main.weight").selectExpr(
        "bucket",
        "main.camp AS main",
        f"ceil((total - main.weight) / {side}) AS height",
        f"ceil(total / {side}) AS width",
    )
    grid_members = members.join(stage(grids), "bucket").join(payloads, "node")
    grid_members = grid_members.withColumns(
        {
            "own_row": F.expr("if(camp = main, -1, pmod(xxhash64(node, 1), height))"),
            "own_column": F.expr("pmod(xxhash64(node, 2), width)"),
        }
    )
    column_tiles_sql = "transform(sequence(0, height - 1), i -> i * width + own_column)"
    row_tiles_sql = "if(own_row < 0, array(), sequence(own_row * width, own_row * width + width - 1))"
    member_sql = f"""struct(
        {", ".join(payloads.columns)}, component, camp,
        own_row >= 0 AS is_outsider, own_row = tile DIV width AS in_row, own_column = tile % width AS in_column
    )"""
    tiled = grid_members.withColumn(
        "tile", F.expr(f"explode(array_union({column_tiles_sql}, {row_tiles_sql}))")
    )
    return (
        tiled.groupBy("bucket", "tile")
        .agg(F.collect_list(F.expr(member_sql)).alias("members"))
        .select("members")
    )


def _verify_pairs(
    docs: DataFrame, nodes: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose exact Jaccard similarity meets the threshold. Only texts in ``pairs`` are shuffled."""

    def compare_texts(left: pa.Array, right: pa.Array) -> list[bool]:
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = [
            hashes
            for chunk in iter_text_chunks(texts.dictionary)
            for hashes in shingle_sets(chunk, similarity.width)
        ]
        pair_indices = texts.indices.to_numpy().reshape(2, -1)
        return [
            similarity.links(sets[left_idx], sets[right_idx])
            for left_idx, right_idx in pair_indices.T
        ]

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        is_match = compare_texts(left, right)
        release_memory()
        return pa.array(is_match, pa.bool_())

    texts = _get_node_texts(
        docs, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node"))
    )
    return (
        _join_pair_values(pairs, stage(texts))
        .filter(is_similar("left", "right"))
        .select("a", "b")
    )


def _get_node_texts(
    docs: DataFrame, nodes: DataFrame, selected_nodes: DataFrame
) -> DataFrame:
    """Return one ``text`` for each ``node`` in ``selected_nodes``."""
    node_keys = stage(
        nodes.select("node", "first.key").join(selected_nodes, "node", "left_semi")
    )
    matched_docs = join_findings(docs.select("doc_id", "text"), node_keys, "inner")
    return matched_docs.groupBy("node").agg(F.first("row.text").alias("text"))


def _sketch_texts(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    return to_struct_array(
        n_shingles=pa.array([len(hashes) for hashes in sets], pa.int64()),
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            pa.binary(),
        ),
        registers=to_binary_array(
            hyperminhash.build_sketches(sets).ravel(),
            np.arange(len(sets) + 1) * BUCKETS,
        ),
    )


def _generate_lsh_bands(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SETS_PER_BATCH):
            chunk = batch.slice(start, _SETS_PER_BATCH)
            keys = hyperminhash.band_keys(decode_registers(chunk["registers"]), rows)
            yield pa.record_batch(
                {
                    "node": np.repeat(chunk["node"].to_numpy(), keys.shape[1]),
                    "bucket": keys.ravel(),
                }
            )


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the min and max node and component ids for each distinct shingle in a chunk."""
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], _SHINGLE_STATS_CHUNK_BYTES):
            sets = shingle_sets(texts, width)
            order = np.argsort(shingles := np.concatenate(sets).view(np.int64))
            shingles, rows = (
                shingles[order],
                row_offset
                + offsets_to_segment_ids(
                    lengths_to_offsets([len(hashes) for hashes in sets])
                )[order],
            )
            group_starts = np.flatnonzero(
                np.append(True, shingles[1:] != shingles[:-1])
            )
            id_columns = (
                batch[name].to_numpy()[rows] for name in ("node", "component")
            )
            aggregates = [
                ufunc.reduceat(values, group_starts)
                for values in id_columns
                for ufunc in (np.minimum, np.maximum)
            ]
            yield pa.record_batch(
                [shingles[group_starts], *aggregates], ["shingle", *_MIN_MAX_AGGREGATES]
            )
            row_offset += len(texts)


def _iter_candidate_matches(
    similarity: SimilarityConfig,
    tile: pa.StructArray,
    size: np.ndarray,
    registers: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row member's index with the indices of its candidates in the tile's column, highest estimate first."""
    node, component, subgroup, outside_largest, in_row, in_column = (
        tile.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "component", "camp", "is_outsider", "in_row", "in_column")
    )
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(in_column)
    left = rows[:, None]
    right = columns[None, :]
    min_estimate = similarity.least_estimate
    candidate_mask = (
        (component[left] != component[right])
        & (subgroup[left] != subgroup[right])
        & (~outside_largest[right] | (node[right] < node[left]))
        & similarity.reached(
            np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        )
    )
    for row_idx in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = columns[candidate_mask[row_idx]]
        estimates = estimate_jaccard(registers[rows[row_idx]], registers[candidates])
        if n_matches := np.count_nonzero(estimates >= min_estimate):
            yield rows[row_idx], candidates[np.argsort(-estimates)[:n_matches]]


def _find_candidate_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_batches = []
        for tile in (entry.values for entry in batch["members"]):
            size = tile.field("n_shingles").to_numpy()
            registers = decode_registers(tile.field("registers"))
            if matches := list(
                _iter_candidate_matches(similarity, tile, size, registers)
            ):
                indices, candidates = zip(*matches)
                node = tile.field("node").to_numpy()
                indices = np.repeat(
                    indices, [len(node_candidates) for node_candidates in candidates]
                )
                edge_batches.append(
                    to_star_edges(node[indices], node[np.concatenate(candidates)])
                )
        if edge_batches:
            yield to_star_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(edge_batches).columns
                )
            )


def _find_exact_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in (entry.values for entry in batch["members"]):
            sets = [
                hashes
                for texts in iter_text_chunks(tile.field("text"))
                for hashes in shingle_sets(texts, similarity.width)
            ]
            size = np.array([len(hashes) for hashes in sets])
            component = tile.field("component").to_numpy()
            labels = component.copy()
            for idx, candidates in _iter_candidate_matches(
                similarity, tile, size, hyperminhash.build_sketches(sets)
            ):
                for candidate in candidates:
                    if labels[idx] != labels[candidate] and similarity.links(
                        sets[idx], sets[candidate]
                    ):
                        labels[labels == labels[idx]] = labels[candidate]
            if (labels != component).any():
                yield to_star_edges(component, labels)
