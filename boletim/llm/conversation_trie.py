"""Build a trie of conversation prefixes and compute the tokens saved by prefix sharing.

Each distinct prefix of turns is a node. A turn is hashed on its position, role and text, and the running
sum of these hashes gives the node's key, so one aggregation builds the trie regardless of its depth.
Two different prefixes collide with a probability of one in 2**128. Subtree totals are computed by
:mod:`boletim.llm.tree_contraction`.

Running sums are range-partitioned, so no conversation has to fit in one task. Nodes are partially
aggregated before the shuffle, which avoids skew when many conversations start with the same turn.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.texts import limit_arrow_batch_size
from boletim.llm.tree_contraction import subtree_totals
from boletim.operators.skew import with_running_aggregates, salted_join
from boletim.workspace import RowCounter, stage

_DIGEST_HALVES = ("high", "low")
# Salt a parent's join key once its child count reaches both this fraction of all nodes and this minimum.
_CROWDED_SHARE, _CROWDED_MINIMUM = 1 / 1024, 32


class Trie(NamedTuple):
    """A trie of conversation prefixes.

    ``nodes`` has one row per ``node``, an id that is only valid within this trie, with these columns:

    - ``conv_id``: the smallest id among the conversations that share the prefix.
    - ``depth``: the number of turns in the prefix.
    - ``parent``, ``parent_conv_id``: the parent's ``node`` and ``conv_id``, null for the root.
    - ``n_convs``: the number of conversations that share the prefix.
    - ``n_children``: the number of child nodes.
    - ``n_leaves``: the number of leaves in the subtree.
    - ``saved_tokens``: the tokens saved in the subtree by processing each node's last turn once
      instead of once per conversation.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``digest`` of ``role`` and ``text``, and ``n_tokens``.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls first), role and text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped and other columns
    are ignored. Text is hashed in full regardless of length, and ``n_tokens`` is its UTF-8 byte count.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.select("conv_id", "turn", role, text).dropna(subset="conv_id")
    with_row_id = valid_turns.withColumn("copy", F.monotonically_increasing_id())
    return with_running_aggregates(
        with_row_id, ["conv_id"], ["turn", "role", "text", "copy"], {"depth": F.lit(1)}
    ).select(
        "conv_id",
        "depth",
        F.unhex(
            F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
        ).alias("digest"),
        F.octet_length("text").cast("long").alias("n_tokens"),
    )


def build_trie(
    numbered_turns: DataFrame, conversations: DataFrame | None = None
) -> Trie:
    """Build a trie from the output of :func:`number_turns`. Override ``n_tokens`` to use other token counts.

    ``conversations`` may supply additional ``conv_id`` values, which have no turns and end at the root.
    Identical conversations share all their nodes. With no conversations, the trie is empty and has no root.
    """
    prefixes = _steps(
        stage(numbered_turns.select("conv_id", "depth", "digest", "n_tokens")),
        conversations,
    )
    node_counter = RowCounter()
    nodes = stage(node_counter.watch(_build_nodes(prefixes)))
    parents = nodes.filter("n_children > 0").select("name", "node", "conv_id")
    skew_threshold = max(_CROWDED_MINIMUM, int(node_counter.rows() * _CROWDED_SHARE))
    tree = salted_join(
        nodes,
        parents.toDF("above", "parent", "parent_conv_id"),
        ["above"],
        rows_per_task=skew_threshold,
    )
    tree = stage(tree.drop("name", "above"))

    node_metrics = {
        "n_leaves": F.expr("int(n_children = 0)"),
        "saved_tokens": F.expr("(n_convs - 1) * n_tokens"),
    }
    totals = subtree_totals(tree.withColumns(node_metrics), list(node_metrics))
    node_columns = [
        "node",
        "conv_id",
        "depth",
        "parent",
        "parent_conv_id",
        "n_convs",
        "n_children",
    ]
    terminal_keys = stage(
        prefixes.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    )
    ends = salted_join(
        terminal_keys,
        nodes.select("name", "node"),
        ["name"],
        "inner",
        rows_per_task=skew_threshold,
    )
    return Trie(
        tree.select(*node_columns).join(totals, "node"), ends.select("conv_id", "node")
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated ids of conversations ending there.

    Ids are sorted and serialized in parallel across range partitions. SHA-256 cannot be parallelized,
    so each node's chunks are then streamed through a single hasher, one chunk at a time.
    """
    limit_arrow_batch_size(trie.ends.sparkSession)
    sorted_ends = (
        stage(trie.ends)
        .repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
    )
    chunks = sorted_ends.mapInArrow(
        _serialize_ids, "node bigint, first bigint, ids binary"
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
    digests = sorted_chunks.mapInArrow(
        _hash_id_chunks, "node bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _steps(numbered_turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation and prefix, with the node key (``name``) and parent key (``above``)."""
    turn_hashes = {
        f"own_{half}": F.xxhash64(F.lit(half), "depth", "digest").cast("decimal(20, 0)")
        for half in _DIGEST_HALVES
    }
    hashed = numbered_turns.withColumns(turn_hashes).drop("digest")
    prefix_sums = with_running_aggregates(
        hashed,
        ["conv_id"],
        ["depth"],
        {half: F.col(f"own_{half}") for half in _DIGEST_HALVES},
    )
    key_template = "unhex(md5(concat_ws(' ', {}, {}, {})))"
    prefixes = stage(
        prefix_sums.selectExpr(
            "bigint(conv_id)",
            "bigint(depth)",
            "n_tokens",
            f"{key_template.format('depth', 'high', 'low')} AS name",
            f"{key_template.format('depth - 1', 'high - own_high', 'low - own_low')} AS above",
        )
    )
    conv_ids = prefixes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna()).distinct()
    return prefixes.union(
        conv_ids.selectExpr("conv_id", "0", "0", key_template.format(0, 0, 0), "NULL")
    )


def _build_nodes(prefixes: DataFrame) -> DataFrame:
    nodes = stage(
        prefixes.groupBy("name", "above", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("n_tokens").alias("n_tokens"),
        )
    )
    child_counts = nodes.groupBy("above").count().toDF("name", "n_children")
    with_child_counts = nodes.join(child_counts, "name", "left").fillna(0, "n_children")
    return with_child_counts.withColumn("node", F.monotonically_increasing_id())


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["node"].to_numpy(), prepend=-1))
        id_lists = pa.ListArray.from_arrays(
            np.append(starts, len(batch)).astype(np.int32),
            batch["conv_id"].cast("string"),
        )
        ids = pc.binary_join(id_lists, ",").cast("binary")
        yield pa.record_batch(
            {
                "node": batch["node"].take(starts),
                "first": batch["conv_id"].take(starts),
                "ids": ids,
            }
        )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_node, hasher = None, None
    schema = pa.schema({"node": pa.int64(), "ends_sha256": pa.string()})
    for batch in batches:
        digests = {}
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == current_node:
                hasher.update(b"," + ids)
                continue
            if hasher:
                digests[current_node] = hasher.hexdigest()
            current_node, hasher = node, hashlib.sha256(ids)
        yield pa.record_batch([list(digests), list(digests.values())], schema=schema)
    if hasher:
        yield pa.record_batch([[current_node], [hasher.hexdigest()]], schema=schema)
