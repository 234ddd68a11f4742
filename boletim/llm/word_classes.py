"""Cluster words into classes by the recurrent network's mean hidden state before each word.

Softmax logits are linear in the hidden state, so the mean state before a word is all that its output
weights can learn about it. Words with similar means can share those weights with little loss.
Clustering is top-down, following Boley, "Principal Direction Divisive Partitioning" (1998).
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.gru import Network

# Fixed-point scale: integer sums are deterministic regardless of aggregation order.
_STATE_SCALE = 2**12


def state_sums_ddl(hidden_size: int) -> str:
    return ", ".join(
        ["entry bigint", *(f"unit_{unit} bigint" for unit in range(hidden_size))]
    )


def state_sums(
    network: Network, symbol_of: np.ndarray, window: int, lessons: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial sums of the hidden states preceding each vocabulary entry in ``lessons``."""
    sums = np.zeros((network.hidden, len(symbol_of)))
    for entries in lessons:
        for positions, states in network.states_before(symbol_of[entries], window):
            entry_ids = entries[positions].astype(np.intp)
            for total, activations in zip(sums, states.astype(np.float64)):
                np.add.at(total, entry_ids, activations)
    observed_ids = np.flatnonzero(sums.any(axis=0))
    unit_sums = {
        f"unit_{i}": np.rint(total[observed_ids] * _STATE_SCALE).astype(np.int64)
        for i, total in enumerate(sums)
    }
    yield pa.record_batch({"entry": observed_ids, **unit_sums})


def mean_states(sums: DataFrame, first_entry: int, counts: np.ndarray) -> np.ndarray:
    """Return the mean preceding hidden state for ``len(counts)`` entries starting at ``first_entry``.

    Only those entries are collected to the driver.
    """
    unit_cols = sums.columns[1:]
    selected = sums.filter(
        F.col("entry").between(first_entry, first_entry + len(counts) - 1)
    )
    totals = (
        selected.groupBy("entry")
        .agg(*(F.sum(unit).cast("float").alias(unit) for unit in unit_cols))
        .toArrow()
    )
    means = np.zeros((len(counts), len(unit_cols)))
    means[totals["entry"].to_numpy() - first_entry] = np.column_stack(
        [totals[unit].to_numpy() for unit in unit_cols]
    )
    return means / (counts[:, None] * _STATE_SCALE)


def cluster_by_bisection(
    points: np.ndarray, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Label each point by repeatedly splitting the cluster with the largest weighted scatter on its principal axis.

    Identical points are never separated, so there may be fewer than ``n_classes`` clusters.
    Empty input returns an empty array.
    """
    labels = np.zeros(len(points), np.int32)
    split_heap = []

    def enqueue_split(label: int, members: np.ndarray) -> None:
        centered = points[members] - np.average(
            points[members], axis=0, weights=weights[members]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            (centered.T * weights[members]) @ centered
        )
        side = centered @ eigenvectors[:, -1] > 0
        split_mask = side != side[0]
        if split_mask.any():
            heapq.heappush(
                split_heap,
                (-eigenvalues[-1], label, members[~split_mask], members[split_mask]),
            )

    if len(points):
        enqueue_split(0, np.arange(len(points)))
    for new_label in range(1, n_classes):
        if not split_heap:
            break
        _, parent_label, left_members, right_members = heapq.heappop(split_heap)
        labels[right_members] = new_label
        enqueue_split(parent_label, left_members)
        enqueue_split(new_label, right_members)
    return labels
