"""Distributed Gram matrix computation, without collecting the vectors on one machine."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boletim.llm.texts import limit_arrow_batch_size

_MATRIX_ROWS_DDL = "line bigint, entries array<double>"


def gram_matrix(
    df: DataFrame, to_column_vectors: Callable[[pa.Array], np.ndarray], dim: int
) -> np.ndarray:
    """Sum the outer products of the vectors that ``to_column_vectors`` builds from a single-column DataFrame.

    Each task computes a partial matrix. These are shuffled by row and summed, so the driver collects only one matrix.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            vectors = to_column_vectors(batch[0])
            total += vectors @ vectors.T
        yield _nonzero_rows_to_batch(total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _nonzero_rows_to_batch(_sum_matrix_rows(batches, dim))

    limit_arrow_batch_size(df.sparkSession)
    rows = (
        df.mapInArrow(compute_partial_gram, _MATRIX_ROWS_DDL)
        .repartition("line")
        .mapInArrow(merge, _MATRIX_ROWS_DDL)
    )
    return _sum_matrix_rows(rows.toArrow().to_batches(), dim)


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an array of equal-length lists to a float64 matrix with one row per list."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), dim)
    )


def _nonzero_rows_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    row_ids = np.flatnonzero(matrix.any(axis=1))
    offsets = np.arange(len(row_ids) + 1, dtype=np.int32) * len(matrix)
    return pa.record_batch(
        {
            "line": row_ids,
            "entries": pa.ListArray.from_arrays(offsets, matrix[row_ids].ravel()),
        }
    )


def _sum_matrix_rows(batches: Iterable[pa.RecordBatch], dim: int) -> np.ndarray:
    total = np.zeros((dim, dim))
    for batch in batches:
        for row_id, entries in zip(
            batch["line"].to_numpy(), as_matrix(batch["entries"], dim)
        ):
            total[row_id] += entries
    return total
