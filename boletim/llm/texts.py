"""Executor-side helpers for Arrow text batches: chunking, byte buffers, word splitting and hashing."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 * 1024**2
BATCH_BYTES = 8 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[..., Iterator[pa.RecordBatch]], *args
) -> Callable:
    """Return a ``mapInArrow`` function that runs ``func(*args, batches)`` and then releases memory."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(*args, batches)
        release_memory()

    return wrapper


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``max_bytes``, with nulls as "". Empty input yields one empty chunk."""
    texts = texts.fill_null("")
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to each chunk of texts. ``func`` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, max_bytes)]
        )
        release_memory()
        return values

    limit_arrow_batch_size(spark)
    return F.arrow_udf(apply, return_type)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array that has no nulls."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data_buffer = values.buffers()
    start = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, values.offset + 1
    )[-1]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at ``offsets``, which are in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` per segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class EncodedWords(NamedTuple):
    """A chunk's words as ``codes`` into ``vocabulary``. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def split_words(texts: pa.Array, fold_case: bool = True) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. ``fold_case`` lowercases A-Z only."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts) if fold_case else texts
    )
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = lengths_to_offsets(segment_sums(is_word, offsets))
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, as defined by :func:`split_words`, without materializing them."""
    data, offsets = to_byte_buffer(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_word_start[text_starts] = in_word[text_starts]
    return pa.array(segment_sums(is_word_start, offsets))
