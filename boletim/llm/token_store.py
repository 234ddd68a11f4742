"""Store token ids in raw binary shards, with a minimal perfect hash index for lookup by document key.

Directory layout:

``shards/NNNNNN.bin``   raw little-endian token ids, sorted by ``doc_id`` within and across shards
``index/NNNNNN.npz``    a perfect hash function, plus a fingerprint, shard, offset and length per slot
``documents/``          a Parquet table of the keys, which are not stored in the index
``manifest.json``       the token dtype and shard sizes; written last, so it acts as the commit marker

A key is a ``doc_id`` and a ``copy`` number, the 0-based row number among rows with that id.
The key's CRC-32 selects the index file and its MD5 the slot. Tasks write to a temporary file and
then rename it, so writes are idempotent if a task fails or runs twice.
"""

import hashlib
import io
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim import filesystem
from boletim.llm.encoder import Encoder
from boletim.llm.perfect_hash import PerfectHash
from boletim.llm.texts import (
    BATCH_BYTES,
    to_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_byte_buffer,
    iter_text_chunks,
    with_memory_release,
)
from boletim.workspace import stage

SHARD_TEXT_BYTES = 256 * 1024**2
KEYS_PER_INDEX = 100_000

_MIN_SHARD_TEXT_BYTES = 1024**2
_TOKENS_PER_READ_TASK = 16 * 1024**2
_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_DDL = "shard int, offset bigint, n_tokens bigint"


class _ArrowDirectory:
    """A directory accessed through ``pyarrow.fs``, so it can be used on executors."""

    def __init__(self, uri: str):
        scheme, _, rest = uri.partition(":")
        self._storage, self._root = fs.FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
        )

    def open(self, name: str) -> pa.NativeFile:
        return self._storage.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        temp_path = f"{self._root}/_unfinished/{uuid.uuid4().hex}"
        with self._storage.open_output_stream(temp_path, compression=None) as file:
            yield file
        self._storage.move(temp_path, f"{self._root}/{name}")


class TokenStore:
    """Reader for key lookups from any process, such as a data loader. Does not require a Spark session."""

    def __init__(self, uri: str):
        self._folder = _ArrowDirectory(
            uri if ":" in uri else f"file:{Path(uri).resolve()}"
        )
        with self._folder.open("manifest.json") as file:
            manifest = json.loads(file.read())
        self.dtype = np.dtype(manifest["dtype"])
        self.index_files = manifest["index_files"]
        self.shard_starts = lengths_to_offsets(manifest["shard_tokens"])
        self._indexes: dict[int, tuple[PerfectHash, np.ndarray]] = {}

    def ids(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray:
        """Return a document's token ids using one index probe and one read. Raises KeyError for a missing key."""
        key = (f"{copy}" if doc_id is None else f"{copy}:{doc_id}").encode()
        digest = np.frombuffer(hashlib.md5(key).digest(), "<u8").reshape(1, 2)
        found, records = self.locate(zlib.crc32(key) % self.index_files, digest)
        if not found[0]:
            raise KeyError((doc_id, copy))
        return self.read(records["shard"][0], records["offset"], records["n_tokens"])

    def locate(
        self, index_file: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``digests`` found in the index, verified by fingerprint, and their records."""
        if index_file not in self._indexes:
            with self._folder.open(f"index/{index_file:06d}.npz") as file:
                arrays = np.load(io.BytesIO(file.read()))
            self._indexes[index_file] = (
                PerfectHash(arrays["level_bits"], arrays["words"]),
                arrays["records"],
            )
        perfect_hash, records = self._indexes[index_file]
        slots = perfect_hash.slots(digests)
        found = slots >= 0
        found[found] = records["fingerprint"][slots[found]] == digests[found, 1]
        return found, records[slots[found]]

    def read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the given token ranges from a shard and concatenate them."""
        itemsize = self.dtype.itemsize
        with self._folder.open(f"shards/{shard:06d}.bin") as file:
            chunks = [
                file.read_at(n * itemsize, offset * itemsize)
                for offset, n in zip(offsets.tolist(), lengths.tolist())
            ]
        return np.frombuffer(b"".join(chunks), self.dtype)

    def forget_indexes(self) -> None:
        self._indexes.clear()


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_index: int = KEYS_PER_INDEX,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write a new store at ``path``.

    Null and empty texts encode to just ``end_id``. Every row is written: null ids sort last, and rows
    with duplicate ids are ordered by a hash of their text. Empty input produces an empty store.
    Shards average ``shard_text_bytes`` of text and reach about twice that, unless a single text is longer.
    The driver reads the tokenizer file and otherwise collects only one token count per shard.
    """
    spark = docs.sparkSession
    if filesystem.children(spark, path):
        raise FileExistsError(path)
    uri = filesystem.qualify_path(spark, path)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    for name in ("shards", "index", "_unfinished"):
        filesystem.make_directory(spark, f"{uri}/{name}")
    limit_arrow_batch_size(spark)

    n_docs, n_bytes = docs.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_SHARD_TEXT_BYTES
    )
    # The input partition id is the final tiebreaker, so even heavily duplicated rows are spread across shards.
    keyed_df = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    n_shards = max(1, parallelism, math.ceil(n_bytes / shard_text_bytes))
    partitioned_df = _with_padding_rows(
        keyed_df, n_bytes // max(1, n_docs) + 1
    ).repartitionByRange(n_shards, *sort_keys)
    write_shard = with_memory_release(
        _write_shard, uri, spark.sparkContext.broadcast(definition), end_id
    )
    schema = _schema_with_doc_id(docs, f"row bigint, {_LOCATION_DDL}")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", "is_document"
    )
    locations_df = stage(sorted_df.mapInArrow(write_shard, schema))

    n_index_files = max(1, math.ceil(n_docs / keys_per_index))
    documents_df = stage(_with_copy_numbers(locations_df), f"{uri}/documents")
    _write_index(documents_df, uri, n_index_files)
    shard_sizes = dict(locations_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    manifest = {
        "dtype": Encoder(definition, end_id).dtype.str,
        "end_id": end_id,
        "documents": n_docs,
        "index_files": n_index_files,
        "shard_tokens": [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        ],
    }
    with _ArrowDirectory(uri).create("manifest.json") as file:
        file.write(json.dumps(manifest).encode())


def read_token_store(
    spark: SparkSession, path: str, keys: DataFrame | None = None
) -> DataFrame:
    """Look up ``keys`` (``doc_id``, ``copy``) in the index and read their token ids. Defaults to all stored keys.

    Returns ``doc_id``, ``copy``, ``start`` (the global token offset), ``n_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers. Keys missing from the store are dropped.
    """
    uri = filesystem.qualify_path(spark, path)
    store = TokenStore(uri)
    keys = spark.read.parquet(f"{uri}/documents") if keys is None else keys
    hashed_df = keys.select(
        "doc_id", F.col("copy").cast("long"), *_key_hash_columns(store.index_files)
    )
    locations_df = (
        hashed_df.hint("rebalance", "index_file")
        .sortWithinPartitions("index_file")
        .mapInArrow(
            partial(_lookup_locations, uri),
            _schema_with_doc_id(keys, f"copy bigint, {_LOCATION_DDL}"),
        )
    )
    # Location rows are tiny compared to the tokens they point to, so Spark would otherwise use too few partitions.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(store.shard_starts[-1]) // _TOKENS_PER_READ_TASK,
    )
    offset_bucket = F.expr(f"offset DIV {_TOKENS_PER_READ_TASK // 16}")
    sorted_df = locations_df.repartition(
        n_partitions, "shard", offset_bucket
    ).sortWithinPartitions("shard", "offset")
    schema = _schema_with_doc_id(
        keys, "copy bigint, start bigint, n_tokens bigint, ids binary"
    )
    return sorted_df.mapInArrow(with_memory_release(_read_tokens, uri), schema)


def _schema_with_doc_id(df: DataFrame, ddl: str) -> StructType:
    return StructType(
        [*df.select("doc_id").schema.toNullable(), *StructType.fromDDL(ddl)]
    )


def _with_padding_rows(df: DataFrame, mean_bytes: int) -> DataFrame:
    """Add a null-text padding row for every ``mean_bytes`` of a document, at most doubling the row count.

    Range partitioning balances row counts. Padding makes it balance bytes too, even if long texts have adjacent ids.
    """
    n_padding_rows = F.expr(f"coalesce(octet_length(text), 0) DIV {mean_bytes}")
    padded_df = df.withColumn("piece", F.explode(F.sequence(F.lit(0), n_padding_rows)))
    is_document = F.col("piece") == 0
    return padded_df.withColumns(
        {"is_document": is_document, "text": F.when(is_document, F.col("text"))}
    ).drop("piece")


def _key_hash_columns(n_index_files: int) -> tuple[Column, Column]:
    key = F.concat_ws(":", F.col("copy").cast("string"), F.col("doc_id").cast("string"))
    return (F.crc32(key) % n_index_files).alias("index_file"), F.unhex(
        F.md5(key)
    ).alias("digest")


def _with_copy_numbers(locations_df: DataFrame) -> DataFrame:
    """Add ``copy``. Duplicate ids are contiguous, so it is the rank in the shard plus the count in earlier shards."""
    keyed_df = locations_df.withColumn("key", F.struct("doc_id"))
    runs_df = keyed_df.groupBy("key", "shard").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n_rows")
    )
    prior_count_sql = "coalesce(sum(n_rows) OVER (PARTITION BY key ORDER BY shard ROWS UNBOUNDED PRECEDING) - n_rows, 0)"
    runs_df = runs_df.selectExpr(
        "key", "shard", f"{prior_count_sql} - first_row AS shift"
    )
    return keyed_df.join(runs_df, ["key", "shard"]).selectExpr(
        "doc_id", "row + shift AS copy", "shard", "offset", "n_tokens"
    )


def _write_index(documents_df: DataFrame, uri: str, n_index_files: int) -> None:
    def write_index_file(file_ids: pa.Table, entries: pa.Table) -> pa.Table:
        digests = _digests_to_numpy(entries["digest"].combine_chunks())
        perfect_hash = PerfectHash.build(digests)
        records = np.zeros(len(digests), _INDEX_RECORD_DTYPE)
        slots = perfect_hash.slots(digests)
        records["fingerprint"][slots] = digests[:, 1]
        for name in _INDEX_RECORD_DTYPE.names[1:]:
            records[name][slots] = entries[name].to_numpy()
        buffer = io.BytesIO()
        np.savez(
            buffer,
            level_bits=perfect_hash.level_bits,
            words=perfect_hash.words,
            records=records,
        )
        with _ArrowDirectory(uri).create(
            f"index/{file_ids['id'][0].as_py():06d}.npz"
        ) as file:
            file.write(buffer.getvalue())
        return file_ids

    entries = documents_df.select(
        *_key_hash_columns(n_index_files), *_INDEX_RECORD_DTYPE.names[1:]
    ).groupBy("index_file")
    # Cogroup with every file id so that empty hash buckets also get an index file.
    file_ids = documents_df.sparkSession.range(n_index_files).groupBy("id")
    file_ids.cogroup(entries).applyInArrow(write_index_file, "id bigint").write.format(
        "noop"
    ).mode("overwrite").save()


def _digests_to_numpy(column: pa.Array) -> np.ndarray:
    return to_byte_buffer(column)[0].view("<u8").reshape(-1, 2)


def _write_shard(
    uri: str, definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value, end_id)
    shard = TaskContext.get().partitionId()
    row_offset = token_offset = 0
    with _ArrowDirectory(uri).create(f"shards/{shard:06d}.bin") as file:
        for batch in (
            padded_batch.filter(padded_batch["is_document"]) for padded_batch in batches
        ):
            lengths = []
            for texts in iter_text_chunks(batch["text"], BATCH_BYTES):
                token_ids, token_counts = encoder.encode(texts)
                file.write(token_ids)
                lengths.append(token_counts)
            offsets = token_offset + lengths_to_offsets(np.concatenate(lengths))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row": row_offset + np.arange(batch.num_rows),
                    "shard": np.full(batch.num_rows, shard, np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            row_offset, token_offset = row_offset + batch.num_rows, offsets[-1]


def _split_batch_on_change(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into one slice per run of equal ``values``."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return (
        batch.slice(start, length)
        for start, length in zip(starts, np.diff(starts, append=len(values)))
    )


def _lookup_locations(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, current_file = TokenStore(uri), None
    for batch in batches:
        for keys in _split_batch_on_change(batch, batch["index_file"].to_numpy()):
            if current_file != (current_file := keys["index_file"][0].as_py()):
                store.forget_indexes()
            found, records = store.locate(
                current_file, _digests_to_numpy(keys["digest"])
            )
            keys = keys.filter(found)
            locations = {
                name: np.ascontiguousarray(records[name])
                for name in _INDEX_RECORD_DTYPE.names[1:]
            }
            yield pa.record_batch(
                {"doc_id": keys["doc_id"], "copy": keys["copy"], **locations}
            )


def _read_tokens(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = TokenStore(uri)
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) * 4 // BATCH_BYTES
        for locations in _split_batch_on_change(
            batch, batch["shard"].to_numpy() + chunk_ids
        ):
            shard = locations["shard"][0].as_py()
            offsets = locations["offset"].to_numpy()
            lengths = locations["n_tokens"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": locations["doc_id"],
                    "copy": locations["copy"],
                    "start": store.shard_starts[shard] + offsets,
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        store.read(shard, offsets, lengths).astype("<u4"),
                        lengths_to_offsets(lengths),
                    ),
                }
            )
