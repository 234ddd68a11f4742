"""Shared sources, triggers and exactly-once helpers for the streaming jobs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.sources.tables import ParquetTable
from boletim.streaming.lineage import LineageListener, RecordedQuery
from boletim.workspace import (
    RowCounter,
    estimate_size_bytes,
    is_local,
    overridden,
    choose_scratch_codec,
    new_scratch_path,
    scratch_scope,
    tuned,
)

# Partition column holding the ID of the micro-batch that wrote each row.
BATCH_COLUMN = "lote"
MIN_STATE_PARTITIONS = 200
# Batches whose estimated size per state partition exceeds this are always staged, to increase parallelism.
MAX_UNSTAGED_BYTES = 32 * 1024**2

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"

# RocksDB keeps state on executor disks instead of the heap; changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start(
    stream: DataFrame,
    root: str,
    table_path: str,
    on_batch: Callable[[DataFrame, int], int | None],
    every: str | None,
    mode: str = "append",
    state_partitions: int | None = None,
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that runs ``on_batch`` at interval ``every`` (e.g. ``"5 minutes"``), or until caught up if unset.

    Each micro-batch is staged first, so state is updated exactly once however often ``on_batch`` reads it, if at all.
    The callback returns the number of rows written to ``table_path``, which is recorded in ``lineage`` under ``root``.
    Set ``reads_once`` to skip staging for all but large batches. The callback must then either read every row
    exactly once, or read nothing and return ``None``.

    ``state_partitions`` is fixed when the stream first starts. The default leaves room for the cluster to
    scale out, however few executors it has at startup; in local mode it is one partition per core.
    """
    spark = stream.sparkSession
    cores = spark.sparkContext.defaultParallelism
    state_partitions = state_partitions or (
        cores if is_local(spark) else max(MIN_STATE_PARTITIONS, 4 * cores)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
    )
    listener = LineageListener(spark, f"{root}/lineage", table_path)

    def run_staged(batch_df: DataFrame, batch_id: int) -> int | None:
        # Read the rows back in the caller's session, because AQE is disabled in the streaming session.
        batch_df.write.parquet(
            path := new_scratch_path(spark, "batch"),
            compression=choose_scratch_codec(batch_df),
        )
        return on_batch(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    def run_unstaged(batch_df: DataFrame, batch_id: int) -> int | None:
        # The stateful operators are already planned, so AQE only sizes the downstream tasks.
        with overridden(
            batch_df.sparkSession, _AQE_ENABLED_CONF, spark.conf.get(_AQE_ENABLED_CONF)
        ):
            rows_written = on_batch(batch_df, batch_id)
        if rows_written is None:
            # A replayed batch is already in the table, but must still be consumed to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        return rows_written

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        needs_staging = (
            not reads_once
            or estimate_size_bytes(batch_df)
            > MAX_UNSTAGED_BYTES * batch_df.rdd.getNumPartitions()
        )
        with scratch_scope(spark):
            listener.written[batch_id] = (
                run_staged if needs_staging else run_unstaged
            )(batch_df, batch_id)

    spark.streams.addListener(listener)
    # The query copies the session config when it starts.
    with overridden(
        spark, "spark.sql.shuffle.partitions", str(state_partitions)
    ), tuned(spark, _STATE_STORE_SETTINGS):
        return RecordedQuery(
            writer.queryName(listener.name).foreachBatch(run_batch).start(), listener
        )


def append_batch(table: ParquetTable, df: DataFrame, batch_id: int) -> int:
    """Write a micro-batch to its own partition and return the row count. A replay overwrites that partition."""
    counter = RowCounter()
    table.replace_partitions(
        counter.watch(df).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
        gather=False,
    )
    return counter.rows()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however late the duplicates arrive. Only the keys are stored in state.

    Each Arrow batch is deduplicated map-side first, because Spark would otherwise shuffle every duplicate
    of a hot key to the task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
