"""Tables loaded incrementally in named batches, so that a load writes only its new rows.

Each batch is appended as new files. Upsert tables are merge-on-read: an update does not overwrite the
existing row, and the two are merged at read time. Partitions are periodically compacted with Spark's
writer, which keeps the file count and read cost proportional to the data size.
"""

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim import filesystem
from boletim.operators.skew import fits_broadcast
from boletim.sources.tables import (
    NULL_PARTITION,
    ParquetTable,
    null_safe_filter_join,
    build_partition_filter,
)
from boletim.workspace import RowCounter, generate_unique_name

# Periods are split into numbered segments. The initial load writes segment 0; later loads fill the last up to this size.
SEGMENT_BYTES = 1024**3
# A segment is compacted when its file count exceeds this limit plus one file per ``SMALL_BYTES`` of data.
MAX_SMALL_FILES = 16
SMALL_BYTES = 32 * 1024**2
# Updates are compacted into segment 0 once they exceed both ``SMALL_BYTES`` and this fraction of its size.
MAX_REVISED_SHARE = 0.25
# An initial load of at least this size skips the shuffle that would only reduce the file count.
BULK_BYTES = 64 * 1024**2

_SEGMENT, _ATTEMPT = "segment", "attempt"


class BatchTable:
    """A table partitioned by ``period``, a numeric or date column. Concurrent writers are not supported.

    Every row is tagged with the ID of its write attempt. Each attempt writes a start marker and a
    commit marker, and readers skip rows from uncommitted attempts. This makes batch writes atomic
    and idempotent across retries.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, period: str = "ano"):
        self.spark, self.period = spark, period
        self._files = ParquetTable(
            spark, path, f"{ddl}, {_ATTEMPT} string, {_SEGMENT} int", [period, _SEGMENT]
        )
        self.path, self.columns = self._files.path, self._files.schema.names[:-2]

    def read(self) -> DataFrame:
        return self._committed(self._files.read()).select(*self.columns)

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        names = filesystem.children(self.spark, f"{self.path}/_batches")
        return [unquote(name) for name in names if self._has(name)]

    def add(
        self,
        rows: DataFrame,
        batch: str,
        is_final: bool = False,
        n_bytes: int | None = None,
    ) -> int | None:
        """Append a batch and return the number of rows written, or ``None`` without reading it if already committed.

        Set ``is_final`` if the batch's rows need no merging with each other. It is then scanned only once, and
        should either be staged or come with a size estimate in ``n_bytes``.
        """
        self.recover()
        name = quote(batch, safe="")
        if self._has(name):
            return None
        segments = self._open_segments()
        attempt_id = generate_unique_name(name)
        counter = RowCounter()
        period = F.coalesce(F.col(self.period).cast("string"), F.lit(NULL_PARTITION))
        segment = F.coalesce(
            *(
                F.when(period == value, segment_id)
                for value, segment_id in segments.items()
            ),
            F.lit(0),
        )
        is_bulk = (
            is_final and not segments and (n_bytes or _staged_bytes(rows)) >= BULK_BYTES
        )
        rows = rows.select(*self.columns)
        batch_df = counter.watch(rows if is_final else self._combined(rows))

        start_marker = filesystem.OwnedDirectory(
            self.spark, f"{self.path}/_attempts/{attempt_id}"
        )
        self._files.append(
            batch_df.withColumns({_ATTEMPT: F.lit(attempt_id), _SEGMENT: segment}),
            gather=not is_bulk,
        )
        filesystem.touch(self.spark, f"{self.path}/_batches/{name}/{attempt_id}")
        start_marker.remove()
        self._tidy(segments)
        return counter.rows()

    def compact(self, periods: Iterable | None = None) -> None:
        """Compact each of the given periods (all by default) into a single segment with few files."""
        self.recover()
        self._rewrite(
            [
                [period]
                for period in (self._files.values() if periods is None else periods)
            ],
            0,
        )

    def recover(self) -> None:
        self._files.recover()

    def years(self) -> list[int]:
        return self._files.years()

    def drop_years(self, years: Iterable[int]) -> None:
        self._files.drop_years(years)

    def delete(self, keys: DataFrame, batch: str) -> int:
        """Delete the rows matching ``keys`` from all files, and return the number deleted."""
        return self._files.delete(keys, batch)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows

    def _has(self, name: str) -> bool:
        return bool(filesystem.children(self.spark, f"{self.path}/_batches/{name}"))

    def _committed(self, stored_df: DataFrame) -> DataFrame:
        uncommitted_ids = [
            attempt_id
            for attempt_id in filesystem.children(self.spark, f"{self.path}/_attempts")
            if not filesystem.exists(
                self.spark,
                f"{self.path}/_batches/{attempt_id.rpartition('_')[0]}/{attempt_id}",
            )
        ]
        return (
            stored_df.filter(~F.col(_ATTEMPT).isin(uncommitted_ids))
            if uncommitted_ids
            else stored_df
        )

    def _open_segments(self) -> dict[str, int]:
        """Map each existing period to the segment that new rows are appended to."""
        latest = {
            period: max([1, *map(int, self._files.values(period))])
            for period in self._files.values()
        }
        return {
            period: n + (self._files.usage(period, n).n_bytes >= SEGMENT_BYTES)
            for period, n in latest.items()
        }

    def _tidy(self, segments: dict[str, int]) -> None:
        usages = {
            (period, segment): self._files.usage(period, segment)
            for period, segment in segments.items()
        }
        fragmented = [
            key
            for key, usage in usages.items()
            if usage.n_files > MAX_SMALL_FILES + usage.n_bytes / SMALL_BYTES
        ]
        for segment in {segment for _, segment in fragmented}:
            self._rewrite([key for key in fragmented if key[1] == segment], segment)

    def _rewrite(self, partitions: Sequence[Sequence], segment: int) -> None:
        if partitions:
            stored_df = self._files.read_partitions(partitions)
            rows = self._combined(self._committed(stored_df).select(*self.columns))
            self._files.rewrite(
                stored_df,
                rows.withColumns(
                    {_ATTEMPT: F.lit("compaction"), _SEGMENT: F.lit(segment)}
                ),
            )


class UpsertTable(BatchTable):
    """A merge-on-read table with one current row per key. ``keys`` must include the period column.

    ``combine`` reduces its input to one row per key. It must be commutative and associative, like sum
    or max, because rows may be merged in any order and in any number of steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        period: str = "ano",
    ):
        super().__init__(spark, path, ddl, period)
        self.keys, self._combine = list(keys), combine

    def read(self) -> DataFrame:
        """Return the current rows, shuffling only updated keys, or their periods if there are too many to broadcast."""
        df = self._committed(self._files.read())
        base, updates = (
            df.filter(f"{_SEGMENT} {condition}").select(*self.columns)
            for condition in ("= 0", "> 0")
        )
        updated_keys = updates.select(F.struct(*self.keys).alias("_key"))
        if not fits_broadcast(updated_keys):
            has_updates = build_partition_filter(updates, [self.period])
            return base.filter(~has_updates).union(
                self._combined(df.filter(has_updates).select(*self.columns))
            )
        is_updated = F.struct(*self.keys) == F.col("_key")
        unchanged, stale = (
            base.join(F.broadcast(updated_keys), is_updated, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged.union(self._combined(stale.union(updates)))

    def delete(self, keys: DataFrame, batch: str) -> int:
        """Delete all versions of the rows matching ``keys``, and return the number of current rows deleted."""
        self.recover()
        current_count = null_safe_filter_join(
            self.read(), keys, keys.columns, "left_semi"
        ).count()
        return min(current_count, super().delete(keys, batch))

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows).select(*self.columns)

    def _tidy(self, segments: dict[str, int]) -> None:
        def needs_compaction(period: str) -> bool:
            base_bytes = self._files.usage(period, 0).n_bytes
            return self._files.usage(period).n_bytes - base_bytes > max(
                MAX_REVISED_SHARE * base_bytes, SMALL_BYTES
            )

        self.compact(filter(needs_compaction, segments))
        super()._tidy(segments)


def _staged_bytes(rows: DataFrame) -> int:
    directories = {unquote(path.rpartition("/")[0]) for path in rows.inputFiles()}
    return sum(
        filesystem.usage(rows.sparkSession, directory).n_bytes
        for directory in directories
    )
