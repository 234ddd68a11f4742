"""Partitioned Parquet tables with idempotent writes, so jobs can rerun without duplicating or losing rows."""

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from boletim import filesystem
from boletim.functions import literal, quoted
from boletim.functions.hashing import PSEUDONYM_COLUMN, shuffle_with_packed_pseudonyms
from boletim.layout import PARTITION_COLUMNS
from boletim.operators.skew import lookup_join
from boletim.workspace import stage, tuned, generate_unique_name

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark writes empty strings to the null partition, so without a sentinel they would be read back as null.
_EMPTY_STRING_PARTITION = "__EMPTY_TEXT__"

_WRITE_SETTINGS = {
    # File creation dominates the cost of writing small files, so keep parallelism high even for small outputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # The default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def partition_columns(df: DataFrame) -> list[str]:
    """Return the default partition columns (year and municipality) that are present in ``df``."""
    present_cols = [name for name in PARTITION_COLUMNS if name in df.columns]
    if not present_cols:
        raise ValueError(
            f"Cannot partition data with none of the columns {list(PARTITION_COLUMNS)}: {df.columns}."
        )
    return present_cols


def codec_for(schema: StructType) -> str:
    """Return the compression codec: Zstandard if the schema has a pseudonym column, otherwise Snappy.

    Pseudonyms dominate the row size, and only Zstandard compresses their hex digits.
    """
    return "zstd" if PSEUDONYM_COLUMN in schema.names else "snappy"


@contextmanager
def partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], gather: bool = True
) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``df`` that creates one directory per partition value.

    With ``gather``, rows are rebalanced by the partition columns to reduce the file count, while
    adaptive query execution still splits large partitions across tasks. Without it there is no
    shuffle, which suits a large input with only a few partitions.
    """
    output_df = df.withColumns(
        _replace_string_values(df.schema, partition_by, "", _EMPTY_STRING_PARTITION)
    )
    if gather and partition_by:
        output_df = shuffle_with_packed_pseudonyms(
            output_df, lambda packed_df: packed_df.hint("rebalance", *partition_by)
        )
    with tuned(df.sparkSession, _WRITE_SETTINGS):
        yield output_df.write.partitionBy(*partition_by)


def read_partitioned(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Read the output of :func:`partitioned_writer`.

    The explicit schema prevents string codes in partition paths from being inferred as numbers.
    """
    # By default, partition discovery launches one task per directory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with tuned(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        df = spark.read.load(path, file_format, schema, **options)
    return df.withColumns(
        _replace_string_values(schema, partition_by, _EMPTY_STRING_PARTITION, "")
    ).select(*schema.names)


def _replace_string_values(
    schema: StructType, columns: Sequence[str], old: str, new: str
) -> dict[str, Column]:
    string_cols = [
        name for name in columns if isinstance(schema[name].dataType, StringType)
    ]
    return {
        name: F.when(F.col(name) == old, new).otherwise(F.col(name))
        for name in string_cols
    }


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a partition pruning predicate that matches the partitions present in ``df``.

    Collects one short string per partition to the driver, as Spark itself does to list or commit partitions.
    """
    key_expr = f"to_json(struct({', '.join(map(quoted, partition_by))}))"
    key_literals = [
        literal(key)
        for (key,) in df.select(*partition_by).distinct().selectExpr(key_expr).collect()
    ]
    return F.expr(
        f"{key_expr} IN ({', '.join(key_literals)})" if key_literals else "false"
    )


def truncate_partitions(spark: SparkSession, *paths: str) -> None:
    """Overwrite each partition directory with an empty DataFrame, which a table-level write cannot do."""

    def truncate(path: str) -> None:
        empty_df = spark.range(0).selectExpr("id", "id AS part")
        empty_df.write.partitionBy("part").mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)

    with ThreadPoolExecutor() as pool:
        list(pool.map(truncate, paths))


class ParquetTable:
    """A directory of Parquet files with a known schema. Reads return an empty DataFrame until the first write.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = list(partition_by)

    @classmethod
    def like(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] | None = None
    ) -> "ParquetTable":
        """Return a table with the schema of ``df``, partitioned by year and municipality by default."""
        return cls(
            df.sparkSession,
            path,
            df.schema,
            partition_columns(df) if partition_by is None else partition_by,
        )

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._stored()

    def read_partitions(self, prefixes: Iterable[Sequence]) -> DataFrame:
        """Read the partitions that match ``prefixes`` without listing any others.

        Each prefix holds numeric or date values of the leading partition columns.
        """
        return self._stored([self._folder(prefix) for prefix in prefixes])

    def values(self, *prefix) -> list[str]:
        """List the values of the next partition column under ``prefix``, as they appear in directory names."""
        dir_prefix = f"{self.partition_by[len(prefix)]}="
        entries = filesystem.children(self.spark, self._folder(prefix))
        return [
            entry.removeprefix(dir_prefix)
            for entry in entries
            if entry.startswith(dir_prefix)
        ]

    def years(self) -> list[int]:
        """List the year partitions, including empty ones. The year must be the first partition column."""
        return [int(year) for year in self.values() if year != NULL_PARTITION]

    def usage(self, *prefix) -> filesystem.Usage:
        return filesystem.usage(self.spark, self._folder(prefix))

    def append(self, df: DataFrame, gather: bool = False) -> None:
        self._write(df, "append", gather)

    def replace_partitions(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark writes to a staging directory and swaps the partitions in only after every task has
        succeeded, so a failed or interrupted run is safe to retry.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace.")
        self._write(df, "overwrite", gather)

    def replace_years(self, df: DataFrame, years: Sequence[int]) -> None:
        """Replace all data for ``years`` with the staged rows in ``df``."""
        self.replace(self.read_partitions([year] for year in years), df)

    def replace(self, existing_df: DataFrame, df: DataFrame) -> None:
        """Replace the complete partitions in ``existing_df`` with staged rows, truncating any that receive none."""
        stale_partitions = (
            self._folders_without(existing_df, df).collect()
            if not existing_df.isEmpty()
            else []
        )
        self.replace_partitions(df)
        self._empty(stale_partitions)

    def drop_years(self, years: Iterable[int]) -> None:
        """Delete the data for ``years`` without scanning it. The year must be the first partition column."""
        self.recover()
        truncate_partitions(
            self.spark,
            *filesystem.filter_existing_paths(
                self.spark, [self._folder([year]) for year in years]
            ),
        )

    def rewrite(self, existing_df: DataFrame, df: DataFrame) -> None:
        """Like :meth:`replace`, but for rows that derive from ``existing_df`` and cannot be recomputed.

        The rows are fully staged before any file is replaced, so :meth:`recover` can complete an interrupted run.
        """
        self._commit(generate_unique_name("rewrite"), df, existing_df)

    def delete(
        self,
        keys_df: DataFrame,
        batch_id: str,
        instead: DataFrame | None = None,
        within: DataFrame | None = None,
    ) -> int:
        """Delete the rows matching ``keys_df``, insert the rows in ``instead``, and return the number deleted.

        Scans the whole table, or only the partitions listed in ``within`` if it is given.
        Each ``batch_id`` is applied once, and only partitions with deleted or inserted rows are rewritten.
        """
        if not self._is_due(batch_id):
            return 0
        target_df = self._stored() if within is None else self._touched_by(within)
        delete_counts_df = stage(
            null_safe_filter_join(target_df, keys_df, keys_df.columns, "left_semi")
            .groupBy(*self.partition_by)
            .count()
        )
        instead = (
            self._stored([]) if instead is None else instead.select(*self.schema.names)
        )
        affected_df = self._touched_by(
            delete_counts_df.drop("count").union(instead.select(*self.partition_by))
        )
        self._commit(
            batch_id,
            null_safe_filter_join(
                affected_df, keys_df, keys_df.columns, "left_anti"
            ).unionByName(instead),
            affected_df,
        )
        return delete_counts_df.agg(F.sum("count")).first()[0] or 0

    def recover(self) -> None:
        """Complete interrupted rewrites and clean up their staged rows."""
        for attempt_id in filesystem.children(self.spark, f"{self._journal}/staged"):
            self._finish(attempt_id)
            if filesystem.exists(
                self.spark, f"{self._journal}/staged/{attempt_id}/rows"
            ):
                truncate_partitions(self.spark, f"{self._journal}/staged/{attempt_id}")

    @property
    def _journal(self) -> str:
        return f"{self.path}/_merges"

    def _folder(self, values: Sequence) -> str:
        path_values = (NULL_PARTITION if value is None else value for value in values)
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(self.partition_by, path_values)
                ),
            ]
        )

    def _stored(self, paths: list[str] | None = None) -> DataFrame:
        existing_paths = filesystem.filter_existing_paths(
            self.spark, [self.path] if paths is None else paths
        )
        if not existing_paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        return read_partitioned(
            self.spark,
            existing_paths,
            self.schema,
            self.partition_by,
            basePath=self.path,
        )

    def _touched_by(self, changes_df: DataFrame) -> DataFrame:
        has_partitions = any(
            "=" in entry for entry in filesystem.children(self.spark, self.path)
        )
        return (
            self._stored().filter(build_partition_filter(changes_df, self.partition_by))
            if has_partitions
            else self._stored([])
        )

    def _is_due(self, batch_id: str) -> bool:
        self.recover()
        return not filesystem.exists(
            self.spark, f"{self._journal}/done/{quote(batch_id, safe='')}"
        )

    def _commit(self, batch_id: str, new_df: DataFrame, existing_df: DataFrame) -> None:
        """Stage ``new_df`` and the list of ``existing_df`` partitions it leaves empty, then apply both to the table."""
        attempt_id = generate_unique_name(quote(batch_id, safe=""))
        staging_dir = filesystem.OwnedDirectory(
            self.spark, f"{self._journal}/staged/{attempt_id}"
        )
        staged_df = stage(new_df.select(*self.schema.names), f"{staging_dir.path}/rows")
        self._folders_without(existing_df, staged_df).write.parquet(
            f"{staging_dir.path}/emptied"
        )
        filesystem.touch(self.spark, f"{staging_dir.path}/ready")
        self._finish(attempt_id)
        staging_dir.remove()

    def _finish(self, attempt_id: str) -> None:
        staging_path = f"{self._journal}/staged/{attempt_id}"
        commit_marker = f"{self._journal}/done/{attempt_id.rpartition('_')[0]}"
        if filesystem.exists(
            self.spark, f"{staging_path}/ready"
        ) and not filesystem.exists(self.spark, commit_marker):
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
            )
            if filesystem.exists(self.spark, f"{staging_path}/emptied"):
                self._empty(
                    self.spark.read.schema("folder string")
                    .parquet(f"{staging_path}/emptied")
                    .collect()
                )
            filesystem.touch(self.spark, commit_marker)

    def _folders_without(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the table-relative paths of the partitions in ``existing_df`` that have no rows in ``new_df``."""
        relative_path = F.substring_index(
            F.regexp_replace(F.input_file_name(), "/[^/]*$", ""),
            "/",
            -len(self.partition_by),
        )
        partitions_df = existing_df.select(
            *self.partition_by, relative_path.alias("folder")
        ).distinct()
        return null_safe_filter_join(
            partitions_df, new_df, self.partition_by, "left_anti"
        ).select("folder")

    def _empty(self, partitions: list[Row]) -> None:
        truncate_partitions(
            self.spark,
            *(
                f"{self.path}/{unquote(relative_path)}"
                for (relative_path,) in partitions
            ),
        )

    def _write(self, df: DataFrame, mode: str, gather: bool) -> None:
        with partitioned_writer(
            df.select(*self.schema.names), self.partition_by, gather
        ) as writer:
            writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode, compression=codec_for(self.schema))


def null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join. ``join_keys`` are compared as a struct, so null matches null."""
    key_struct = F.struct(*join_keys).alias("_key")
    return lookup_join(
        left_df.select("*", key_struct),
        right_df.select(key_struct).distinct(),
        ["_key"],
        how,
    ).drop("_key")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    gather: bool = True,
) -> ParquetTable:
    """Write ``df`` to ``path`` with dynamic partition overwrite, partitioned by year and municipality by default."""
    table = ParquetTable.like(df, path, partition_by)
    table.replace_partitions(df, gather)
    return table
