"""Manage and query Spark catalog tables, and cache named query results until their source tables change."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim import filesystem
from boletim.functions import literal, quoted
from boletim.sources.origins import tables_read
from boletim.sources.tables import NULL_PARTITION, codec_for, truncate_partitions
from boletim.workspace import new_output_path, tuned, generate_unique_name

_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_STORAGE_CLAUSE = "USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression '{codec}') PARTITIONED BY (ano)"
_YEAR_PREFIX = "ano="


class BucketSpec(NamedTuple):
    """Bucketing of each year partition into ``number`` files, clustered and sorted by ``column``.

    Tables with the same bucket spec can be joined without a shuffle.
    """

    column: str
    number: int


class Warehouse:
    """A database of Parquet tables at ``location``, each partitioned by year.

    Without a metastore, catalog entries do not outlive the session, so table definitions are persisted
    at ``location`` and registered again when the warehouse is opened.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database.lower()
        self.location = filesystem.qualify_path(spark, location)
        self._results: dict[str, str] = {}
        self._cached_at: dict[str, dict[str, str]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(self.location)}"
        )
        self.discover()

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse with a unique name in the shared workspace."""
        return cls(spark, generate_unique_name(label), new_output_path(spark, label))

    def discover(self) -> None:
        """Register tables created by other sessions in this session's catalog."""
        defined_tables = filesystem.children(self.spark, f"{self.location}/_tables")
        for table in {*defined_tables, *filesystem.children(self.spark, self.location)}:
            if (
                not table.startswith("_")
                and not self.has(table)
                and (definition := self._declaration(table))
            ):
                filesystem.make_directory(self.spark, self._folder(table))
                self._declare(table, *definition)
                self.refresh(table)

    def refresh(self, table: str) -> None:
        """Sync a table's partition metadata to pick up loads and drops from other sessions."""
        self.spark.sql(f"REPAIR TABLE {self.name_of(table)} SYNC PARTITIONS")

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def create_table(
        self,
        table: str,
        schema: StructType | str,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Create a table if it does not exist. Raise ``ValueError`` if ``bucket_spec`` conflicts with the existing table."""
        if not self.has(table):
            self.discover()
        if not self.has(table):
            schema_ddl = (
                schema if isinstance(schema, str) else schema.toNullable().toDDL()
            )
            self._declare(table, schema_ddl, bucket_spec)
            filesystem.write_text(
                self.spark,
                self._folder(table, "_tables/"),
                json.dumps([schema_ddl, bucket_spec]),
            )
        elif bucket_spec and bucket_spec != self._buckets(table):
            raise ValueError(f"{table} exists already, but not with {bucket_spec}.")

    def load(self, table: str, rows: DataFrame) -> None:
        """Bulk-load ``rows``, overwriting only the year partitions they cover. The load is idempotent."""
        rows = rows.select(*self.table(table).columns)
        if bucket_spec := self._buckets(table):
            # Without this repartition, every task would write a file for every bucket.
            rows = rows.repartition(bucket_spec.number, bucket_spec.column)
        with self._changing(table), tuned(
            self.spark, {_OVERWRITE_MODE_CONF: "dynamic"}
        ):
            rows.write.insertInto(self.name_of(table), overwrite=True)

    def publish(self, table: str, rows: DataFrame) -> None:
        """Load ``rows`` into a table, creating it from their schema if it does not exist."""
        self.create_table(table, rows.schema)
        self.load(table, rows)

    def replace_years(self, table: str, rows: DataFrame, years: Iterable[int]) -> None:
        """Replace all data for ``years`` with the staged ``rows``, dropping years that receive no rows."""
        self.publish(table, rows)
        self.drop_years(
            table, set(years) - set(rows.agg(F.collect_set("ano")).first()[0])
        )

    def drop_years(self, table: str, years: Iterable[int]) -> None:
        """Drop year partitions from the catalog and from storage without scanning them.

        Dropping a partition of a discovered (external) table leaves its files behind, so it is truncated first.
        """
        if years_to_drop := set(map(int, years)) & set(self.years(table)):
            with self._changing(table):
                truncate_partitions(
                    self.spark,
                    *(
                        f"{self._folder(table)}/{_YEAR_PREFIX}{year}"
                        for year in years_to_drop
                    ),
                )
                partition_specs = ", ".join(
                    f"PARTITION (ano = {year})" for year in years_to_drop
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name_of(table)} DROP IF EXISTS {partition_specs}"
                )

    def analyze(self, table: str) -> None:
        """Compute column statistics (min/max, null count and distinct count) for ``spark.sql.cbo.enabled``.

        The statistics are discarded on each load and, without a metastore, when the session ends.
        """
        self.spark.sql(
            f"ANALYZE TABLE {self.name_of(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def years(self, table: str) -> list[int]:
        partition_values = (
            entry.partition(_YEAR_PREFIX)[2]
            for entry in filesystem.children(self.spark, self._folder(table))
        )
        return [
            int(year) for year in partition_values if year not in ("", NULL_PARTITION)
        ]

    def versions(self, tables: Iterable[str]) -> dict[str, str]:
        """Return each table's version token, which changes whenever any session loads data or drops years."""
        return {
            table: filesystem.read_text(self.spark, self._folder(table, "_versions/"))
            for table in tables
        }

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL, resolving unqualified table names in this warehouse and binding ``:name`` parameters as values."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement, args=dict(parameters or {}))
        finally:
            catalog.setCurrentDatabase(previous_database)

    def tables_behind(self, result_df: DataFrame) -> list[str]:
        """Return the warehouse tables that ``result_df`` reads.

        Any other source raises ``ValueError``, because changes to it would not invalidate the cache.
        """
        sources = tables_read(result_df)
        if any(source is None or source[0] != self.database for source in sources):
            raise ValueError(
                f"A named result may read only the tables of the warehouse {self.database}."
            )
        return sorted(table for _, table in sources)

    def define_result(self, name: str, statement: str) -> None:
        """Register a named query for this session. Its result is cached in Spark on first use."""
        self._forget(name)
        self._results[name] = statement

    def result(self, name: str) -> DataFrame:
        """Return a named result, computed on first use and cached until one of its source tables changes."""
        view = self._view(name)
        cached_versions = self._cached_at.get(name)
        if cached_versions is None or cached_versions != self.versions(cached_versions):
            self._forget(name)
            for table in cached_versions or ():
                self.refresh(table)
            result_df = self.sql(self._results[name])
            self._cached_at[name] = self.versions(self.tables_behind(result_df))
            result_df.createTempView(view)
            # Allow coalescing, or a small result would be cached and read with the full shuffle partition count.
            with tuned(self.spark, {_COALESCE_CACHED_CONF: "true"}):
                self.spark.catalog.cacheTable(view)
        return self.spark.table(view)

    def invalidate_results(self) -> None:
        for name in self._results:
            self._forget(name)

    def _folder(self, table: str, subdir: str = "") -> str:
        return f"{self.location}/{subdir}{table.lower()}"

    def _declaration(self, table: str) -> tuple[str, BucketSpec | None] | None:
        """Return a table's schema DDL and bucket spec, inferring the schema of data copied in without a definition."""
        if definition_json := filesystem.read_text(
            self.spark, self._folder(table, "_tables/")
        ):
            schema_ddl, bucket_spec = json.loads(definition_json)
            return schema_ddl, bucket_spec and BucketSpec(*bucket_spec)
        if (
            self.years(table)
            and filesystem.usage(self.spark, self._folder(table)).n_bytes
        ):
            return self.spark.read.parquet(self._folder(table)).schema.toDDL(), None
        return None

    def _buckets(self, table: str) -> BucketSpec | None:
        definition = self._declaration(table)
        return definition and definition[1]

    def _declare(
        self, table: str, schema_ddl: str, bucket_spec: BucketSpec | None
    ) -> None:
        clauses = [
            _STORAGE_CLAUSE.format(codec=codec_for(StructType.fromDDL(schema_ddl)))
        ]
        if bucket_spec:
            bucket_col = quoted(bucket_spec.column)
            clauses.append(
                f"CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {bucket_spec.number} BUCKETS"
            )
        if filesystem.exists(self.spark, self._folder(table)):
            clauses.append(f"LOCATION {literal(self._folder(table))}")
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({schema_ddl}) {' '.join(clauses)}"
        )

    def _view(self, name: str) -> str:
        return quoted(f"{self.database}_{name}")

    def _forget(self, name: str) -> None:
        self._cached_at.pop(name, None)
        self.spark.sql(f"DROP VIEW IF EXISTS {self._view(name)}")

    @contextmanager
    def _changing(self, table: str) -> Iterator[None]:
        """Invalidate dependent results and bump the table version before and after a write.

        The first bump covers an interrupted write; the second invalidates results cached during the write.
        """
        for name in [
            name
            for name, cached_versions in self._cached_at.items()
            if table.lower() in cached_versions
        ]:
            self._forget(name)
        filesystem.write_text(
            self.spark,
            self._folder(table, "_versions/"),
            generate_unique_name("changing"),
        )
        yield
        filesystem.write_text(
            self.spark,
            self._folder(table, "_versions/"),
            generate_unique_name("version"),
        )
        self.spark.catalog.refreshTable(self.name_of(table))
