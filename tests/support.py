"""Test helpers for building small tables and comparing results regardless of row order."""

import math
import os
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = (
    "exam_raw",
    "census_raw",
    "municipalities",
    "landed_files",
    "file_manifest",
    "lineage_log",
    "access_log",
    "dashboard_users",
    "role_grants",
    "saved_views",
    "erasure_requests",
)


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_raw_parquet_rows(directory: Path | str) -> list[dict]:
    """Read all Parquet files under a directory, including hidden ones, bypassing Spark and the catalog."""
    files = Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plans of all the jobs it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def list_executions() -> list:
        listener_bus.waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its jobs read from files, including staged files."""
    spark_context = spark._jsc.sc()

    def get_stage_ids() -> set[int]:
        spark_context.listenerBus().waitUntilEmpty()
        as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        recent_jobs = as_java(spark_context.statusStore().jobsList(None).take(200))
        return {stage for job in recent_jobs for stage in as_java(job.stageIds())}

    last_id = max(get_stage_ids(), default=-1)
    action()
    return sum(
        spark_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in get_stage_ids()
        if stage > last_id
    )


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def create_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in ``ddl`` column order, or from dicts whose missing keys become null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def collect_records(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        result.to_pylist()
        if isinstance(result, pa.Table)
        else [dict(row) for row in result]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
    actual_rows, expected_rows = (
        sorted(collect_records(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{actual_row} != {expected_row}"
        assert all(
            _close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        (value is not None, value)
        for value in values
        if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in values]
    return (
        null_mask,
        exact_values,
        [round(value, 4) for value in values if isinstance(value, float)],
    )


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
