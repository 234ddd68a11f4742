"""Export data for users and downstream systems as CSV, Parquet, JSON Lines or GeoJSON.

Each export goes to a new directory, so it never contains stale files from an earlier run. Executors
write part files in parallel; the output is not coalesced into a single file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.sources.csv_folders import CsvFormat
from boletim.sources.tables import ParquetTable, partitioned_writer, read_partitioned

_CSV_FORMAT = CsvFormat(multi_line=True)


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write UTF-8 CSV with a header and quotes escaped by doubling, then read it back.

    CSV does not distinguish empty strings from nulls, so empty strings are read back as null.
    """
    with partitioned_writer(df, partition_by) as writer:
        writer.options(**_CSV_FORMAT.options()).csv(path)
    return read_partitioned(
        df.sparkSession, path, df.schema, partition_by, "csv", **_CSV_FORMAT.options()
    )


def export_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, then read it back."""
    with partitioned_writer(df, partition_by) as writer:
        writer.parquet(path)
    return ParquetTable.like(df, path, partition_by).read()


def export_json(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as JSON Lines with explicit nulls, then read it back.

    Unlike Spark's JSON writer, this keeps the partition columns in each record.
    """
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    export_lines(df.select(*partition_by, record.alias("record")), path, partition_by)
    return read_json(df.sparkSession, path, df.schema, partition_by)


def read_json(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of :func:`export_json`, with support for partition pruning."""
    return read_partitioned(spark, path, schema, partition_by, "json")


def export_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the single non-partition column of ``df`` as lines of UTF-8 text."""
    with partitioned_writer(df, partition_by) as writer:
        writer.text(path)


def export_layers(features_df: DataFrame, path: str) -> None:
    """Write newline-delimited GeoJSON partitioned by year. GIS tools read each partition as one layer."""
    export_lines(features_df.select("ano", "feature"), path, ["ano"])
