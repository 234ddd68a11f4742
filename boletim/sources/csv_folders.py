"""Read directories of CSV files with headers, using Spark's reader where it can resolve columns and split files."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.operators.conform import apply_schema
from boletim.sources.raw_files import dialect, field_at, inventory, position_of, records

# Matches the default ``maxColumns`` of Spark's CSV reader.
MAX_COLUMNS = 20_480

# Extensions of the files that Spark's reader decompresses.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. Quotes inside quoted fields are always escaped by doubling, and whitespace is preserved.

    ``multi_line`` allows line breaks inside quoted fields, at the cost of a quick initial scan of large files.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    header: bool = True
    multi_line: bool = False

    def options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "encoding": self.encoding,
            "header": self.header,
            "multiLine": self.multi_line,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def is_bytewise(self) -> bool:
        """Return whether the format has a header and encodes quotes, separators and line breaks as single bytes."""
        try:
            characters = bytes(range(256)).decode(self.encoding, "replace")
        except LookupError:
            return False
        is_ascii_compatible = len(characters) == 256 and characters.encode().startswith(
            bytes(range(128))
        )
        return (
            self.header
            and is_ascii_compatible
            and self.separator in set(string.punctuation + " \t")
        )


def read_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    infer_types: bool = False,
) -> DataFrame:
    """Read a file, directory or glob of CSVs with the same header. Columns are strings, and empty fields are null.

    Spark resolves the columns of subsequent files by position, so a mismatched header raises an error
    here rather than silently swapping values. ``infer_types`` requires a second scan and converts a code
    such as ``001`` to the number 1.
    """
    return spark.read.options(
        **csv_format.options(), enforceSchema=False, inferSchema=infer_types
    ).csv(path)


def read_by_header(
    spark: SparkSession, paths: Sequence[str], csv_format: CsvFormat = CsvFormat()
) -> list[DataFrame]:
    """Read each file, directory or glob of CSVs and ZIPs into a DataFrame, resolving columns by each CSV's header.

    Columns missing from a file are null for its rows. A single job reads the headers of all files. Spark's
    reader then handles the paths whose files share a header, unless they may have multiline fields,
    because it cannot split such files across tasks. It also handles formats that are not
    :meth:`CsvFormat.is_bytewise` and paths with compressed files such as ``.gz``; in those cases, a
    mismatched header or a ZIP archive raises an error.
    """
    listings = (
        _list_files(spark, path, csv_format).withColumn("source", F.lit(n))
        for n, path in enumerate(paths)
    )
    csv_files = inventory(reduce(DataFrame.union, listings))
    summaries = csv_files.groupBy("source").agg(
        F.min(F.concat("caminho", F.lit(": "), "problem")).alias("problem"),
        F.bool_or(F.isnotnull("entry")).alias("is_archived"),
        F.bool_or(F.col("caminho").rlike(_COMPRESSED_SUFFIX_PATTERN)).alias(
            "is_compressed"
        ),
        (F.min(F.nullif("names", F.array())) != F.max("names")).alias("is_mixed"),
    )
    summary_by_source = {summary.source: summary for summary in summaries.collect()}

    def read_source(source_id: int, path: str) -> DataFrame:
        if (summary := summary_by_source.get(source_id)) is None:
            return read_csv(spark, path, csv_format)
        if summary.problem:
            raise ValueError(f"{path} has an unreadable file, {summary.problem}.")
        needs_spark_reader = summary.is_compressed or not csv_format.is_bytewise()
        if needs_spark_reader and summary.is_archived:
            raise ValueError(
                f"The ZIP archives in {path} cannot be read beside compressed files or as {csv_format}."
            )
        if needs_spark_reader or not (
            summary.is_archived or summary.is_mixed or csv_format.multi_line
        ):
            return read_csv(spark, path, csv_format)
        return _select_fields_by_name(
            csv_files.filter(F.col("source") == source_id), path
        )

    return [read_source(source_id, path) for source_id, path in enumerate(paths)]


def _select_fields_by_name(csv_files: DataFrame, path: str) -> DataFrame:
    csv_files = csv_files.withColumn(
        "names", F.expr("transform(names, name -> upper(name))")
    )
    columns = (
        csv_files.select(F.posexplode("names"))
        .filter("col != ''")
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    names = [
        column.col
        for column in columns.orderBy("pos", "col").limit(MAX_COLUMNS + 1).collect()
    ]
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"The files in {path} name more than {MAX_COLUMNS} columns. Do they have headers?"
        )
    positions = {f"_at_{n}": position_of(name) for n, name in enumerate(names)}
    fields = (
        field_at(position_column).alias(name)
        for position_column, name in zip(positions, names)
    )
    return records(csv_files.withColumns(positions), list(positions)).select(*fields)


def _list_files(spark: SparkSession, path: str, csv_format: CsvFormat) -> DataFrame:
    """List the files that Spark's reader would load from ``path``."""
    scan_format = csv_format if csv_format.is_bytewise() else CsvFormat()
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.substring_index("path", "/", -1).alias("caminho"),
            F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
            F.col("length").alias("file_bytes"),
            dialect(
                scan_format.separator, scan_format.encoding, scan_format.multi_line
            ),
        )
    )


def read_with_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read files whose column order may differ, resolving columns by name and casting them to ``schema``.

    A value that fails to cast becomes null and is counted in the row's ``n_bad``.
    """
    raw_dfs = read_by_header(spark, paths, csv_format)
    return apply_schema(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), raw_dfs), schema
    )
