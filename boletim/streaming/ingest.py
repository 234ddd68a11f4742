"""Stage each raw file exactly once as it lands."""

import time
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boletim.sources.raw_files import RawFolder, inventory, records
from boletim.sources.tables import ParquetTable
from boletim.streaming.runner import BATCH_COLUMN, append_batch, start
from boletim.workspace import scratch_scope

_FILE_COLUMNS = ("caminho", "conjunto", "ano")
_FILE_DDL = f"caminho string, conjunto string, ano int, {BATCH_COLUMN} bigint"


def staged_records(spark: SparkSession, root: str) -> ParquetTable:
    """Return the staging table of parsed records, each with its source file, CSV header ``names`` and ``fields``."""
    ddl = f"{_FILE_DDL}, member string, names array<string>, fields array<string>"
    return ParquetTable(spark, f"{root}/records", ddl, [BATCH_COLUMN])


def seen_files(spark: SparkSession, root: str) -> ParquetTable:
    """Return the table of processed files. For rejected files, ``problem`` holds the reason."""
    return ParquetTable(
        spark, f"{root}/files", f"{_FILE_DDL}, problem string", [BATCH_COLUMN]
    )


def ingest_files(
    raw_folder: RawFolder, root: str, encoding: str = "UTF-8", quiet_seconds: float = 0
) -> StreamingQuery:
    """Extract and parse new files in raw storage, stopping once all available files are processed.

    Unreadable files are recorded and skipped. Files copied directly into storage are ingested too,
    using ``encoding`` and ``quiet_seconds``; see :meth:`RawFolder.discover`.
    """

    def stage_files(files_df: DataFrame, batch_id: int) -> int:
        spark = files_df.sparkSession
        inventory_df = inventory(files_df)
        errors_df = inventory_df.select("caminho", "problem").dropna()
        append_batch(
            seen_files(spark, root),
            files_df.join(errors_df, "caminho", "left"),
            batch_id,
        )
        return append_batch(
            staged_records(spark, root),
            records(inventory_df, [*_FILE_COLUMNS, "member", "names"]),
            batch_id,
        )

    with scratch_scope(raw_folder.spark):
        raw_folder.discover(encoding, quiet_seconds)
    return start(
        raw_folder.watch(),
        root,
        staged_records(raw_folder.spark, root).path,
        stage_files,
        every=None,
    )


def watch_files(
    raw_folder: RawFolder,
    root: str,
    poll_interval: str,
    encoding: str = "UTF-8",
    quiet_seconds: float = 0,
) -> NoReturn:
    """Ingest new files indefinitely, sleeping for ``poll_interval`` (e.g. ``"5 minutes"``) between runs."""
    seconds_expr = (
        F.unix_millis(
            F.timestamp_millis(F.lit(0)) + F.lit(poll_interval).cast("interval")
        )
        / 1000
    )
    poll_seconds = raw_folder.spark.range(1).select(seconds_expr).first()[0]
    while True:
        ingest_files(raw_folder, root, encoding, quiet_seconds).awaitTermination()
        time.sleep(poll_seconds)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each processed file with its status (``staged`` or ``rejected``) and staged record count."""
    counts_df = staged_records(spark, root).read().groupBy("caminho").count()
    return (
        seen_files(spark, root)
        .read()
        .join(counts_df, "caminho", "left")
        .select(
            *_FILE_COLUMNS,
            F.when(F.isnull("problem"), "staged").otherwise("rejected").alias("status"),
            F.coalesce("count", F.lit(0)).alias("n_records"),
        )
    )
