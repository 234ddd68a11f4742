"""Streaming audit counts from the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boletim.functions.moments import merge_partial_sums
from boletim.functions.utc import utc_year
from boletim.operators.access import hourly_counts
from boletim.sources.batches import UpsertTable
from boletim.streaming.runner import start, deduplicate_stream

_KEYS = ("ano", "hour_start", "relatorio")
_COUNTS = ("n_accesses", "n_exports", "n_anonymous")
_HOURLY_COUNTS_DDL = "hour_start timestamp, relatorio string, n_accesses bigint, n_exports bigint, n_anonymous bigint, ano int"


def _hourly_counts_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{root}/hours",
        _HOURLY_COUNTS_DDL,
        _KEYS,
        lambda df: df.groupBy(*_KEYS).agg(*merge_partial_sums(_COUNTS)),
    )


def count_accesses(
    log_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain access counts per UTC hour and report, deduplicating events no matter how late they arrive."""
    table = _hourly_counts_table(log_df.sparkSession, root)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> int | None:
        return table.add(
            hourly_counts(batch_df).withColumn("ano", utc_year("hour_start")),
            str(batch_id),
        )

    accesses_df = log_df.select(
        "acesso_id", "usuario_id", "relatorio", "acao", "acessado_em"
    )
    return start(
        deduplicate_stream(accesses_df, "acesso_id"),
        root,
        table.path,
        upsert_counts,
        trigger_interval,
    )


def hourly_accesses(spark: SparkSession, root: str) -> DataFrame:
    return _hourly_counts_table(spark, root).read().drop("ano")
