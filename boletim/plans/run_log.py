"""Append-only log of what each run read and wrote. Stores dataset names and counts, never salts or personal data."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim import __version__
from boletim.operators.lineage import SUCCESS
from boletim.sources.batches import BatchTable
from boletim.sources.origins import find_source_datasets
from boletim.workspace import generate_unique_name

FAILURE = "erro"
RUN_LOG_DDL = """
    run_id string, dataset string, ano int, step string, origin string, version string, status string,
    message string, rows_in bigint, rows_out bigint, recorded_at timestamp
"""


def build_step(
    name: Column | str,
    source: DataFrame | Column | str,
    rows_in: Column,
    rows_out: Column,
    error: Column | str | None = None,
) -> Column:
    """Build a struct column describing one step of a run, for :meth:`RunLog.record`.

    ``source`` is either a DataFrame, whose inputs are extracted from its query plan, or comma-separated dataset names.
    """
    if isinstance(source, DataFrame):
        source = ",".join(find_source_datasets(source))
    message = F.lit(error).cast("string")
    return F.struct(
        F.lit(name).alias("step"),
        F.lit(source).cast("string").alias("origin"),
        F.when(message.isNull(), SUCCESS).otherwise(FAILURE).alias("status"),
        message.alias("message"),
        rows_in.cast("long").alias("rows_in"),
        rows_out.cast("long").alias("rows_out"),
    )


class RunLog:
    """Per-run access to the lineage table at ``path``. Rerunning with the same ``run_id`` is idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: str = __version__,
        run_id: str | None = None,
    ):
        self.table = BatchTable(spark, path, RUN_LOG_DDL)
        self.version = version
        self.run_id = run_id or generate_unique_name("run")
        self._entries = count()

    def record(
        self, counts: DataFrame, *steps: Column, dataset: Column | None = None
    ) -> None:
        """Append ``steps``, evaluated on each row of ``counts``, which must have an ``ano`` column.

        The output ``dataset`` name defaults to the step name.
        """
        log_entries = counts.select("*", F.inline(F.array(*steps))).withColumns(
            {
                "run_id": F.lit(self.run_id),
                "dataset": F.col("step") if dataset is None else dataset,
                "version": F.lit(self.version),
                "recorded_at": F.current_timestamp(),
            }
        )
        self.table.add(log_entries, f"{self.run_id}.{next(self._entries)}")

    def note(self, step: Column, dataset: str) -> None:
        """Append a single ``step`` that is not associated with a year."""
        self.record(
            self.table.spark.sql("SELECT int(NULL) AS ano"),
            step,
            dataset=F.lit(dataset),
        )

    def this_run(self) -> DataFrame:
        return self.table.read().filter(F.col("run_id") == self.run_id)

    def events(self) -> DataFrame:
        """Return the entries of all runs in the event schema expected by :mod:`boletim.operators.lineage`."""
        metrics = F.struct(
            F.col("rows_in").alias("linhas_lidas"),
            F.col("rows_out").alias("linhas_gravadas"),
        )
        return self.table.read().select(
            F.xxhash64("run_id", "dataset", "ano", "step", "origin").alias("evento_id"),
            F.xxhash64("run_id").alias("execucao_id"),
            "dataset",
            F.col("step").alias("etapa"),
            F.array_remove(F.split("origin", ","), "").alias("origens"),
            F.col("version").alias("versao"),
            "status",
            metrics.alias("metricas"),
            F.col("message").alias("mensagem"),
            F.col("recorded_at").alias("registrado_em"),
        )
