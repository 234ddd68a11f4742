"""Streaming results match batch results regardless of ordering, batching, restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from boletim.layout import ACCESS_LOG_DDL
from boletim.operators.access import deduplicate_accesses, hourly_counts
from boletim.operators.privacy import ANONYMOUS_COLUMNS, anonymize
from boletim.sources import batches
from boletim.sources.batches import BatchTable
from boletim.sources.inputs import Inputs
from boletim.sources.tables import ParquetTable
from boletim.streaming import access
from boletim.streaming.runner import read_parquet_stream
from tests.support import assert_same_rows, create_df, collect_records

# Dummy salt for tests, not a real secret.
SALT = "pepper"


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


@pytest.fixture
def replay(monkeypatch):
    """Run a streaming query after each input batch. On the last batch, crash it right after a write and restart it."""

    def crash_after(write):
        def write_and_crash(table, *args, **kwargs):
            write(table, *args, **kwargs)
            if not table.path.endswith("lineage"):
                raise InterruptedError("made-up crash")

        return write_and_crash

    def run(write_batch, start_query, num_batches: int = 2) -> None:
        for batch_index in range(num_batches):
            write_batch(batch_index)
            if batch_index == num_batches - 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(
                        ParquetTable,
                        "replace_partitions",
                        crash_after(ParquetTable.replace_partitions),
                    )
                    patch.setattr(BatchTable, "add", crash_after(BatchTable.add))
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run


def make_batch_writer(spark, df, ddl: str, directory, num_batches: int = 2):
    rows = collect_records(df)
    return (
        lambda batch_index: create_df(spark, ddl, rows[batch_index::num_batches])
        .coalesce(1)
        .write.mode("append")
        .parquet(str(directory))
    )


def test_hourly_counts_include_each_access_exactly_once(
    spark, inputs, tmp_path, replay
):
    output_root = str(tmp_path / "out")
    access_log = inputs.table("access_log")
    replay(
        make_batch_writer(spark, access_log, ACCESS_LOG_DDL, tmp_path / "in"),
        lambda: access.count_accesses(
            read_parquet_stream(
                spark, str(tmp_path / "in"), ACCESS_LOG_DDL, files_per_batch=1
            ),
            output_root,
        ),
    )
    actual = access.hourly_accesses(spark, output_root)
    assert_same_rows(actual, hourly_counts(deduplicate_accesses(access_log)).toArrow())
    assert actual.agg(F.sum("n_accesses")).first()[0] == len(
        {row["acesso_id"] for row in collect_records(access_log)}
    )
