"""Batch table tests covering incremental writes, read consistency and recovery from interruptions."""

import pytest
from pyspark.sql import functions as F

from boletim.sources import batches
from boletim.sources.batches import BatchTable, UpsertTable
from boletim.sources.tables import ParquetTable
from tests.support import create_df, read_raw_parquet_rows, collect_sorted_tuples

COUNTS_DDL = "ano int, key string, n bigint"


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    keys = ["ano", "key"]
    return UpsertTable(
        spark,
        str(tmp_path),
        COUNTS_DDL,
        keys,
        lambda df: df.groupBy(*keys).agg(F.sum("n").alias("n")),
    )


def counts(table: BatchTable, *rows: tuple):
    return create_df(table.spark, COUNTS_DDL, rows)


def get_file_sizes(directory) -> dict:
    return {path: path.stat().st_size for path in directory.rglob("*.parquet")}


def run_with_interruption(
    monkeypatch, method: str, action, after_writing: bool = True
) -> None:
    original_write = getattr(ParquetTable, method)

    def interrupt_write(*args, **kwargs):
        if after_writing:
            original_write(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, method, interrupt_write)
        action()


def test_add_is_idempotent_and_merges_null_keys(table, monkeypatch):
    assert table.read().isEmpty()
    table.add(
        counts(table, (2023, "a", 1), (2024, "a", 1), (2024, None, 1), (None, "a", 1)),
        "first",
    )
    updates_df = counts(
        table, (2024, "a", 2), (2024, "a", 3), (2024, None, 7), (None, "a", 1)
    )
    assert [
        table.add(updates_df, batch_id)
        for batch_id in ("second_/1", "second_/1", "first")
    ] == [3, None, None]
    assert table.batches() == ["first", "second_/1"]

    expected = [(None, "a", 2), (2023, "a", 1), (2024, None, 8), (2024, "a", 6)]
    assert collect_sorted_tuples(table.read()) == expected
    monkeypatch.setattr(batches, "fits_broadcast", lambda keys: False)
    assert collect_sorted_tuples(table.read()) == expected


def test_upserting_one_percent_of_keys_adds_under_five_percent_storage(
    spark, table, tmp_path
):
    year_df = spark.range(30_000).selectExpr(
        "2024 AS ano", "sha2(string(id), 256) AS key", "id AS n"
    )
    table.add(year_df, "all")
    sizes_before = get_file_sizes(tmp_path)
    table.add(year_df.filter("n % 100 = 1"), "few")
    sizes_after = get_file_sizes(tmp_path)
    assert sizes_before.items() <= sizes_after.items() and sum(
        sizes_after.values()
    ) < 1.05 * sum(sizes_before.values())
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        year_df.withColumn("n", F.expr("if(n % 100 = 1, 2 * n, n)"))
    )


def test_small_batches_are_compacted_without_rewriting_initial_load(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_SMALL_FILES", 2)
    table.add(counts(table, (2024, "a", 1), (2024, "b", 1)), "first")
    initial_files = set(get_file_sizes(tmp_path))
    for batch_id in range(5):
        table.add(counts(table, (2024, "a", 1)), str(batch_id))
        assert (
            initial_files < set(get_file_sizes(tmp_path))
            and len(get_file_sizes(tmp_path)) <= 3
        )
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 6), (2024, "b", 1)]

    monkeypatch.setattr(batches, "SMALL_BYTES", 1)
    table.add(counts(table, (2024, "c", 1)), "outgrowing")
    assert sorted(
        (row["key"], row["n"]) for row in read_raw_parquet_rows(tmp_path)
    ) == [("a", 6), ("b", 1), ("c", 1)]


def test_add_rolls_over_to_new_segment_when_full(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SEGMENT_BYTES", 1)
    batch_table = BatchTable(spark, str(tmp_path), COUNTS_DDL)
    for batch_id in "abc":
        batch_table.add(counts(batch_table, (2024, "a", 1)), batch_id)
    assert sorted(path.parent.name for path in get_file_sizes(tmp_path)) == [
        "segment=0",
        "segment=1",
        "segment=2",
    ]
    batch_table.compact()
    assert (
        len(get_file_sizes(tmp_path)) == 1
        and collect_sorted_tuples(batch_table.read()) == [(2024, "a", 1)] * 3
    )


def test_uncommitted_rows_are_never_visible(table, tmp_path, monkeypatch):
    batch_df = counts(table, (2024, "a", 1))
    for batch_id, expected in (("1", []), ("2", [(2024, "a", 1)])):
        run_with_interruption(
            monkeypatch, "append", lambda: table.add(batch_df, batch_id)
        )
        assert collect_sorted_tuples(table.read()) == expected
        table.add(batch_df, batch_id)
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 2)]
    assert table.delete(
        batch_df.select("key"), "erasure"
    ) == 1 and not read_raw_parquet_rows(tmp_path)


@pytest.mark.parametrize("after_writing", [False, True])
def test_interrupted_compaction_completes_exactly_once(
    table, monkeypatch, after_writing
):
    batch_df = counts(table, (2024, "a", 1))
    for batch_id in "12":
        table.add(batch_df, batch_id)
    run_with_interruption(
        monkeypatch, "replace_partitions", table.compact, after_writing
    )
    for batch_id in "32":
        table.add(batch_df, batch_id)
    assert collect_sorted_tuples(table.read()) == [(2024, "a", 3)]


def test_large_upsert_does_not_shuffle_unchanged_periods(table, monkeypatch):
    table.add(counts(table, (2023, "a", 1), (2024, "a", 1), (None, "a", 1)), "first")
    table.add(counts(table, (2024, "a", 2)), "second")
    monkeypatch.setattr(batches, "fits_broadcast", lambda keys: False)
    monkeypatch.setattr(table, "_combine", lambda df: df.withColumn("n", -F.col("n")))
    assert collect_sorted_tuples(table.read()) == [
        (None, "a", 1),
        (2023, "a", 1),
        (2024, "a", -2),
        (2024, "a", -1),
    ]
