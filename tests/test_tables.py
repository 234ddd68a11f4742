"""Tests for Parquet tables, exports, the warehouse and the workspace."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boletim import filesystem, workspace
from boletim.filesystem import OwnedDirectory
from boletim.sources.exports import export_csv, export_json
from boletim.sources.tables import write_table
from boletim.sources.warehouse import Warehouse
from tests.support import (
    capture_executed_plans,
    create_df,
    read_raw_parquet_rows,
    collect_sorted_tuples,
    utc,
)

CODES = ["0012345", "12345", "12345 ", "", None, "a/b=c%20:é", "2020-01-01"]
COUNTS_DDL = "ano int, key string, n bigint"


def test_string_partition_values_round_trip(spark, tmp_path):
    df = create_df(
        spark,
        "ano int, codigo_municipio string, n int",
        [(2023, code, n) for n, code in enumerate(CODES)],
    )
    stored = write_table(df, str(tmp_path)).read()
    assert collect_sorted_tuples(stored) == collect_sorted_tuples(df)

    filtered = stored.filter("ano = 2023 AND codigo_municipio = '0012345'")
    scanned_partitions = {
        Path(name).parent.name
        for (name,) in collect_sorted_tuples(filtered.select(F.input_file_name()))
    }
    assert scanned_partitions == {"codigo_municipio=0012345"}


def test_partition_filter_prunes_other_partitions(spark, tmp_path):
    df = create_df(
        spark,
        "ano int, codigo_municipio string, n int",
        [(2023, "1", 1), (2023, "2", 2), (2024, "1", 3)],
    )
    table = write_table(df, str(tmp_path))
    for pruned_partition in (
        "ano=2023/codigo_municipio=2",
        "ano=2024/codigo_municipio=1",
    ):
        next((tmp_path / pruned_partition).glob("*.parquet")).write_bytes(
            b"made unreadable for the test"
        )
    assert collect_sorted_tuples(
        table.read().filter("ano = 2023 AND codigo_municipio = '1'"), "n"
    ) == [(1,)]


def test_timestamps_are_written_with_min_max_statistics(spark, tmp_path):
    timestamps = [utc(2026, 1, 1), utc(2026, 1, 2)]
    write_table(
        create_df(
            spark,
            "ano int, seen timestamp",
            [(2025, timestamp) for timestamp in timestamps],
        ),
        str(tmp_path),
    )
    file_stats = [
        pq.ParquetFile(path).metadata.row_group(0).column(0).statistics
        for path in tmp_path.rglob("*.parquet")
    ]
    assert [
        min(stats.min for stats in file_stats),
        max(stats.max for stats in file_stats),
    ] == timestamps


def test_write_rejects_data_without_partition_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="Cannot partition"):
        write_table(spark.range(1), str(tmp_path))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    df = create_df(spark, "ano int, n int", [(2023, 1), (2024, 2)])
    table = write_table(df, str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(
            df.withColumn("n", F.expr("if(n = 2, raise_error('made-up failure'), 9)")),
            gather=False,
        )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_delete_empties_partitions_with_special_values(spark, tmp_path):
    ddl = "ano int, codigo_municipio string, n int"
    table = write_table(
        create_df(
            spark,
            ddl,
            [(2023, code, n) for n, code in enumerate(CODES)] + [(2023, "12345", 9)],
        ),
        str(tmp_path / "a b"),
    )
    keys = create_df(spark, "n int", [(n,) for n in range(len(CODES))])
    assert [
        table.delete(keys, "once", instead=create_df(spark, ddl, [(2024, "new", 1)]))
        for _ in range(2)
    ] == [len(CODES), 0]
    assert collect_sorted_tuples(table.read()) == [(2023, "12345", 9), (2024, "new", 1)]
    assert sorted(row["n"] for row in read_raw_parquet_rows(tmp_path)) == [1, 9]


def test_exports_preserve_special_characters_and_never_overwrite(spark, tmp_path):
    df = create_df(
        spark,
        "ano int, nome string, x double",
        [(1, ' São "A", b\\\nc ', 0.1 + 0.2), (1, None, None)],
    )
    assert collect_sorted_tuples(
        export_csv(df, str(tmp_path / "csv"))
    ) == collect_sorted_tuples(df)
    text = "".join(
        path.read_text(encoding="utf-8") for path in (tmp_path / "csv").glob("*.csv")
    )
    assert text.startswith("ano,nome,x\n") and '""A""' in text

    assert collect_sorted_tuples(
        export_json(df, str(tmp_path / "json"), ["ano"])
    ) == collect_sorted_tuples(df)
    lines = [
        line
        for path in (tmp_path / "json" / "ano=1").glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert {"ano": 1, "nome": None, "x": None} in map(json.loads, lines)
    with pytest.raises(Exception, match="already exists"):
        export_csv(df, str(tmp_path / "csv"))


def test_load_overwrites_only_incoming_years_regardless_of_overwrite_mode(
    spark, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "static"})
    warehouse = Warehouse.new(spark, "test")
    warehouse.create_table("t", COUNTS_DDL)
    warehouse.load("t", create_df(spark, COUNTS_DDL, [(2023, "a", 1), (2024, "a", 1)]))
    for _ in range(2):
        warehouse.load(
            "t", create_df(spark, COUNTS_DDL, [(2024, "b", 2), (2025, "b", 2)])
        )
    assert collect_sorted_tuples(warehouse.table("t"), "ano", "key") == [
        (2023, "a"),
        (2024, "b"),
        (2025, "b"),
    ]

    statement = "SELECT ano FROM t WHERE key = :key"
    assert collect_sorted_tuples(warehouse.sql(statement, {"key": "a"})) == [(2023,)]
    assert (
        collect_sorted_tuples(warehouse.sql(statement, {"key": "a' OR 'x' = 'x"})) == []
    )
    assert spark.catalog.currentDatabase() == "default"


def test_warehouse_discovers_tables_missing_from_catalog(spark, tmp_path):
    df = create_df(spark, COUNTS_DDL, [(2023, "a", 1), (2024, "a", 1)])
    Warehouse(
        spark, workspace.generate_unique_name("one"), str(tmp_path / "dw")
    ).publish("t", df)
    reopened = Warehouse(
        spark, workspace.generate_unique_name("two"), str(tmp_path / "dw")
    )
    assert collect_sorted_tuples(reopened.table("t"), "ano") == [(2023,), (2024,)]


def test_drop_years_deletes_data_written_by_previous_run(spark, tmp_path):
    def open_warehouse() -> Warehouse:
        return Warehouse(
            spark, workspace.generate_unique_name("run"), str(tmp_path / "dw")
        )

    open_warehouse().publish(
        "t", create_df(spark, COUNTS_DDL, [(2023, "a", 1), (2024, "a", 1)])
    )
    open_warehouse().drop_years("t", [1999, 2023])
    assert not read_raw_parquet_rows(tmp_path / "dw" / "t" / "ano=2023")
    assert collect_sorted_tuples(open_warehouse().sql("SELECT ano FROM t")) == [(2024,)]

    open_warehouse().load("t", create_df(spark, COUNTS_DDL, [(2023, "b", 2)]))
    assert collect_sorted_tuples(open_warehouse().table("t"), "ano", "key") == [
        (2023, "b"),
        (2024, "a"),
    ]


def test_emptied_table_can_be_reloaded_by_later_run(spark, tmp_path):
    df = create_df(spark, COUNTS_DDL, [(2023, "a", 1)])
    Warehouse(
        spark, workspace.generate_unique_name("one"), str(tmp_path / "dw")
    ).publish("t", df)
    Warehouse(
        spark, workspace.generate_unique_name("two"), str(tmp_path / "dw")
    ).drop_years("t", [2023])
    assert not read_raw_parquet_rows(tmp_path / "dw")
    reopened = Warehouse(
        spark, workspace.generate_unique_name("three"), str(tmp_path / "dw")
    )
    reopened.publish("t", df)
    assert collect_sorted_tuples(reopened.table("t"), "ano") == [(2023,)]


def test_named_result_is_cached_until_source_table_changes(spark):
    warehouse = Warehouse.new(spark, "test")
    warehouse.publish("t", create_df(spark, COUNTS_DDL, [(2023, "a", 1)]))
    warehouse.define_result(
        "total",
        "SELECT sum(n) AS n, reflect('java.lang.System', 'nanoTime') AS computed_at FROM t",
    )
    first_result = collect_sorted_tuples(warehouse.result("total"))
    assert (
        first_result[0][0] == 1
        and collect_sorted_tuples(warehouse.result("total")) == first_result
    )

    warehouse.load("t", create_df(spark, COUNTS_DDL, [(2024, "a", 5)]))
    assert collect_sorted_tuples(warehouse.result("total"), "n") == [(6,)]
    warehouse.drop_years("t", [2023])
    assert collect_sorted_tuples(warehouse.result("total"), "n") == [(5,)]


def test_stage_writes_to_checkpoint_dir(spark):
    file, *_ = workspace.stage(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_cleans_up_only_its_own_staged_data(spark):
    unscoped_df = workspace.stage(spark.range(3))
    with workspace.scratch_scope(spark):
        file, *_ = workspace.stage(spark.range(3)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_session_salt_has_no_default(monkeypatch):
    session = SimpleNamespace(conf={})
    monkeypatch.setenv(workspace.SALT_ENV_VAR, "made-up")
    assert workspace.get_session_salt(session) == "made-up"
    monkeypatch.delenv(workspace.SALT_ENV_VAR)
    with pytest.raises(ValueError, match="secret salt"):
        workspace.get_session_salt(session)


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, str(tmp_path))


def test_tuning_is_temporary_and_does_not_override_session_config(spark):
    with workspace.tuned(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_row_counter_returns_zero_when_scan_is_optimized_away(spark):
    counter = workspace.RowCounter()
    workspace.stage(counter.watch(spark.range(5)).filter("false").limit(0))
    assert counter.rows() == 0


def test_pseudonyms_are_shuffled_and_stored_at_about_half_size(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "sha2(string(id), 256) AS aluno_anon_id", "2024 AS ano"
    )
    plans = capture_executed_plans(
        spark, lambda: write_table(df, str(tmp_path / "table"))
    )
    assert "unhex(aluno_anon_id" in plans[-1]
    workspace.stage(df, str(tmp_path / "staged"))
    Warehouse(
        spark, workspace.generate_unique_name("test"), str(tmp_path / "dw")
    ).publish("people", df)
    for directory in ("table", "staged", "dw"):
        assert (
            0
            < sum(
                path.stat().st_size
                for path in (tmp_path / directory).rglob("*.parquet")
            )
            < 40 * 20_000
        )


def test_arbitrary_strings_round_trip_in_pseudonym_column(spark, tmp_path):
    values = [
        None,
        "",
        "0" * 64,
        "ab" * 32,
        "AB" * 32,
        "ab" * 32 + "\n",
        "ab" * 16,
        "\0" * 32,
        "é" * 16,
        "g" * 64,
    ]
    df = create_df(
        spark, "aluno_anon_id string, ano int", [(value, 2024) for value in values]
    )
    assert collect_sorted_tuples(
        write_table(df, str(tmp_path)).read()
    ) == collect_sorted_tuples(df)
