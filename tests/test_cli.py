"""End-to-end tests for the CLI commands."""

import json

import pytest

from boletim import workspace
from boletim.cli import main, get_builtin_queries
from boletim.layout import CENSUS_RAW_DDL, EXAM_RAW_DDL
from tests.support import create_df, read_raw_parquet_rows, utc

# The salt and registration numbers are synthetic test values.
SALT_ARGS = ["--salt", "made-up-salt"]
MUNICIPALITIES_DDL = "co_municipio string, no_municipio string, diretoria string"


@pytest.fixture
def data(spark, tmp_path):
    common_fields = {"co_escola": "E1", "recebido_em": utc(2026, 1, 1)}
    candidates = [
        ("person-1", 2019, "400"),
        ("person-1", 2024, "500"),
        ("person-2", 2024, "700"),
        ("person-3", 2025, "300"),
    ]
    exam_rows = [
        {
            **common_fields,
            "co_municipio_prova": "01",
            "nu_inscricao": registration_id,
            "ano": year,
            "nu_nota_mt": math_score,
        }
        for registration_id, year, math_score in candidates
    ]
    census_rows = [
        {
            **common_fields,
            "co_municipio": "01",
            "ano": 2024,
            "registro_id": n,
            "internet": str(n),
        }
        for n in (0, 1)
    ]
    tables = {
        "exam_raw": create_df(spark, EXAM_RAW_DDL, exam_rows),
        "census_raw": create_df(spark, CENSUS_RAW_DDL, census_rows),
        "municipalities": create_df(spark, MUNICIPALITIES_DDL, [("01", "Poá", "L")]),
        "erasure_requests": create_df(
            spark, "nu_inscricao string", [("person-2",), ("person-3",)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    return tmp_path / "data"


def run(*args) -> None:
    main([str(arg) for arg in args])


def read_exported_rows(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for path in output_dir.glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]


def test_erasure_and_retention_persist_across_runs(data, tmp_path, capsys):
    def make_warehouse_args() -> list:
        """Use a unique database name to simulate a new session with an empty catalog."""
        return [
            "--warehouse-path",
            tmp_path / "dw",
            "--database",
            workspace.generate_unique_name("run"),
        ]

    run("store", "--data", data, *make_warehouse_args(), *SALT_ARGS)
    run("erase", "--data", data, *make_warehouse_args(), *SALT_ARGS)
    assert "2 rows erased" in capsys.readouterr().out
    run("retain", "--as-of", 2025, "--keep-years", 5, *make_warehouse_args())

    assert [
        row["nota_mt"] for row in read_raw_parquet_rows(tmp_path / "dw" / "candidatos")
    ] == [500.0]
    run("store", "--data", data, *make_warehouse_args(), *SALT_ARGS)
    assert [
        row["nota_mt"] for row in read_raw_parquet_rows(tmp_path / "dw" / "candidatos")
    ] == [500.0]

    statement = "SELECT ano, nota_mt FROM candidatos WHERE codigo_municipio = :code"
    export_args = ["--output-path", tmp_path / "out", "--format", "json"]
    run(
        "sql",
        statement,
        "--parameters",
        '{"code": "01"}',
        *make_warehouse_args(),
        *export_args,
    )
    assert read_exported_rows(tmp_path / "out") == [{"ano": 2024, "nota_mt": 500.0}]


def test_stored_result_and_search_index_persist_across_commands(data, tmp_path):
    def make_warehouse_args() -> list:
        return [
            "--warehouse-path",
            tmp_path / "dw",
            "--database",
            workspace.generate_unique_name("run"),
        ]

    run("create-tables", "--buckets", 2, *make_warehouse_args())
    run("store", "--data", data, *make_warehouse_args(), *SALT_ARGS)
    result_args = ["result", "best", "--parameters", '{"year": 2024}']
    run(
        *result_args,
        *make_warehouse_args(),
        "--define",
        "SELECT max(nota_mt) AS best FROM candidatos WHERE ano = :year",
    )
    run(
        *result_args,
        *make_warehouse_args(),
        "--output-path",
        tmp_path / "best",
        "--format",
        "json",
    )
    assert read_exported_rows(tmp_path / "best") == [{"best": 700.0}]

    run("index-names", "--data", data, "--index-path", tmp_path / "index")
    run(
        "search",
        "POA",
        "--index-path",
        tmp_path / "index",
        "--output-path",
        tmp_path / "found",
        "--format",
        "json",
    )
    assert [row["name"] for row in read_exported_rows(tmp_path / "found")] == ["Poá"]


def test_query_exports_results(data, tmp_path):
    run(
        "query",
        "school_scores",
        "--data",
        data,
        "--output-path",
        tmp_path / "out",
        "--format",
        "json",
    )
    assert {
        row["ano"]: row["avg_mt"] for row in read_exported_rows(tmp_path / "out")
    } == {2019: 400.0, 2024: 600.0, 2025: 300.0}


def test_help_describes_each_builtin_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__.partition("\n")[0] in help_text
        for name, query in get_builtin_queries().items()
    )
