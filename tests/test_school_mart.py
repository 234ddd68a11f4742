"""Tests for the main batch job, using a dataset small enough to verify by hand."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boletim import cli
from boletim.layout import MART_COLUMNS
from boletim.operators import lineage
from boletim.operators.conform import LayoutError
from boletim.plans import school_mart
from boletim.plans.run_log import RunLog
from boletim.sources.inputs import Inputs
from tests.awkward import build_archive
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples, utc

# The candidates and their registration numbers are synthetic.
EXAM_CSV = """\
NU_INSCRICAO,CO_MUNICIPIO_PROVA,CO_ESCOLA,TP_SEXO,NU_IDADE,NU_NOTA_MT,NU_NOTA_CN,NU_NOTA_CH,NU_NOTA_LC,NU_NOTA_REDACAO
001,3524902,E1,1,17,600,500,550,520,800
002,3524902,E1,2,18,500,,450,480,600
003,3524902,E1,2,18,abc,,,,
004,3524902,E2,1,19,400.5,410,420,430,0
005,3524902,,1,25,700,700,700,700,700
006,0524901,E1,2,17,900,900,900,900,900
007,3524902,E9,1,17,300,300,300,300,300
"""
CENSUS_CSV = """\
CO_ENTIDADE,CO_MUNICIPIO,LABORATORIO_CIENCIAS,BIBLIOTECA,INTERNET
E1,3524902,1,SIM,true
E2,3524902,0,Sim,S
E3,3524902,,NAO,TRUE
E4,0524901,1,1,True
"""
EXPECTED_MART_ROWS = [
    ("E1", "3524902", 2023, 1, 1, 1, 550.0, 500.0, 500.0, 500.0, 700.0, 3, 3),
    ("E2", "3524902", 2023, 0, 0, 1, 400.5, 410.0, 420.0, 430.0, 0.0, 1, 1),
    ("E3", "3524902", 2023, 0, 0, 0, None, None, None, None, None, None, 0),
]
OTHER_MUNICIPALITY_ROW = (
    "E4",
    "0524901",
    2023,
    1,
    1,
    1,
    None,
    None,
    None,
    None,
    None,
    None,
    3,
)


@pytest.fixture
def paths(tmp_path) -> list[str]:
    for name, text in {
        "exam": EXAM_CSV,
        "census": CENSUS_CSV,
        "anonymous": EXAM_CSV.replace("CO_ESCOLA", "OTHER"),
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(text)
    return [str(tmp_path / name) for name in ("exam", "census", "out")]


def get_file_mtimes(folder) -> dict[str, int]:
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }


def test_etl_builds_mart_for_one_year_and_municipality(spark, paths, caplog):
    with caplog.at_level(logging.INFO, "boletim"):
        assert (
            collect_sorted_tuples(
                school_mart.run_etl(spark, *paths, 2023, "3524902", "pepper").read()
            )
            == EXPECTED_MART_ROWS
        )
    assert "Read 7 exam rows and 4 census rows" in caplog.text

    (output_file,) = get_file_mtimes(paths[2])
    assert output_file.startswith("ano=2023/codigo_municipio=3524902/")
    assert (
        pq.ParquetFile(Path(paths[2]) / output_file)
        .metadata.row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )


def test_rerun_overwrites_only_target_partition(spark, paths):
    for municipality, salt in (
        ("3524902", "a"),
        ("0524901", "b"),
        ("3524902", "c"),
        ("nowhere", "d"),
    ):
        table = school_mart.run_etl(spark, *paths, 2023, municipality, salt)
    assert collect_sorted_tuples(table.read()) == [
        *EXPECTED_MART_ROWS,
        OTHER_MUNICIPALITY_ROW,
    ]


def test_aggregation_grain_is_determined_per_year(spark, paths, tmp_path):
    exam_path, census_path, output_path = paths
    exam_paths = {2023: exam_path, 2024: str(tmp_path / "anonymous")}
    census_paths = dict.fromkeys((2023, 2024, 2025), census_path)
    mart = school_mart.backfill_from_csv(
        spark, exam_paths, census_paths, output_path, "pepper", "3524902"
    ).read()
    assert collect_sorted_tuples(mart.filter("ano = 2023")) == EXPECTED_MART_ROWS
    municipality_metrics = collect_sorted_tuples(
        mart.filter("ano = 2024"),
        "avg_mt",
        "avg_cn",
        "avg_ch",
        "avg_lc",
        "avg_redacao",
        "count_inscritos",
    )
    assert municipality_metrics == [(500.1, 477.5, 484.0, 486.0, 480.0, 6)] * 3
    assert (
        collect_sorted_tuples(mart.filter("ano = 2025"), "count_inscritos")
        == [(None,)] * 3
    )


def test_school_grain_requires_school_column_in_census(spark, paths):
    (Path(paths[1]) / "part.csv").write_text(CENSUS_CSV.replace("CO_ENTIDADE", "OTHER"))
    with pytest.raises(LayoutError, match="census has no school column"):
        school_mart.run_etl(spark, *paths, 2023, "3524902", "pepper")


def test_cli_runs_etl_and_requires_salt(spark, paths, tmp_path):
    (tmp_path / "salt").write_text("made-up-salt\n")
    path_args = [
        "--exam-path",
        paths[0],
        "--census-path",
        paths[1],
        "--output-path",
        paths[2],
    ]
    command = ["etl", *path_args, "--year", "2023", "--municipality", "3524902"]
    with pytest.raises(SystemExit):
        cli.main(command)
    cli.main([*command, "--salt-file", str(tmp_path / "salt")])
    assert collect_sorted_tuples(
        spark.read.parquet(paths[2]), "co_escola", "count_inscritos"
    ) == [("E1", 3), ("E2", 1), ("E3", None)]


def test_incremental_refresh_matches_full_build_and_skips_unchanged_partitions(
    spark, awkward, tmp_path
):
    inputs = Inputs(spark, awkward)
    output_path = str(tmp_path / "mart")
    since = utc(2026, 1, 1)
    initial_dfs = (
        df.filter(df.recebido_em < since) for df in (inputs.exam, inputs.census)
    )
    table = school_mart.backfill(*initial_dfs, output_path)
    initial_mtimes = get_file_mtimes(output_path)

    refreshed_partitions = school_mart.refresh(
        inputs.exam, inputs.census, output_path, since
    )
    assert_same_rows(
        table.read(),
        school_mart.backfill(inputs.exam, inputs.census, str(tmp_path / "full"))
        .read()
        .toArrow(),
    )
    assert min(collect_sorted_tuples(refreshed_partitions, "ano")) == (2024,)
    unchanged_mtimes = {
        name: mtime for name, mtime in initial_mtimes.items() if name < "ano=2024"
    }
    assert (
        unchanged_mtimes
        and unchanged_mtimes.items() <= get_file_mtimes(output_path).items()
    )


def test_backfill_filters_by_year_and_municipality(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    mart = school_mart.backfill(
        inputs.exam, inputs.census, str(tmp_path), 2023, "3524902"
    ).read()
    assert set(collect_sorted_tuples(mart, "ano", "codigo_municipio")) == {
        (2023, "3524902")
    }


def test_lineage_records_row_counts_per_step_and_preserves_earlier_runs(
    spark, awkward, tmp_path
):
    inputs = Inputs(spark, awkward)
    runs = [RunLog(spark, str(tmp_path / "log"), version) for version in ("v1", "v2")]
    for run in runs:
        school_mart.build_with_lineage(
            inputs.exam, inputs.census, str(tmp_path / "mart"), run
        )

    exam = collect_records(inputs.exam)
    census = collect_records(inputs.census)
    expected = []
    for year in {row["ano"] for row in exam + census}:
        exam_keys = [
            (row["co_municipio_prova"], row["co_escola"])
            for row in exam
            if row["ano"] == year
        ]
        valid_exam_keys = [key for key in exam_keys if key[0] is not None]
        census_municipalities = [
            row["co_municipio"] for row in census if row["ano"] == year
        ]
        school_count = len(census_municipalities) - census_municipalities.count(None)
        expected += [
            (year, "normalize_exam", len(exam_keys), len(valid_exam_keys)),
            (year, "normalize_census", len(census_municipalities), school_count),
            (year, "aggregate", len(valid_exam_keys), len(set(valid_exam_keys))),
            (year, "join", len(set(valid_exam_keys)) + school_count, school_count),
        ]
    for run in runs:
        assert collect_sorted_tuples(
            run.this_run(), "ano", "step", "rows_in", "rows_out"
        ) == sorted(expected)

    ancestors = collect_sorted_tuples(
        lineage.find_upstream_datasets(runs[0].events()).filter(
            "dataset = 'join' AND is_source"
        ),
        "ancestor",
        "hops",
    )
    assert ancestors == [("census_raw", 2), ("exam_raw", 3)]


def test_mixed_column_orders_and_archives_produce_same_mart(spark, paths, tmp_path):
    header, *data_rows = (line.split(",") for line in EXAM_CSV.splitlines())

    def build_csv(rows: list[list[str]], column_step: int) -> bytes:
        return "".join(
            ",".join(row[::column_step]) + "\n" for row in [header, *rows]
        ).encode()

    for name, content in {
        "exam/a.csv": build_csv(data_rows[:1], 1),
        "exam/b.csv": build_csv(data_rows[1:3], -1).lower().replace(b"e1", b"E1"),
        "exam/c.zip": build_archive(
            ("c.csv", build_csv(data_rows[3:], -1)), ("readme.txt", b"no data")
        ),
        "census/all.zip": build_archive(("census.csv", CENSUS_CSV.encode())),
    }.items():
        (tmp_path / "2023" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "2023" / name).write_bytes(content)
    path_args = [
        arg
        for name in ("exam", "census")
        for arg in (f"--{name}-path", str(tmp_path / "{year}" / name))
    ]
    cli.main(
        [
            "etl-all",
            *path_args,
            "--years",
            "2023",
            "--output-path",
            paths[2],
            "--salt",
            "made-up",
        ]
    )
    reader = spark.read.schema(
        school_mart.run_etl(
            spark, *paths[:2], str(tmp_path / "plain"), 2023, "0", "made-up"
        ).schema
    )
    assert collect_sorted_tuples(reader.parquet(paths[2]), *MART_COLUMNS) == [
        *EXPECTED_MART_ROWS,
        OTHER_MUNICIPALITY_ROW,
    ]
