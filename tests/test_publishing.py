"""Tests for the quality gate, merges, retention, erasure and reports, including their output files."""

import hashlib
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boletim.layout import PERSONAL_FIELDS
from boletim.operators.privacy import pseudonymize
from boletim.plans import reports
from boletim.sources import batches
from boletim.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    collect_sorted_tuples,
    utc,
)

# The salt and registration numbers are synthetic.
SALT = "made-up-salt"


def build_candidate(candidate_id, year, maths_score="500", **overrides) -> dict:
    row = {
        "nu_inscricao": candidate_id and f"person-{candidate_id}",
        "ano": year,
        "nu_nota_mt": maths_score,
        "recebido_em": utc(2026, 1, 1),
    }
    return {
        "co_municipio_prova": "01",
        "co_escola": "E1",
        "tp_sexo": "F",
        "nu_idade": "17",
        **row,
        **overrides,
    }


def school(record_id, year, code="E1", **overrides) -> dict:
    return {
        "registro_id": record_id,
        "ano": year,
        "co_escola": code,
        "co_municipio": "01",
        "recebido_em": utc(2026, 1, record_id),
        **overrides,
    }


def assert_no_pii(*folders) -> None:
    files = [
        path
        for folder in folders
        for path in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    ]
    assert files
    for path in files:
        table = pq.ParquetFile(path).read()
        assert not set(PERSONAL_FIELDS) & set(table.column_names), path
        assert SALT not in str(table.to_pylist()) and "person-" not in str(
            table.to_pylist()
        ), path


def test_files_without_registration_numbers_get_the_fallback_pseudonym(spark):
    ddl = (
        "nu_inscricao string, tp_sexo string, nu_idade string, names_candidate boolean"
    )
    df = create_df(
        spark,
        ddl,
        [
            ("person-1", "F", "17", True),
            (None, "F", "18", True),
            (None, "F", "19", False),
        ],
    )
    hashes = [
        hashlib.sha256(f"{SALT}{identity}".encode()).hexdigest()
        for identity in ("person-1", "F_17", "F_19")
    ]
    assert collect_sorted_tuples(
        pseudonymize(df, SALT), "nu_idade", "aluno_anon_id"
    ) == [("17", hashes[0]), ("18", None), ("19", hashes[2])]
    assert ("17", hashes[1]) in collect_sorted_tuples(
        pseudonymize(df.select("tp_sexo", "nu_idade"), SALT),
        "nu_idade",
        "aluno_anon_id",
    )


def test_report_samples_are_deterministic_and_exclude_pii(spark, awkward, tmp_path):
    inputs, samples = Inputs(spark, awkward), []
    for name, exam in (("one", inputs.exam), ("two", inputs.exam.repartition(5))):
        summary = reports.write_report_bundle(
            exam, inputs.municipalities, str(tmp_path / name), SALT
        )
        samples.append(spark.read.csv(str(tmp_path / name / "sample"), header=True))
    assert collect_sorted_tuples(
        samples[0], "ano", "pos", "aluno_anon_id"
    ) == collect_sorted_tuples(samples[1], "ano", "pos", "aluno_anon_id")
    assert samples[0].count() == sum(
        row["sample_size"] for row in collect_records(summary)
    )
    assert not set(PERSONAL_FIELDS) & set(samples[0].columns)
    assert (
        spark.read.csv(str(tmp_path / "one" / "quality"), header=True).count()
        == summary.count()
    )


def test_exported_records_can_be_fetched_by_year_municipality_and_network(
    spark, awkward, tmp_path
):
    path = str(tmp_path / "api")
    exported_records = collect_records(
        reports.export_school_records(Inputs(spark, awkward).school_table, path)
    )
    expected = [
        row
        for row in exported_records
        if (row["ano"], row["codigo_municipio"], row["rede"])
        == (2023, "3524902", "estadual")
    ]
    assert expected
    assert_same_rows(
        reports.fetch_school_records(spark, path, 2023, "3524902", "Estadual"), expected
    )
