"""Tests for ingestion from landing folders populated by plain file copies."""

import hashlib
import logging
import os
from pathlib import Path

import pyarrow as pa
import pytest

from boletim.cli import main
from boletim.plans import landing
from boletim.sources.tables import ParquetTable
from tests import plain_files
from tests.awkward import MANIFEST_DDL, build_edge_case_files, build_edge_case_manifest
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    read_raw_parquet_rows,
    collect_sorted_tuples,
)

# Dummy salt for tests.
SALT = "pepper"


def copy(folder: Path, contents: dict[str, bytes | None]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content or b"")


def test_incremental_ingestion_recovers_from_interrupted_run(
    spark, tmp_path, monkeypatch
):
    files, landing_dir, output_dir = (
        build_edge_case_files(),
        tmp_path / "downloads",
        tmp_path / "out",
    )
    files += [{**file, "caminho": f"again/{file['caminho']}"} for file in files[:5]]
    manifest = create_df(spark, MANIFEST_DDL, build_edge_case_manifest(files))
    contents_by_path = {
        f"{file['conjunto']}/{file['ano']}/{file['caminho']}": file["conteudo"]
        for file in files
    }

    def run_update():
        return landing.update_from_landing(
            spark, str(landing_dir), manifest, str(output_dir), SALT
        )

    copy(landing_dir, dict(list(contents_by_path.items())[::2]))
    run_update()
    copy(landing_dir, contents_by_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ParquetTable, "replace_partitions", lambda *args: 1 / 0)
        run_update()
    assert_same_rows(
        run_update().read().drop("socio_index"),
        plain_files.reference_landing_mart(files, collect_records(manifest)),
    )

    raw_files = (
        path.relative_to(output_dir / "raw")
        for path in (output_dir / "raw").rglob("*")
        if path.is_file()
    )
    stored_paths = ["/".join(path.parts[1:]) for path in raw_files]
    rejection_reasons = {
        row["caminho"]: row["reason"]
        for row in read_raw_parquet_rows(output_dir / "rejected")
    }
    assert sorted([*stored_paths, *rejection_reasons]) == sorted(contents_by_path)
    assert {
        "empty file",
        "wrong checksum",
        "no checksum announced",
        "same bytes as another file",
    } <= set(rejection_reasons.values())
    staged_rows = read_raw_parquet_rows(output_dir / "exam")
    assert "nu_inscricao" not in staged_rows[0]
    manifest.write.parquet(str(tmp_path / "manifest"))
    path_args = [
        "--landing-path",
        landing_dir,
        "--manifest-path",
        tmp_path / "manifest",
        "--output-path",
        output_dir,
    ]
    main(["landing", *map(str, path_args), "--salt", SALT])
    assert len(read_raw_parquet_rows(output_dir / "exam")) == len(staged_rows)


def test_manifest_accepts_checksum_keyed_by_full_relative_path(spark, tmp_path):
    name = "censo/2023/schools.csv"
    content = b"CO_ESCOLA;CO_MUNICIPIO;INTERNET\nE1;01;SIM\n"
    copy(tmp_path / "downloads", {name: content})
    manifest = create_df(
        spark,
        "caminho string, sha256 string",
        [(name, hashlib.sha256(content).hexdigest().upper())],
    )
    table = landing.update_from_landing(
        spark, str(tmp_path / "downloads"), manifest, str(tmp_path / "out"), SALT
    )
    assert collect_sorted_tuples(
        table.read(), "co_escola", "has_lab", "has_internet", "count_inscritos"
    ) == [("E1", None, 1, None)]


def build_exam_file(*lines: str) -> bytes:
    """Build an exam CSV from lines of synthetic registration number, municipality, school, maths score and income."""
    return "\n".join(
        ["NU_INSCRICAO,CO_MUNICIPIO,CO_ESCOLA,NU_NOTA_MT,SOCIO_RENDA", *lines]
    ).encode()


def build_census_file(*lines: str) -> bytes:
    return "\n".join(["CO_MUNICIPIO;CO_ESCOLA;INTERNET", *lines]).encode()


class Publisher:
    """Writes files to a landing folder and records their checksums in a manifest."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.announced = []

    def announce(self, contents: dict[str, bytes]) -> None:
        self.announced += [
            (name, hashlib.sha256(content).hexdigest())
            for name, content in contents.items()
        ]

    def deliver(self, contents: dict[str, bytes]) -> None:
        copy(self.folder, contents)
        self.announce(contents)

    def manifest(self):
        return create_df(self.spark, "caminho string, sha256 string", self.announced)
