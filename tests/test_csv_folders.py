"""Tests for reading folders of multiline CSV files, using Python's csv module as the reference."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from boletim.sources.csv_folders import CsvFormat, read_by_header
from tests.awkward import build_archive
from tests.support import collect_sorted_tuples

MULTI_LINE = CsvFormat(multi_line=True)
NAMES = [
    "plain",
    "two\nlines",
    'a "quoted"\r\nword',
    "\n\n",
    '"\n1,like a record\n"',
    "São, José; |\t",
    " x ",
    '"',
]


def written(
    rows: list[list[str]], separator: str = ",", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    return buffer.getvalue().encode(encoding)


def reference_csv_rows(text: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def run_task(task, content: bytes, **overrides) -> list[dict]:
    dialect = {"separator": ",", "encoding": "utf-8", "multi_line": True}
    row = {
        "caminho": "a.csv",
        "conteudo": content,
        "entry": None,
        "dialect": dialect,
        **overrides,
    }
    return [
        record
        for batch in task(iter([pa.RecordBatch.from_pylist([row])]))
        for record in batch.to_pylist()
    ]


@pytest.mark.parametrize("separator, encoding", [(",", "UTF-8"), ("|", "windows-1252")])
def test_reads_mixed_column_orders_archives_and_multiline_fields(
    spark, tmp_path, separator, encoding
):
    rows = [[f"{n:03}", NAMES[n % len(NAMES)], str(n)] for n in range(48)]

    def build_csv(data_rows: list[list[str]], column_step: int) -> bytes:
        return written(
            [
                row[::column_step]
                for row in [["CODE", "FULL\nNAME", "SCORE"], *data_rows]
            ],
            separator,
            encoding,
        )

    (tmp_path / "a.csv").write_bytes(build_csv(rows[:16], 1))
    (tmp_path / "b.csv").write_bytes(build_csv(rows[16:32], -1))
    (tmp_path / "c.zip").write_bytes(
        build_archive(
            ("1.csv", build_csv(rows[32:40], 1)), ("2.csv", build_csv(rows[40:], -1))
        )
    )
    (df,) = read_by_header(
        spark, [str(tmp_path)], CsvFormat(separator, encoding, multi_line=True)
    )
    assert collect_sorted_tuples(df, "code", "full\nname", "score") == [
        tuple(row) for row in rows
    ]


def test_large_multiline_file_is_split_across_partitions(spark, tmp_path):
    rows = [[str(n), NAMES[n % len(NAMES)]] for n in range(200_000)]
    (tmp_path / "large.csv").write_bytes(written([["N", "NAME"], *rows]))
    (df,) = read_by_header(spark, [str(tmp_path)], MULTI_LINE)
    actual = collect_sorted_tuples(
        df.select(F.col("n").cast("int"), "name", F.spark_partition_id())
    )
    assert [[str(n), name] for n, name, _ in actual] == rows
    assert len({partition_id for _, _, partition_id in actual}) > 1


def test_spark_only_formats_are_read_but_cannot_be_mixed_with_zip(spark, tmp_path):
    for n in range(2):
        (tmp_path / f"{n}.csv.gz").write_bytes(
            gzip.compress(written([["A", "B"], [str(n), "x\ny" * (n + 1)]]))
        )
    assert collect_sorted_tuples(
        read_by_header(spark, [str(tmp_path)], MULTI_LINE)[0]
    ) == [("0", "x\ny"), ("1", "x\nyx\ny")]
    (tmp_path / "more.zip").write_bytes(build_archive(("a.csv", b"A,B\n3,z\n")))
    with pytest.raises(ValueError, match="ZIP archives"):
        read_by_header(spark, [str(tmp_path)], MULTI_LINE)
    assert not any(
        CsvFormat(*args).is_bytewise()
        for args in ((",", "UTF-16"), ("::",), (",", "UTF-8", False))
    )
