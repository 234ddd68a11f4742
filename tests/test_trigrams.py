"""Compare trigram index searches with a full scan."""

import random
import zlib

import pytest

from boletim.operators.search import search
from boletim.sources.trigrams import SHARDS, TrigramIndex
from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    create_df,
    collect_sorted_tuples,
)

ENTRIES_DDL = "kind string, code string, name string"


def test_index_search_matches_full_scan(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices("aÁb 😀", k=rng.randrange(12))) for _ in range(300)]
    names += [None, "São\nJosé", "São 100%_", "ab" * 20_000 + "z"]
    rows = [
        (("escola", "municipio")[n % 2], f"a{n // 2}", name)
        for n, name in enumerate(names)
    ]
    entries = create_df(spark, ENTRIES_DDL, rows)
    index = TrigramIndex(spark, str(tmp_path))
    index.build(entries)
    terms = [
        "",
        "a",
        "A",
        "b ",
        "aab",
        "aaaa",
        "ab a",
        "😀a😀",
        "abababab",
        "abz",
        "o\nj",
        "SÃO",
        "%",
        "a14",
        "a",
        "no",
    ]
    assert_same_rows(
        index.search(terms, limit=7), search(entries, terms, limit=7).toArrow()
    )


def test_search_reads_only_postings_for_query_trigrams(spark, tmp_path):
    index = TrigramIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        index.search(["any"])
    index.build(
        create_df(
            spark,
            ENTRIES_DDL,
            [("escola", "1", "Vila Nova"), ("escola", "2", "Jardim Novo")],
        )
    )
    for path in (tmp_path / "postings").rglob("*.parquet"):
        if path.parent.name not in {
            f"shard={zlib.crc32(letter) % SHARDS}" for letter in (b"n", b"o")
        }:
            path.write_bytes(b"made unreadable for the test")
    assert collect_sorted_tuples(index.search(["nova"]), "name") == [("Vila Nova",)]
    assert any(
        "EqualTo(gram,nov)" in plan
        for plan in capture_executed_plans(spark, lambda: index.search(["nova"]))
    )
    assert index.search([]).isEmpty()
