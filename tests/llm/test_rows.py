"""Test joins between documents and findings that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from boletim.llm import rows
from boletim.llm.rows import document_key, replicate_documents, unpack, join_findings
from tests.llm.corpus import documents, build_edge_case_rows, sort_rows
from tests.support import collect_sorted_tuples


@pytest.fixture
def no_broadcast(monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(rows, "fits_broadcast", lambda *_: False)


def create_numbered_docs(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "concat('text ', id) AS text")


def test_replicates_documents_with_shuffle_join(spark, no_broadcast):
    docs = documents(spark, build_edge_case_rows())
    copy_counts = docs.groupBy(document_key()).agg(
        F.lit(2).alias("copies"), F.count("*").alias("n_rows")
    )
    replicated = replicate_documents(docs, copy_counts)
    assert replicated.columns == docs.columns
    assert collect_sorted_tuples(replicated, "doc_id", "text", "source") == sort_rows(
        [*set(build_edge_case_rows())] * 2
    )


@pytest.mark.parametrize(
    "cells", [1, rows.SIEVE_CELLS], ids=["full sieve", "sparse sieve"]
)
def test_key_filter_does_not_change_join_results(
    spark, no_broadcast, monkeypatch, cells
):
    monkeypatch.setattr(rows, "SIEVE_CELLS", cells)
    docs = create_numbered_docs(spark, 300)
    findings = docs.filter("doc_id < 100").select(
        document_key(), F.lit(True).alias("found")
    )
    assert collect_sorted_tuples(
        join_findings(docs, findings), "row.doc_id", "found"
    ) == [(n, n < 100 or None) for n in range(300)]
    for how, ids in (("inner", range(100)), ("left_anti", range(100, 300))):
        assert collect_sorted_tuples(
            unpack(join_findings(docs, findings, how)), "doc_id"
        ) == [(n,) for n in ids]
    copy_counts = docs.select(
        document_key(), (F.col("doc_id") % 3).alias("copies"), F.lit(1).alias("n_rows")
    )
    assert collect_sorted_tuples(replicate_documents(docs, copy_counts), "doc_id") == [
        (n,) for n in range(300) for _ in range(n % 3)
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(rows, "SIEVE_CELLS", 256)
    keys = create_numbered_docs(spark, 22_048).select(document_key())
    candidates, unmatched = rows._split_by_key_filter(
        keys, keys.filter("key.doc_id < 2048")
    )
    assert unmatched.filter("key.doc_id < 2048").isEmpty()
    assert candidates.count() < 2048 + 20_000 / 20
