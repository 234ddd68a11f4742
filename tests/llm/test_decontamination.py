"""Test decontamination against a brute-force comparison of every n-gram in every document."""

import hashlib
import re
from collections import defaultdict

import pytest

from boletim.llm import queries
from boletim.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    SAMPLE_SCALE,
    documents,
    lowercase_ascii,
    build_edge_case_rows,
    sort_rows,
    generate_words,
    load_sample_documents,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import (
    get_data_dir,
    create_df,
    collect_records,
    collect_sorted_tuples,
)

ITEMS_DDL = "item_id bigint, text string"
PASSAGE = generate_words(1, 14)
ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[2:12])),
    (3, "Größe_matters"),
    (3, "one"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
ROWS = [
    (1, "-- Before, " + ", ".join(PASSAGE).upper() + "; after."),
    (2, " ".join(PASSAGE[:9] + ["gap"] + PASSAGE[9:])),
    (3, "größe matters GRÖSSE matters größe"),
    (4, " ".join(generate_words(2, 5000) + PASSAGE[4:])),
    (4, " ".join(generate_words(2, 5000) + PASSAGE[4:])),
    *build_edge_case_rows(),
]


def reference_findings(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words := tokenize(text)) - 9, min(len(words), 1))):
            ngram_index[words[start : start + 10]] |= {str(item_id)} - {"None"}
    findings = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matches = [
            (offset, n)
            for n in ngram_sizes
            for offset in range(len(words) - n + 1)
            if words[offset : offset + n] in ngram_index
        ]
        matched_positions = {
            pos for offset, n in matches for pos in range(offset, offset + n)
        }
        findings.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(
                    {
                        i
                        for offset, n in matches
                        for i in ngram_index[words[offset : offset + n]]
                    }
                ),
            )
        )
    return sort_rows(findings)


@pytest.mark.parametrize("max_bytes", [10**6, 800])
def test_findings_match_reference_regardless_of_broadcast_limit(spark, max_bytes):
    benchmark = with_conflicting_columns(create_df(spark, ITEMS_DDL, ITEMS + ITEMS[:1]))
    findings_df = find_contamination(
        documents(spark, ROWS), benchmark, max_broadcast_bytes=max_bytes
    )
    assert collect_sorted_tuples(findings_df) == reference_findings(ROWS, ITEMS)


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(spark, ROWS)
    benchmark = create_df(spark, ITEMS_DDL, ITEMS)
    clean_rows = [row[:2] for row in ROWS if not reference_findings([row], ITEMS)[0][2]]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)

    redacted_rows = [
        (1, "-- Before, after."),
        (3, "GRÖSSE matters größe"),
        (9003, ""),
        (None, "a text with "),
    ]
    redacted_rows += [(4, " ".join(generate_words(2, 5000)) + " ")] * 2
    assert collect_sorted_tuples(
        remove_contaminated_spans(docs, benchmark), "doc_id", "text"
    ) == sort_rows(clean_rows + redacted_rows)


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        find_contamination(documents(spark, ROWS), create_df(spark, ITEMS_DDL, []))
    ) == reference_findings(ROWS, [])
    assert find_contamination(
        documents(spark, []), create_df(spark, ITEMS_DDL, ITEMS)
    ).isEmpty()


def test_benchmark_overlap_summarizes_findings_without_python_udfs(spark):
    items = [(row["item_id"], row["text"]) for row in load_sample_table("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference_findings(
            load_sample_documents(), items
        )
    ]
    result = queries.benchmark_overlap(spark, get_data_dir(SAMPLE_SCALE))
    assert sorted(
        tuple(row.values()) for row in collect_records(result)
    ) == expected and any(row[-1] for row in expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)
