"""Test the corpus pipeline end to end on synthetic documents with injected defects."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from boletim.workspace import stage
from tests.llm.corpus import documents, build_edge_case_rows, generate_words
from tests.support import create_df, collect_records, collect_sorted_tuples

JUNK = set(range(40, 60))
COPIES = {100, 101}
LEAKS = {3}


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(
            spark,
            "doc_id bigint, quality int",
            [(n, int(n not in JUNK)) for n in range(60)],
        ),
        "benchmark": create_df(
            spark,
            "item_id bigint, text string",
            [(1, " ".join(generate_words(3, 80)[20:35]))],
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, tmp_path):
    rows = [
        (n, ("$$$ " if n in JUNK else " ").join(generate_words(n, 80)), f"s{n % 3}")
        for n in range(60)
    ]
    rows += [
        (100, rows[1][1], "s0"),
        (101, rows[2][1] + " more", None),
        *build_edge_case_rows(),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    id_counts = [Counter(row[0] for row in rows)]
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(run_stage(spark, docs, data_dir))
        id_counts.append(Counter(row["doc_id"] for row in collect_records(docs)))

    dropped_ids = [
        set(before) - set(after) & set(range(200))
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids[:3] == [JUNK, COPIES, LEAKS]
    assert set(id_counts[4]) <= set(id_counts[3]) and 2 in id_counts[4].values()
    assert id_counts[5] == id_counts[4]

    # Of the edge-case rows that pass the quality filter, only one exact duplicate is dropped and none is contaminated.
    edge_case_counts = [
        Counter(
            {
                doc_id: n
                for doc_id, n in counts.items()
                if doc_id is None or doc_id >= 9000
            }
        )
        for counts in id_counts
    ]
    assert (
        edge_case_counts[1] - edge_case_counts[2]
        == Counter({9050: edge_case_counts[1][9050] // 2})
        and edge_case_counts[3] == edge_case_counts[2]
    )
    assert not {9000, 9001, 9002} & set(edge_case_counts[4])

    result = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_tuples(result.drop("store")) == collect_sorted_tuples(
        docs.drop("store")
    )
    starts, lengths = zip(
        *collect_sorted_tuples(
            spark.read.parquet(f"{result.first().store}/order"), "start", "n_tokens"
        )
    )
    assert [*starts, sum(row["n_tokens"] for row in collect_records(result))] == [
        0,
        *accumulate(lengths),
    ]


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
