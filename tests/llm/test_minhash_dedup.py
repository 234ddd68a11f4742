"""Test sketches against exact Jaccard similarity, and duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from boletim.llm import minhash_dedup, queries
from boletim.llm.hyperminhash import (
    band_keys,
    estimate_jaccard,
    shingle_sets,
    build_sketches,
)
from boletim.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    SAMPLE_SCALE,
    documents,
    build_edge_case_rows,
    sort_rows,
    generate_words,
    load_sample_documents,
    find_component_min_ids,
    words_of,
)
from tests.support import get_data_dir, collect_sorted_tuples


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids, doc_shingles = [row[0] for row in rows], []
    for words in (words_of(row[1]) for row in rows):
        doc_shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, min(len(words), 1)))
            }
        )
    pairs = (
        (a, b, len(doc_shingles[a] & doc_shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 4 * overlap >= 3 * (len(doc_shingles[a]) + len(doc_shingles[b]) - overlap)
    ]
    return sort_rows(
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(
            ids, doc_shingles, find_component_min_ids(ids, edges)
        )
    )


def build_near_threshold_rows() -> list[tuple]:
    """Build partially connected near-duplicates of one text, a chain of overlapping texts, and very short texts."""
    rng, base_words, texts = random.Random(0), generate_words(0, 200), []
    for n in range(120):
        words = list(base_words)
        for position in rng.sample(range(200), rng.choice([3, 4, 5, 7])):
            words[position] = f"edit{n}"
        texts.append(words)
    texts += [
        generate_words(1, 400)[start : start + 100] for start in range(0, 300, 12)
    ]
    texts += [
        generate_words(2, 20)[:length] for length in (1, 4, 4, 5, 6, 7, 8, 10, 12, 17)
    ] + [["A", "b"], ["a", "B"]] * 20
    rng.shuffle(texts)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize("union", [4, 40, 400, 40_000])
def test_pairs_at_threshold_pass_banding_and_jaccard_estimate(union):
    hashes = np.random.default_rng(union).integers(0, 2**64, (200, union), np.uint64)
    left, right = (
        build_sketches(list(np.sort(side)))
        for side in (hashes[:, : union * 7 // 8], hashes[:, union // 8 :])
    )
    estimates = estimate_jaccard(left, right)
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.01)
        and estimates.min() >= SimilarityConfig().least_estimate
    )
    shared_bands = band_keys(left, 5) == band_keys(right, 5)
    assert shared_bands.any(axis=1).all() and shared_bands.mean() == pytest.approx(
        0.75**5, abs=0.02
    )
    assert abs(estimate_jaccard(left[1:], right[:-1]).mean()) < 2e-4


def test_shingles_do_not_cross_document_boundaries():
    doc_shingles = shingle_sets(
        pa.array(["a b", "c d e f g h", "", "A  b", "x x x x x x x", "c d e f g"]), 5
    )
    assert [len(shingles) for shingles in doc_shingles] == [1, 2, 0, 1, 1, 1]
    assert doc_shingles[0] == doc_shingles[3] and doc_shingles[5][0] in doc_shingles[1]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(tile_side=7, crowd=1)],
    ids=["default", "small tiles"],
)
def test_groups_match_all_pairs_reference(spark, similarity):
    rows = (
        build_near_threshold_rows()
        + build_edge_case_rows()
        + [(None, "a b"), (9100, None)]
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), similarity)
    ) == reference_duplicate_groups(rows)


def test_prunes_templated_pages_without_missing_duplicates(spark, monkeypatch):
    template = generate_words(0, 164)
    find_isolated = minhash_dedup._loners
    isolated_dfs = []
    texts = [template + generate_words(n, 40) for n in range(1, 401)]
    texts += [
        texts[5] + ["more"],
        template + texts[9][164:184],
        *(template + generate_words(n, 25) for n in (500, 501)),
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    monkeypatch.setattr(
        minhash_dedup,
        "_loners",
        lambda *args: isolated_dfs.append(find_isolated(*args)) or isolated_dfs[0],
    )
    groups = collect_sorted_tuples(find_near_duplicate_groups(documents(spark, rows)))
    assert (
        groups == reference_duplicate_groups(rows)
        and sum(not is_canonical for *_, is_canonical in groups) == 4
    )
    assert isolated_dfs[0].count() >= 395


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(generate_words(3, 100))
    unique_rows = build_edge_case_rows()[:7] + build_edge_case_rows()[8:]
    docs = documents(
        spark,
        [
            (7, text),
            (5, text + " more"),
            (6, text.upper()),
            (None, text),
            *build_edge_case_rows(),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == sort_rows(
        [(5, text + " more"), *(row[:2] for row in unique_rows)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_for_all_documents(spark):
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, get_data_dir(SAMPLE_SCALE))
    ) == reference_duplicate_groups(load_sample_documents())
