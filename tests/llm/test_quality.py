"""Test the additive model on problems with known answers, and the quality classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from boletim.llm import additive_model, queries
from boletim.llm.additive_model import BoostingConfig
from boletim.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality,
    score_quality,
    text_features,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_words,
    load_sample_table,
)
from tests.support import (
    get_data_dir,
    create_df,
    collect_records,
    collect_sorted_tuples,
)

LABELS_DDL = "doc_id bigint, quality int"


def test_pairwise_interactions_are_required_to_learn_xor():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def evaluate_accuracy(config: BoostingConfig) -> float:
        model = additive_model.fit(features[:3000], labels[:3000], config)
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert (
        evaluate_accuracy(BoostingConfig(pairs=0)) < 0.6
        and evaluate_accuracy(BoostingConfig(pairs=1)) > 0.93
    )


def test_lookup_tables_match_reference_boosted_trees():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(120, 2))
    labels = (features[:, 0] + features.prod(axis=1) + rng.normal(size=120) > 0).astype(
        float
    )
    model = additive_model.fit(
        features, labels, BoostingConfig(bins=8, rounds=3, pairs=1, pair_rounds=2)
    )
    split_masks = [
        [column <= edge for edge in [*edges, np.inf]]
        for column, edges in zip(features.T, model.edges)
    ]
    log_odds = np.full(120, model.intercept)
    all_rows = np.ones(120, bool)

    def newton_step(leaf: np.ndarray) -> float:
        return (labels - p)[leaf].sum() / ((p * (1 - p))[leaf].sum() + 1)

    def gain(leaves: list[np.ndarray]) -> float:
        return sum(newton_step(leaf) * (labels - p)[leaf].sum() for leaf in leaves)

    def find_best_split(row_mask: np.ndarray, feature: int) -> list[np.ndarray]:
        return max(
            ([row_mask & left, row_mask & ~left] for left in split_masks[feature]),
            key=gain,
        )

    for feature in [0, 1] * 3 + [None] * 2:
        p = 1 / (1 + np.exp(-log_odds))
        if feature is None:
            leaves = max(
                (
                    [a & b, a & ~b, ~a & b, ~a & ~b]
                    for a in split_masks[0]
                    for b in split_masks[1]
                ),
                key=gain,
            )
        else:
            leaves = [
                leaf
                for child in find_best_split(all_rows, feature)
                for leaf in find_best_split(child, feature)
            ]
        log_odds += sum(0.1 * newton_step(leaf) * leaf for leaf in leaves)
    assert model.probability(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_features_are_computed_independently_per_text():
    rows = text_features(pa.array(["a b c a b c C", "", "c c! LONGER"]))
    first, empty, last = (
        dict(zip(FEATURES, row * n_words)) for row, n_words in zip(rows, (7, 1, 3))
    )
    count_features = (
        "distinct_words",
        "commonest_word",
        "stutter",
        "repeated_trigrams",
        "short_words",
    )
    assert [first[name] for name in count_features] == pytest.approx([3, 2, 1, 1, 7])
    assert [last[name] for name in count_features] == pytest.approx([3, 0, 0, 0, 2])
    assert not any(empty.values())


def test_handles_edge_case_rows_and_labels(spark):
    high_quality, low_quality = (
        [(n, sep.join(generate_words(n, 80))) for n in range(start, start + 30)]
        for start, sep in ((0, " "), (30, "$$$ "))
    )
    docs = documents(spark, high_quality + low_quality + build_edge_case_rows())
    labels = [(n, int(n < 30)) for n in range(60)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (777, 0),
        (9000, 0),
        (9050, 1),
    ]
    model = fit_quality(docs, create_df(spark, LABELS_DDL, labels), max_examples=50)
    scored = score_quality(docs, model)
    assert scored.columns == [
        name.lower() if name == "Score" else name for name in docs.columns
    ] + ["predicted"]

    rows = collect_records(scored)
    assert len(rows) == 70 and all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    by_id = {row["doc_id"]: row for row in rows}
    assert [by_id[n]["predicted"] for n in range(60)] == [1] * 30 + [0] * 30
    assert by_id[9000]["score"] == by_id[9001]["score"]
    assert collect_sorted_tuples(
        drop_low_quality(docs, model), "doc_id"
    ) == collect_sorted_tuples(scored.filter("predicted = 1"), "doc_id")


def test_score_is_one_half_without_training_data(spark):
    empty_docs = documents(spark, [])
    model = fit_quality(empty_docs, create_df(spark, LABELS_DDL, [(1, 1)]))
    assert collect_sorted_tuples(
        score_quality(documents(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(empty_docs, model).isEmpty()


def test_per_class_recall_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in load_sample_table("labels", "sf0.01")
    }
    scored = collect_records(queries.quality_scores(spark, get_data_dir("sf0.01")))
    assert len(scored) == len(load_sample_table("documents", "sf0.01"))
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
