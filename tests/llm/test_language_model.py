"""Test the GRU against a reference implementation, and document scores against exact counts and held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from boletim.llm import queries
from boletim.llm.gru import Network, Trainer
from boletim.llm.language_model import (
    N_WORD_FAMILIES,
    TrainingConfig,
    _assign_word_families,
    score_documents,
    train_language_model,
)
from boletim.llm.word_classes import cluster_by_bisection
from tests.llm.corpus import (
    SAMPLE_SCALE,
    documents,
    build_edge_case_rows,
    generate_words,
    load_sample_table,
    words_of,
)
from tests.support import assert_same_rows, get_data_dir, collect_records

END_SYMBOL = 3


def build_random_network() -> Network:
    network = Network.untrained(np.arange(20.0, 0, -1), END_SYMBOL, hidden=4, seed=1)
    return network.with_parameters(
        np.random.default_rng(2).normal(0, 0.7, len(network.parameters))
    )


def reference_log_likelihood(network: Network, symbols) -> float:
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    h = network.hidden
    state = np.zeros(network.hidden)
    total = 0.0
    for previous, symbol in zip([network.end, *symbols], symbols):
        input_proj = (
            network.input @ network.embedding[previous] + network.input_bias[:, 0]
        )
        hidden_proj = network.recurrent @ state
        update, reset = np.split(
            1 / (1 + np.exp(-(input_proj + hidden_proj)[: 2 * h])), 2
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2 * h :] + reset * hidden_proj[2 * h :]
        )
        class_id = network.class_of[symbol]
        class_slice = slice(*network.class_bounds[class_id : class_id + 2])
        total += log_softmax(network.classes @ state + network.class_bias[:, 0])[
            class_id
        ]
        total += log_softmax(
            network.symbols[class_slice] @ state + network.symbol_bias[class_slice, 0]
        )[symbol - class_slice.start]
    return total


def reference_unigram_scores(train_texts: list, rows: list[tuple]) -> list[dict]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    denominator = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens := [*words_of(text), None]),
            "n_known": sum(token in counts for token in tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        }
        for doc_id, text, *_ in rows
    ]


def test_hidden_state_persists_across_windows_and_resets_between_sequences():
    network = build_random_network()
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(END_SYMBOL + 1, 20, n), END_SYMBOL] for n in (0, 5, 9000, 40, 1)
    ]
    bounds = np.cumsum([0, *map(len, sequences)])
    actual = network.log_likelihoods(np.concatenate(sequences), bounds, window=4)
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_states_before_yields_preceding_hidden_state_for_every_position():
    network = build_random_network()
    rng = np.random.default_rng(5)
    sequences = [
        [*rng.integers(END_SYMBOL + 1, 20, n), END_SYMBOL] for n in (2047, 0, 30)
    ]
    symbols = np.concatenate(sequences)
    positions, states = (
        np.concatenate(parts, axis=-1)
        for parts in zip(*network.states_before(symbols, window=7))
    )
    assert sorted(positions) == list(range(len(symbols)))
    log_p, _ = network._predict(states.T, symbols[positions])
    assert log_p.sum() == pytest.approx(
        sum(reference_log_likelihood(network, sequence) for sequence in sequences)
    )


def test_bisection_splits_highest_inertia_cluster_first_and_keeps_equal_points_together():
    points = np.array([[0, 0], [0, 0], [0, 1], [100, 0], [102, 0]], float)
    assert cluster_by_bisection(points, np.ones(5), 3).tolist() == [0, 0, 0, 1, 2]
    assert cluster_by_bisection(points, np.array([50, 50, 50, 1, 1]), 3).tolist() == [
        0,
        0,
        2,
        1,
        1,
    ]
    assert cluster_by_bisection(points, np.ones(5), 99).tolist() == [0, 0, 3, 1, 2]
    assert cluster_by_bisection(points[:0], np.ones(0), 3).tolist() == []


def test_gradient_matches_finite_differences():
    network = build_random_network()
    sequences = [[7, 0, 19, END_SYMBOL], [1, 12, END_SYMBOL]]
    targets = np.concatenate(sequences)[:, None]
    gradient, _ = network.gradient(np.roll(targets, 1), targets, np.zeros((4, 1)))
    for i, derivative in enumerate(gradient):
        step = np.eye(1, len(gradient), i)[0] * 1e-6
        log_p_plus, log_p_minus = (
            sum(
                reference_log_likelihood(
                    network.with_parameters(network.parameters + sign * step), s
                )
                for s in sequences
            )
            for sign in (1, -1)
        )
        assert derivative == pytest.approx((log_p_minus - log_p_plus) / 2e-6, abs=1e-5)


def test_training_learns_long_range_dependency():
    sequences = [
        [first, 0, 0, 0, first + 1, END_SYMBOL]
        for first in np.random.default_rng(4).choice([4, 6], 30_000)
    ]
    trainer = Trainer(
        Network.untrained(np.ones(8), END_SYMBOL, hidden=8, seed=0),
        learning_rate=0.03,
        window=16,
    )
    for _ in range(3):
        trainer.learn(np.concatenate(sequences))
    valid_log_p, invalid_log_p = trainer.network.log_likelihoods(
        np.array([4, 0, 0, 0, 5, END_SYMBOL, 4, 0, 0, 0, 7, END_SYMBOL]),
        np.array([0, 6, 12]),
        2,
    )
    assert valid_log_p > math.log(0.4) and invalid_log_p < math.log(0.02)


@pytest.mark.parametrize("max_listed", [20, 100_000])
def test_counts_are_exact_and_probabilities_sum_to_one(spark, max_listed):
    long_word = "x" * 200
    train_rows = (
        [(n, " ".join([*generate_words(n, 60, 300), long_word])) for n in range(40)]
        + build_edge_case_rows()[:5]
        + build_edge_case_rows()[6:]
    )
    model = train_language_model(
        documents(spark, train_rows),
        TrainingConfig(max_symbols=N_WORD_FAMILIES + 30, max_listed=max_listed),
    )
    rows = build_edge_case_rows() + train_rows[:3]
    scored = score_documents(documents(spark, rows), model)
    assert_same_rows(
        scored.drop("score"),
        reference_unigram_scores([row[1] for row in train_rows], rows),
    )

    # The known words, one unseen word per family and the end symbol cover every possible first token.
    oov_words = [
        chr(a) + chr(b) + "?" for a in range(0x5B, 0x7F) for b in range(0x5B, 0x7F)
    ]
    oov_by_family = dict(zip(_assign_word_families(pa.array(oov_words)), oov_words))
    assert len(oov_by_family) == N_WORD_FAMILIES
    texts = [
        "",
        *{word for row in train_rows for word in words_of(row[1])},
        *oov_by_family.values(),
    ]
    model.network.classes[:] = model.network.symbols[:] = 0
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(
            score_documents(documents(spark, enumerate(texts)), model)
        )
    }
    end_score = scores.pop(0)
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in scores.values()
    ) == pytest.approx(1, abs=1e-4)


def test_training_is_partition_independent_and_scores_match_reference(spark):
    rows = [
        (n, " ".join([*generate_words(n, 60, 300), f"rare{n // 2}"]))
        for n in range(100)
    ]
    docs = documents(spark, rows)
    config = TrainingConfig(max_symbols=N_WORD_FAMILIES + 30, classes=20)
    model, *other_models = (
        train_language_model(docs.repartition(n), config) for n in (1, 4, 32)
    )
    assert all(
        np.array_equal(model.network.parameters, other.network.parameters)
        for other in other_models
    )

    lexicon = model.lexicon
    counts = Counter(word for _, text in rows for word in text.split())
    common_words = lexicon.words[: lexicon.n_common].to_pylist()
    words = [*rows[0][1].split(), "unseen"]
    word_to_class, (symbol_ids, _) = (
        dict(zip(common_words[lexicon.n_own :], lexicon.classes, strict=True)),
        lexicon.symbols(),
    )
    symbols, emission_probs = [], []
    for word, family in zip(words, _assign_word_families(pa.array(words))):
        symbols.append(
            symbol_ids[
                (
                    common_words.index(word)
                    if word in common_words
                    else len(common_words) + family
                )
            ]
        )
        if word in word_to_class:
            emission_probs.append(
                counts[word]
                / sum(
                    counts[other]
                    for other in word_to_class
                    if word_to_class[other] == word_to_class[word]
                )
            )
        elif word not in common_words:
            emission_probs.append(
                (counts[word] - 0.75 if counts[word] else lexicon.unseen[family])
                / lexicon.mass[family]
            )
    end_symbol = symbol_ids[0]
    expected = (
        reference_log_likelihood(model.network, [*symbols, end_symbol]) / math.log(10)
        + np.log10(emission_probs).sum()
    )
    assert score_documents(
        documents(spark, [(0, " ".join(words))]), model
    ).first().score == pytest.approx(expected)


def test_words_are_clustered_by_context_not_spelling(spark):
    # Two synthetic languages whose words differ only in their last letter.
    rows = [
        (n, " ".join(word + "ab"[n % 2] for word in generate_words(n, 100, 40)))
        for n in range(1000)
    ]
    model = train_language_model(
        documents(spark, rows),
        TrainingConfig(max_symbols=N_WORD_FAMILIES + 30, classes=2, replicas=1),
    )
    lexicon = model.lexicon
    languages = [
        word[-1] for word in lexicon.words[lexicon.n_own : lexicon.n_common].to_pylist()
    ]
    assert (
        len(languages) == 51
        and len(set(zip(languages, lexicon.classes))) == len(set(lexicon.classes)) == 2
    )


def test_empty_training_set_leaves_all_tokens_unknown(spark):
    model = train_language_model(documents(spark, []))
    rows = [(1, "some words"), (2, None)]
    scored = collect_records(score_documents(documents(spark, rows), model))
    assert all(row.pop("score") < 0 for row in scored)
    assert_same_rows(scored, reference_unigram_scores([], rows))
    assert score_documents(documents(spark, []), model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_table("documents")]
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scored = collect_records(queries.language_scores(spark, get_data_dir(SAMPLE_SCALE)))
    held_out = [row for row in scored if row["held_out"]]
    assert len(held_out) == len(rows) - len(train_texts)
    assert {row["train_tokens"] for row in scored} == {
        sum(len(words_of(text)) + 1 for text in train_texts)
    }
    assert sum(row["score"] for row in held_out) > 0.9 * sum(
        row["base_score"] for row in held_out
    )
    expected = reference_unigram_scores(train_texts, rows)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
