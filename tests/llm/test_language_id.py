"""Test language identification against reference Viterbi decoding, held-out labels and synthetic multilingual text."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from boletim.llm import queries
from boletim.llm.language_id import (
    SCALE,
    SWITCH_PENALTY,
    fit_languages,
    identify_languages,
)
from boletim.llm.scripts import SCRIPT_RANGES, Alphabet
from boletim.llm.viterbi import decode_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    build_edge_case_rows,
    sort_rows,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import (
    get_data_dir,
    create_df,
    collect_records,
    collect_sorted_tuples,
)

LABELLED_DDL = "lang string, text string"
# Synthetic training sentences.
SENTENCES = {
    "en": "the children walk through the quiet woods with their mother and they think of the weather",
    "pt": "as crianças caminham pela floresta com a sua mãe e não pensam nas lições da manhã",
    "ru": "дети идут через тихий лес со своей мамой и думают о погоде",
    "uk": "діти їдуть крізь тихий ліс зі своєю ненькою і міркують про їжу",
    "ja": "子供たちは母と静かな森を歩きます",
    "zh": "孩子们 和 妈妈 穿过 安静 的 树林",
}


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_languages(
        create_df(
            spark,
            LABELLED_DDL,
            [*SENTENCES.items(), ("en", None), (None, "unlabelled words")],
        )
    )


def predict_languages(spark, profiles, *texts, **options) -> list[dict]:
    docs = create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))
    return sorted(
        collect_records(identify_languages(docs, profiles, **options)),
        key=lambda row: row["doc_id"],
    )


def reference_viterbi(scores: list[list[int]], penalty: int) -> list[int]:
    paths = [(0, []) for _ in scores[0]] if scores else [(0, [])]
    for row in scores:
        best_total, best_path = max(paths, key=lambda path: path[0])
        predecessors = [
            max(current, (best_total - penalty, best_path), key=lambda path: path[0])
            for current in paths
        ]
        paths = [
            (total + row[label], [*path, label])
            for label, (total, path) in enumerate(predecessors)
        ]
    return max(paths, key=lambda path: path[0])[1]


def decode_labels(scores: np.ndarray, bounds, penalty: int, **options) -> list[int]:
    span_bounds, labels = decode_spans(scores, np.array(bounds), penalty, **options)
    return np.repeat(labels, np.diff(span_bounds)).tolist()


def test_decoding_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(30):
        scores = rng.integers(-6, 1, (6, 3), np.int32)

        def score_path(labels) -> int:
            return scores[range(6), labels].sum() - 4 * np.count_nonzero(
                np.diff(labels)
            )

        best_score = max(
            score_path(list(labels)) for labels in itertools.product(range(3), repeat=6)
        )
        assert score_path(decode_labels(scores, [0, 6], 4, lane_length=2)) == best_score


@pytest.mark.parametrize("lane_length", [1, 7, 256])
@pytest.mark.parametrize("penalty", [0, 5, 1000])
def test_vectorized_decoding_matches_reference_viterbi(lane_length, penalty):
    scores = np.random.default_rng(1).integers(-4, 1, (900, 4), np.int32)
    scores[300:700] = 0
    bounds = [0, 0, 1, 250, 250, 900, 900]
    expected = [
        label
        for part in np.split(scores, bounds)
        for label in reference_viterbi(part.tolist(), penalty)
    ]
    assert decode_labels(scores, bounds, penalty, lane_length=lane_length) == expected


def test_splits_words_on_non_letters_and_script_changes():
    texts = ["", "It's 4été, ́ ok", "abcабв漢字かな😀हिन्दी", "12 ... 34"]
    words = Alphabet().split(pa.array(texts))
    actual = [
        [
            text[start:end]
            for start, end in zip(words.starts[first:last], words.ends[first:last])
        ]
        for text, (first, last) in zip(texts, itertools.pairwise(words.bounds))
    ]
    assert actual == [
        [],
        ["It", "s", "été", "ok"],
        ["abc", "абв", "漢字", "かな", "हिन्दी"],
        [],
    ]


def test_script_ranges_agree_with_unicode_scripts():
    script_ids = Alphabet().script
    for script_id, name in enumerate(SCRIPT_RANGES, start=2):
        letters = "".join(map(chr, np.flatnonzero(script_ids == script_id)))
        pattern = r"[\p{Hiragana}\p{Katakana}]" if name == "Kana" else rf"\p{{{name}}}"
        assert len(regex.findall(pattern, letters)) > 0.9 * len(letters), name


def test_segments_mixed_text_at_language_boundaries(spark, profiles):
    parts = [
        ("en", "they walk with the children through the woods"),
        ("pt", "a mãe e as crianças não caminham"),
        ("ru", "лес"),
    ]
    text = " -- ".join(part for _, part in parts) + "!"
    (row,) = predict_languages(spark, profiles, text)
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == parts
    assert row["lang_pred"] == "en" and row["score"] == pytest.approx(0.5, abs=0.01)


def test_switch_penalty_prevents_split_at_loanword(spark, profiles):
    text = "they walk through the floresta with their mother"
    results = [
        predict_languages(spark, profiles, text, switch_penalty=penalty)[0]["spans"]
        for penalty in (SWITCH_PENALTY, 0)
    ]
    assert [[span["lang"] for span in spans] for spans in results] == [
        ["en"],
        ["en", "pt", "en"],
    ]
    with pytest.raises(ValueError, match="cannot cost"):
        predict_languages(spark, profiles, text, switch_penalty=-1)


def test_unseen_words_are_classified_by_script(spark, profiles):
    rows = predict_languages(
        spark,
        profiles,
        "ЩЪЭ",
        "ネコ",
        "森を歩きます",
        "妈妈 的 树林",
        "їжу і ліс",
        "λόγος",
    )
    assert [row["lang_pred"] for row in rows[1:]] == ["ja", "ja", "zh", "uk", "en"]
    assert (
        rows[0]["lang_pred"] in ("ru", "uk")
        and rows[1]["score"] == 1
        and rows[-1]["score"] < 0.5
    )


def test_returns_one_result_per_edge_case_row(spark, profiles):
    rows = [
        *build_edge_case_rows(),
        (1, "12 345 ... 😀", "web"),
        (2, f"{SENTENCES['pt']} " * 20_000 + SENTENCES["ru"], "web"),
    ]
    result = identify_languages(documents(spark, rows), profiles)
    assert (
        result.columns[-2:] == ["lang_pred", "spans"]
        and len(result.columns) == len(CONFLICTING_COLUMNS) + 5
    )
    assert collect_sorted_tuples(result, "doc_id", "text", "source") == sort_rows(rows)
    for row in collect_records(result):
        has_letter = any(char.isalpha() for char in row["text"] or "")
        assert (
            row["lang_pred"] in SENTENCES,
            0 < row["score"] <= 1,
            bool(row["spans"]),
        ) == (has_letter,) * 3
        assert has_letter or row["lang_pred"] == "und"
        if row["doc_id"] == 2:
            assert [(span["lang"], span["end"]) for span in row["spans"]][1:] == [
                ("ru", len(row["text"]))
            ]
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    for rows in ([], [(None, "some words")]):
        empty_profiles = fit_languages(
            with_conflicting_columns(create_df(spark, LABELLED_DDL, rows))
        )
        (row,) = predict_languages(spark, empty_profiles, "words")
        assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])


def test_fit_is_partition_independent_and_enforces_max_languages(spark, profiles):
    docs = create_df(spark, LABELLED_DDL, [*SENTENCES.items(), ("en", "")])
    assert np.array_equal(fit_languages(docs.repartition(5)).weights, profiles.weights)
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_languages(docs, max_languages=3)


def test_sample_document_spans_match_reference_viterbi(spark):
    docs = spark.read.parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
    profiles = fit_languages(docs)
    for row in collect_records(
        identify_languages(docs.filter("length(text) < 4000"), profiles)
    ):
        words = profiles.alphabet.split(pa.array([row["text"]]))
        path = reference_viterbi(
            profiles.word_scores(words).tolist(), round(SWITCH_PENALTY * SCALE)
        )
        span_starts = [
            i for i, label in enumerate(path) if i == 0 or label != path[i - 1]
        ]
        expected = [(profiles.languages[path[i]], words.starts[i]) for i in span_starts]
        assert [(span["lang"], span["start"]) for span in row["spans"]] == expected


def test_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_table("documents", "sf0.01")
    }
    rows = collect_records(queries.predicted_languages(spark, get_data_dir("sf0.01")))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
