"""Span-level language identification.

Each word's candidate languages are restricted to those written in its script. Each candidate scores
the word with naive Bayes over hashed character n-grams. Viterbi decoding then labels all words jointly,
with a penalty per language switch, so that a foreign sentence gets its own span and a loanword does not.

The model is trained on all labelled texts in one pass. Counts are pre-aggregated within each task, and the
collected result has a fixed size per language, regardless of corpus size. Inference requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.rows import with_derived_columns
from boletim.llm.scripts import N_SCRIPTS, Alphabet, LetterRuns
from boletim.llm.texts import (
    limit_arrow_batch_size,
    to_byte_buffer,
    iter_text_chunks,
    offsets_to_segment_ids,
    make_text_udf,
    segment_sums,
    to_struct_array,
)
from boletim.llm.viterbi import decode_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCRIPT_SHARE = 0.02
SWITCH_PENALTY = 10.0
# Cap each word's evidence against a candidate, so that one name or checksum cannot force a switch.
MAX_WORD_EVIDENCE = 5.0
# Fixed-point scale for scores, in integer units per nat.
SCALE = 64

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING_WEIGHT = 0.02
_EXCLUDED_SCORE = -(2**24)
_CHUNK_BYTES = 1024**2
_LABELLED_DDL = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """``languages`` are most frequent first. ``weights`` has one row per language, ``candidates`` one per script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: LetterRuns) -> np.ndarray:
        """Return each word's score per language, relative to its best language, in units of ``1 / SCALE``."""
        scores = np.zeros((len(words.vocabulary), len(self.languages)), np.int32)
        for script in np.intersect1d(
            words.scripts, np.flatnonzero(self.candidates.any(axis=1))
        ):
            rows, columns = np.flatnonzero(words.scripts == script), np.flatnonzero(
                self.candidates[script]
            )
            buckets, offsets = _hash_ngrams(words.vocabulary.take(rows), self.alphabet)
            sums = np.array(
                [
                    segment_sums(self.weights[column].take(buckets), offsets)
                    for column in columns
                ]
            )
            scores[rows] = _EXCLUDED_SCORE
            scores[np.ix_(rows, columns)] = np.maximum(
                sums - sums.max(axis=0), -round(MAX_WORD_EVIDENCE * SCALE)
            ).T
        return scores.take(words.codes, axis=0)


def fit_languages(
    docs: DataFrame,
    min_script_share: float = MIN_SCRIPT_SHARE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang``. Rows with a null ``lang`` are skipped; duplicates count each time.

    A language is a candidate for each script that covers at least ``min_script_share`` of its words. Words in
    a script with no candidates favour no language. To bound the model size, more than ``max_languages``
    labels raise ``ValueError``. With no labelled rows, the profiles contain no languages.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    language_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages if that is right."
        )
    languages = tuple(row.lang for row in language_counts)
    alphabet = Alphabet()

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams_and_scripts, languages, alphabet),
        "language int, feature int, count bigint",
    )
    totals = (
        partial_counts_df.groupBy("language", "feature")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS + N_SCRIPTS), np.float32)
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    candidates = _normalize_counts(counts[:, _BUCKETS:]).T >= min_script_share
    return LanguageProfiles(
        languages,
        _log_odds_weights(_normalize_counts(counts[:, :_BUCKETS])),
        candidates,
        alphabet,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``spans`` (``lang``, ``start``, ``end``), the top language by word count ``lang_pred``, and its ``score``.

    Spans run from their first letter to their last, as code point offsets with an exclusive end. A language
    switch costs ``switch_penalty`` nats. The score is the fraction of words in ``lang_pred`` spans, with each
    span weighted by the probability of its label. Ties go to the language most frequent in training.

    Null texts and texts with no letters get ``und``, score 0 and no spans, as do all texts if ``profiles``
    has no languages. Texts are decoded without truncation, in time and memory linear in their length.
    Rows are labelled independently, including duplicates. Empty input gives empty output, and existing
    columns with any of the three output names are overwritten.
    """
    if not 0 <= switch_penalty * SCALE < -_EXCLUDED_SCORE / 4:
        raise ValueError(f"A switch cannot cost {switch_penalty} nats.")
    predict_fn = partial(_predict_languages, profiles, round(switch_penalty * SCALE))
    prediction = make_text_udf(
        docs.sparkSession, predict_fn, _LABELLED_DDL, _CHUNK_BYTES
    )("text")
    if not profiles.languages:
        prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_LABELLED_DDL}>"
        )
    return with_derived_columns(
        docs,
        prediction,
        lambda value: {name: value[name] for name in ("lang_pred", "score", "spans")},
    )


def _hash_ngrams(words: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hash buckets and per-word offsets. Word boundaries count as characters."""
    data, offsets = to_byte_buffer(words)
    offsets //= 4
    code_points = np.insert(alphabet.lower.take(data.view(np.uint32)), offsets, 0)
    buckets = np.empty((len(code_points) - 1, _MAX_NGRAM_LENGTH), np.intp)
    hashes = np.zeros_like(code_points)
    for length in range(_MAX_NGRAM_LENGTH):
        context = (hashes ^ (hashes >> 15)) * (code_points > 0)
        hashes[1:] = (
            context[:-1] + code_points[1:] + np.uint32((length + 1) << 24)
        ) * np.uint32(0x9E3779B1)
        buckets[:, length] = hashes[1:] >> (32 - _BUCKET_BITS)
    return buckets.ravel(), (offsets + np.arange(len(offsets))) * _MAX_NGRAM_LENGTH


def _count_ngrams_and_scripts(
    languages: tuple[str, ...], alphabet: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-gram buckets and scripts per language. Script feature ids follow the bucket ids."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS + N_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), _CHUNK_BYTES
            ):
                words = alphabet.split(texts)
                word_counts = np.bincount(
                    words.codes, minlength=len(words.vocabulary)
                ).astype(np.float64)
                buckets, offsets = _hash_ngrams(words.vocabulary, alphabet)
                counts[language][:_BUCKETS] += np.bincount(
                    buckets, np.repeat(word_counts, np.diff(offsets)), _BUCKETS
                )
                counts[language][_BUCKETS:] += np.bincount(
                    words.scripts, word_counts, N_SCRIPTS
                )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts).astype(np.int32)
        language_ids = np.full_like(features, languages.index(language))
        yield pa.record_batch(
            {
                "language": language_ids,
                "feature": features,
                "count": feature_counts[features].astype(np.int64),
            }
        )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _log_odds_weights(frequencies: np.ndarray) -> np.ndarray:
    """Return log odds against the mean of all languages, smoothed with that mean. Unseen features get weight 0."""
    mean_frequencies = frequencies.sum(axis=0) / max(len(frequencies), 1)
    odds = np.divide(
        frequencies,
        mean_frequencies,
        out=np.ones_like(frequencies),
        where=mean_frequencies > 0,
    )
    # Each character ends one n-gram of each length, so divide its evidence among them.
    return np.rint(
        np.log(odds * (1 - _SMOOTHING_WEIGHT) + _SMOOTHING_WEIGHT)
        * SCALE
        / _MAX_NGRAM_LENGTH
    ).astype(np.int16)


def _predict_languages(
    profiles: LanguageProfiles, penalty: int, texts: pa.Array
) -> pa.Array:
    words = profiles.alphabet.split(texts)
    scores = profiles.word_scores(words)
    boundaries, labels = decode_spans(scores, words.bounds, penalty)
    span_offsets = np.searchsorted(boundaries, words.bounds)
    span_lengths = np.diff(boundaries)
    text_indices = offsets_to_segment_ids(span_offsets)

    span_scores = np.add.reduceat(scores, boundaries[:-1], dtype=np.int64) / SCALE
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    label_probs = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
    words_per_language = np.zeros((len(texts), len(profiles.languages)), np.int64)
    np.add.at(words_per_language, (text_indices, labels), span_lengths)
    top_labels = words_per_language.argmax(axis=1)
    n_words = np.diff(words.bounds)
    weighted_counts = segment_sums(
        span_lengths * label_probs * (labels == top_labels[text_indices]),
        span_offsets,
        np.float64,
    )

    names = pa.array([*profiles.languages, UNDETERMINED])
    spans = to_struct_array(
        lang=names.take(labels),
        start=words.starts[boundaries[:-1]],
        end=words.ends[boundaries[1:] - 1],
    )
    return to_struct_array(
        lang_pred=names.take(
            np.where(n_words > 0, top_labels, len(profiles.languages))
        ),
        score=weighted_counts / np.maximum(n_words, 1),
        spans=pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    )
