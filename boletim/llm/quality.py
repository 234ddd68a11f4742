"""Document quality scoring with an additive model trained on text statistics of labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm import additive_model
from boletim.llm.additive_model import AdditiveModel, BoostingConfig
from boletim.llm.rows import with_derived_columns
from boletim.llm.texts import (
    to_byte_buffer,
    offsets_to_segment_ids,
    make_text_udf,
    segment_sums,
    splitmix64_finalize,
    split_words,
)

MAX_EXAMPLES = 50_000
THRESHOLD = 0.7

# The fraction of a text's bytes in each of these categories is a feature.
_BYTE_KINDS = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "bars": b"|\t",
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_KINDS,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stutter",
    "repeated_trigrams",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, without truncation. All features are 0 for an empty text."""
    data, byte_offsets = to_byte_buffer(texts)
    byte_to_kind = np.full(256, len(_BYTE_KINDS), np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(byte_values)] = kind
    kinds = byte_to_kind[data]
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    byte_fractions = [
        segment_sums(kinds == kind, byte_offsets, np.int32) / n_bytes
        for kind in range(len(_BYTE_KINDS))
    ]

    word_ids, vocabulary, word_offsets = split_words(texts)
    text_ids = offsets_to_segment_ids(word_offsets)
    n_words = np.diff(word_offsets)
    word_lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    text_word_keys, counts = np.unique(text_ids << 32 | word_ids, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_word_keys >> 32, counts)
    adjacent_repeat_text_ids = text_ids[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    word_stats = [
        segment_sums(word_lengths, word_offsets),
        segment_sums(word_lengths <= 3, word_offsets),
        np.bincount(text_word_keys >> 32, minlength=len(texts)),
        top_word_counts - (n_words > 0),
        np.bincount(adjacent_repeat_text_ids, minlength=len(texts)),
        _count_repeated_trigrams(word_ids, text_ids, len(texts)),
    ]
    return np.column_stack(
        [
            *byte_fractions,
            np.log1p(n_words),
            *(count / np.maximum(n_words, 1) for count in word_stats),
        ]
    )


def _count_repeated_trigrams(
    word_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    word_ids = word_ids.astype(np.uint64)
    text_ids = text_ids.astype(np.uint64)
    trigrams = splitmix64_finalize(
        splitmix64_finalize(word_ids[:-2] << np.uint64(32) | word_ids[1:-1])
        + word_ids[2:]
    )
    text_id_bits = np.uint64(max(n_texts.bit_length(), 1))
    keys = np.sort(
        (trigrams << text_id_bits | text_ids[2:])[text_ids[2:] == text_ids[:-2]]
    )
    repeat_text_ids = keys[1:][keys[1:] == keys[:-1]] & (
        (np.uint64(1) << text_id_bits) - np.uint64(1)
    )
    return np.bincount(repeat_text_ids.astype(np.int64), minlength=n_texts)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) on at most ``max_examples`` labelled documents.

    Sampling takes the lowest id hashes, so it is deterministic, and only features are collected to the
    driver. Labels that are null, not 0 or 1, or have no matching document are ignored. For duplicate
    ids, the labels are averaged and one text is used. Without labels, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, text_features(texts).ravel())

    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample.limit(max_examples)), "doc_id")
        .select(
            "doc_id",
            "label",
            make_text_udf(docs.sparkSession, extract_features, "array<double>")(
                "text"
            ).alias("values"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("values").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(examples["values"]).to_numpy().reshape(-1, len(FEATURES))
    return additive_model.fit(features, examples["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, and null is treated as empty. Each row, including
    duplicates, is scored independently without a shuffle.
    """
    return with_derived_columns(
        docs,
        _quality_score_column(docs, model),
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as good, unchanged."""
    return docs.filter(_quality_score_column(docs, model) >= threshold)


def _quality_score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(texts)))

    return make_text_udf(docs.sparkSession, predict_probabilities, "double")("text")
