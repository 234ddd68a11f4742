"""Document log-likelihood scoring with a recurrent language model trained on the corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.

The network predicts three kinds of *symbols*. The most frequent words each have their own. Other
sufficiently frequent words share learned *classes*: a preliminary network runs over all training texts, and
words are clustered by their mean hidden state. Rare and unseen words are hashed into *families* by their
first two bytes. A word's probability within its class or family comes from its exact count; in a family,
absolute discounting reserves some mass for unseen words, treated as one event. Every training word
therefore has its own probability, and the probabilities sum to one.

Word counts stay in a table. Only a bounded list of frequent words is broadcast; the rest are joined.
Training is one epoch split into a few rounds. In each round, several replicas train on separate shards from
the same weights, and Spark averages the results. A hash of each document determines its round,
replica and training order, so the model is independent of file layout and cluster configuration.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm import word_classes
from boletim.llm.gru import Network, Trainer
from boletim.llm.texts import (
    BATCH_BYTES,
    EncodedWords,
    to_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_byte_buffer,
    iter_text_chunks,
    make_text_udf,
    release_memory,
    segment_sums,
    splitmix64_finalize,
    split_words,
    to_struct_array,
)
from boletim.sources.tables import write_table
from boletim.workspace import new_scratch_path, stage

N_WORD_FAMILIES = 128
DISCOUNT = 0.75

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_LISTED_WORD_BYTES = 64
_WORD_COUNT_FLUSH_SIZE = 1_000_000
_TOKENS_PER_REPLICA = 50_000_000
_TOKENS_PER_CHUNK = 1_000_000
_WEIGHT_SCALE = 2**30
_REPLICA_DDL = "tokens bigint, parameters array<float>"
_SCORED_DDL = "n_tokens bigint, n_known bigint, log_counts double, score double, unlisted array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """``rounds`` holds each round's fraction of texts and learning rate. ``window`` is the truncated BPTT length.

    At most ``max_listed`` words are broadcast. Of those seen at least ``min_count`` times, the most frequent fill
    the ``max_symbols`` not taken by families, and the rest share ``classes`` extra symbols. A round uses ``replicas``
    replicas, or more only if each would exceed 50 million tokens: fewer replicas taking more steps learn better.
    """

    hidden: int = 16
    window: int = 16
    max_symbols: int = 1024
    classes: int = 256
    min_count: int = 5
    max_listed: int = 400_000
    rounds: tuple[tuple[float, float], ...] = ((0.1, 0.03), (0.3, 0.015), (0.6, 0.005))
    replicas: int = 6
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` and their ``counts``, most frequent first. The first ``n_own`` have dedicated symbols.

    The next words are assigned to ``classes``. Both groups, followed by the families, make up the *entries*. Per
    family, ``mass`` is the total count mass of its words and ``unseen`` is the part reserved for unseen words.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    classes: np.ndarray
    mass: np.ndarray
    unseen: np.ndarray

    @property
    def n_common(self) -> int:
        """The number of words that have their own entry."""
        return self.n_own + len(self.classes)

    def entries(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened entry ids, with an end token after each text, and the per-text offsets."""
        lexicon_indices = (
            pc.index_in(words.vocabulary, value_set=self.words[: self.n_common])
            .fill_null(-1)
            .to_numpy()
        )
        entries = np.where(
            lexicon_indices >= 0,
            lexicon_indices,
            self.n_common + _assign_word_families(words.vocabulary),
        ).astype(self.entry_type)
        return np.insert(
            entries[words.codes], words.bounds[1:], 0
        ), words.bounds + np.arange(len(words.bounds))

    @property
    def entry_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_common + N_WORD_FAMILIES)

    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry-to-symbol mapping and the symbol counts. Symbols are numbered by descending count."""
        n_groups = self.n_own + self.classes.max(initial=-1) + 1
        groups = np.concatenate(
            [
                np.arange(self.n_own),
                self.n_own + self.classes,
                n_groups + np.arange(N_WORD_FAMILIES),
            ]
        )
        totals = np.bincount(
            groups,
            np.concatenate([np.maximum(self.counts[: self.n_common], 1), self.mass]),
        )
        order = np.argsort(-totals, kind="stable")
        return np.argsort(order).astype(np.int32)[groups], totals[order]


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` holds every ``word`` with its ``family`` and its ``count`` among the ``n_tokens`` training tokens."""

    network: Network
    lexicon: Lexicon
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    window: int


class _ByValueBroadcast:
    """A broadcast that uses cloudpickle to ship class definitions with the value, unlike a plain broadcast."""

    def __init__(self, spark: SparkSession, value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self):
        if not hasattr(self, "_value"):
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train on all texts in ``docs``. Nulls are treated as empty; duplicates count each time.

    Empty input gives an untrained network with no known words. The model does not depend on how
    ``docs`` is partitioned or ordered, nor on the number of cores.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    partial_counts_df = docs.select("text").mapInArrow(
        _count_word_frequencies, "word string, family int, count bigint"
    )
    counts_df = stage(
        partial_counts_df.groupBy("word", "family").agg(F.sum("count").alias("count"))
    )
    lexicon, n_tokens, n_distinct = _build_lexicon(counts_df, config)

    encode_udf = make_text_udf(
        spark,
        partial(_encode, _ByValueBroadcast(spark, lexicon)),
        "binary",
        BATCH_BYTES,
    )
    fractions = np.array([fraction for fraction, _ in config.rounds]) / sum(
        fraction for fraction, _ in config.rounds
    )
    uniform_hash = F.pmod("turn", F.lit(2**20)) / 2**20
    thresholds = fractions.cumsum()[:-1].tolist()
    doc_hash = F.xxhash64("doc_id", "text", F.lit(config.seed))
    encoded_df = docs.select(
        doc_hash.alias("turn"), encode_udf("text").alias("entries")
    )
    with_round_df = encoded_df.withColumn(
        "round",
        sum(
            ((uniform_hash >= threshold).cast("int") for threshold in thresholds),
            F.lit(0),
        ),
    )
    entries_table = write_table(
        with_round_df, new_scratch_path(spark, "entries"), ["round"], gather=False
    )

    def map_replicas(
        df: DataFrame, fraction: float, work: Callable, ddl: str
    ) -> DataFrame:
        n_replicas = max(
            config.replicas, math.ceil(n_tokens * fraction / _TOKENS_PER_REPLICA)
        )
        with_replica_df = df.withColumn(
            "replica", F.pmod(F.hash("turn"), F.lit(n_replicas))
        )
        sorted_df = (
            with_replica_df.repartitionById(n_replicas, "replica")
            .sortWithinPartitions("turn")
            .select("entries")
        )
        return sorted_df.mapInArrow(
            partial(_process_in_chunks, work, lexicon.entry_type), ddl
        )

    def train_network(
        symbol_of: np.ndarray, symbol_counts: np.ndarray, n_rounds: int
    ) -> Network:
        network = Network.untrained(
            symbol_counts, symbol_of[0], config.hidden, config.seed
        )
        for round_index, (fraction, (_, learning_rate)) in enumerate(
            zip(fractions[:n_rounds], config.rounds)
        ):
            train_fn = partial(
                _train_replica, network, symbol_of, learning_rate, config.window
            )
            network = _average_replicas(
                map_replicas(
                    entries_table.read_partitions([[round_index]]),
                    fraction,
                    train_fn,
                    _REPLICA_DDL,
                ),
                network,
            )
        return network

    if len(lexicon.classes):
        symbol_of, symbol_counts = lexicon.symbols()
        state_sums_fn = partial(
            word_classes.state_sums,
            train_network(symbol_of, symbol_counts, 1),
            symbol_of,
            config.window,
        )
        state_sums_df = map_replicas(
            entries_table.read(),
            1,
            state_sums_fn,
            word_classes.state_sums_ddl(config.hidden),
        )
        weights = lexicon.counts[lexicon.n_own : lexicon.n_common]
        means = word_classes.mean_states(state_sums_df, lexicon.n_own, weights)
        lexicon = replace(
            lexicon,
            classes=word_classes.cluster_by_bisection(means, weights, config.classes),
        )
    network = train_network(*lexicon.symbols(), len(fractions))
    return LanguageModel(
        network, lexicon, counts_df, n_tokens, n_distinct, config.window
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` is the model's score for the full, untruncated text. ``base_score`` is a baseline from an add-one
    smoothed unigram model on the same counts. Null and empty texts consist of just the end token.
    Rows are scored independently, including duplicates. Texts are processed in lockstep, so one much longer
    than the rest of its batch takes up to twenty times as long per token. Empty input gives empty output.
    """
    spark = docs.sparkSession
    score_fn = partial(
        _score_texts,
        _ByValueBroadcast(spark, (model.lexicon, model.network)),
        model.window,
    )
    scored_df = docs.select(
        "doc_id",
        make_text_udf(spark, score_fn, _SCORED_DDL, BATCH_BYTES)("text").alias(
            "scored"
        ),
    )
    scored_df = stage(
        scored_df.select(
            "doc_id", "scored.*", F.monotonically_increasing_id().alias("row")
        )
    )

    # The first pass scored words missing from the lexicon as unseen. Correct those found in the counts table.
    unseen_mass = F.get(F.lit(model.lexicon.unseen.tolist()), "family")
    known_words_df = scored_df.select("row", F.explode("unlisted").alias("word")).join(
        model.counts.hint("shuffle_hash"), "word"
    )
    corrections_df = known_words_df.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
        F.sum(F.log10((F.col("count") - DISCOUNT) / unseen_mass)).alias("more_score"),
    )
    joined_df = scored_df.drop("unlisted").join(corrections_df, "row", "left")

    def apply_correction(base_col: str, correction_col: str):
        return F.col(base_col) + F.coalesce(correction_col, F.lit(0))

    log_denominator = math.log10(model.n_tokens + model.n_distinct + 1)
    return joined_df.select(
        "doc_id",
        "n_tokens",
        apply_correction("n_known", "more_known").alias("n_known"),
        (
            apply_correction("log_counts", "more_log_counts")
            - F.col("n_tokens") * log_denominator
        ).alias("base_score"),
        apply_correction("score", "more_score").alias("score"),
    )


def _assign_word_families(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    data = np.append(data, np.zeros(2, np.uint8))
    first_byte = data[offsets[:-1]]
    second_byte = np.where(np.diff(offsets) > 1, data[offsets[:-1] + 1], 0)
    return (
        splitmix64_finalize(first_byte.astype(np.uint64) * np.uint64(256) + second_byte)
        % np.uint64(N_WORD_FAMILIES)
    ).astype(np.int32)


def _count_word_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word counts, pre-aggregated across batches within the task."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(partial_counts)
        encoded = table["word"].combine_chunks().dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), table["count"].to_numpy()
        ).astype(np.int64)
        return pa.record_batch(
            {
                "word": encoded.dictionary,
                "family": _assign_word_families(encoded.dictionary),
                "count": counts,
            }
        )

    buffer, n_texts = [], 0
    for batch in batches:
        n_texts += batch.num_rows
        for texts in iter_text_chunks(batch["text"], BATCH_BYTES):
            codes, vocabulary, _ = split_words(texts)
            buffer.append(
                pa.record_batch(
                    {
                        "word": vocabulary,
                        "count": np.bincount(codes, minlength=len(vocabulary)),
                    }
                )
            )
            if sum(map(len, buffer)) > _WORD_COUNT_FLUSH_SIZE:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)
    if n_texts:
        yield pa.record_batch(
            {
                "word": [_END_TOKEN],
                "family": pa.array([0], pa.int32()),
                "count": [n_texts],
            }
        )


def _build_lexicon(
    counts_df: DataFrame, config: TrainingConfig
) -> tuple[Lexicon, int, int]:
    """Return the lexicon, with classes initialized from word families, and the total and distinct token counts."""
    within_length_limit = F.octet_length("word") <= _MAX_LISTED_WORD_BYTES
    log2_count = F.length(F.bin("count")) - 1
    histogram = counts_df.groupBy(
        "family", F.when(within_length_limit, log2_count).otherwise(0).alias("octave")
    )
    histogram = histogram.agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words")
    ).toArrow()
    families, log2_counts, n_tokens, n_words = (
        column.to_numpy() for column in histogram.columns
    )
    min_log2_count = next(
        power
        for power in range(1, 64)
        if n_words[log2_counts >= power].sum() <= config.max_listed
    )
    frequent_words = counts_df.filter(
        within_length_limit & (F.col("count") >= 2**min_log2_count)
        | (F.col("word") == _END_TOKEN)
    ).toArrow()
    n_texts = (
        pc.sum(
            frequent_words.filter(pc.equal(frequent_words["word"], _END_TOKEN))["count"]
        ).as_py()
        or 0
    )
    frequent_words = frequent_words.filter(
        pc.not_equal(frequent_words["word"], _END_TOKEN)
    ).sort_by([("count", "descending"), ("word", "ascending")])

    lexicon_counts = np.concatenate([[n_texts], frequent_words["count"].to_numpy()])
    n_common = 1 + int(np.count_nonzero(lexicon_counts[1:] >= config.min_count))
    n_own = min(n_common, max(1, config.max_symbols - N_WORD_FAMILIES))
    common_families = np.concatenate([[0], frequent_words["family"].to_numpy()])[
        :n_common
    ]
    common_counts = lexicon_counts[:n_common]
    mass = (
        np.bincount(families, n_tokens, N_WORD_FAMILIES)
        - np.bincount(common_families, common_counts, N_WORD_FAMILIES)
        + 1
    )
    n_rare_words = np.bincount(families, n_words, N_WORD_FAMILIES) - np.bincount(
        common_families, common_counts > 0, N_WORD_FAMILIES
    )

    all_words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), frequent_words["word"].combine_chunks()]
    )
    classes = np.unique(common_families[n_own:], return_inverse=True)[1]
    lexicon = Lexicon(
        all_words, lexicon_counts, n_own, classes, mass, DISCOUNT * n_rare_words + 1
    )
    return lexicon, int(n_tokens.sum()), int(n_words.sum())


def _encode(lexicon: _ByValueBroadcast, texts: pa.Array) -> pa.Array:
    return to_binary_array(*lexicon.value.entries(split_words(texts)))


def _process_in_chunks(
    work: Callable, entry_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass one replica's entries to ``work`` in fixed-size chunks, independent of Arrow batch boundaries."""

    def iter_chunks() -> Iterator[np.ndarray]:
        buffer = np.zeros(0, entry_type)
        for batch in batches:
            buffer = np.concatenate(
                [buffer, to_byte_buffer(batch["entries"])[0].view(entry_type)]
            )
            while len(buffer) >= 2 * _TOKENS_PER_CHUNK:
                chunk, buffer = np.split(buffer, [_TOKENS_PER_CHUNK])
                yield chunk
        if len(buffer):
            yield buffer

    yield from work(iter_chunks())
    release_memory()


def _train_replica(
    network: Network,
    symbol_of: np.ndarray,
    learning_rate: float,
    window: int,
    lessons: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Train one replica on the entry chunks in ``lessons`` and yield its token count and weights."""
    trainer = Trainer(network, learning_rate, window)
    n_tokens = 0
    for entries in lessons:
        trainer.learn(symbol_of[entries])
        n_tokens += len(entries)
    if n_tokens:
        yield pa.record_batch(
            {"tokens": [n_tokens], "parameters": pa.array([trainer.network.parameters])}
        )


def _average_replicas(replicas_df: DataFrame, network: Network) -> Network:
    """Average the replicas' parameters, weighted by token count. Only the average is collected to the driver."""
    grouped_weights = replicas_df.select(
        "tokens", F.posexplode("parameters").alias("place", "weight")
    ).groupBy("place")
    # Use fixed-point integers so that the sum does not depend on aggregation order.
    scaled = (F.col("weight") * _WEIGHT_SCALE).cast("long").cast("decimal(18)")
    mean = (
        F.sum(scaled * F.col("tokens")).cast("double") / F.sum("tokens") / _WEIGHT_SCALE
    )
    averaged = (
        grouped_weights.agg(mean.alias("weight"))
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )
    return (
        network.with_parameters(averaged.astype(np.float32))
        if len(averaged)
        else network
    )


def _score_texts(shared: _ByValueBroadcast, window: int, texts: pa.Array) -> pa.Array:
    lexicon, network = shared.value
    words = split_words(texts)
    lexicon_indices = (
        pc.index_in(words.vocabulary, value_set=lexicon.words).fill_null(-1).to_numpy()
    )
    is_listed = lexicon_indices >= 0
    families = _assign_word_families(words.vocabulary)
    counts = np.where(is_listed, lexicon.counts[lexicon_indices], 0)
    emission_probs = (
        np.where(is_listed, counts - DISCOUNT, lexicon.unseen[families])
        / lexicon.mass[families]
    )
    symbol_of, symbol_counts = lexicon.symbols()
    is_common = is_listed & (lexicon_indices < lexicon.n_common)
    emission_probs[is_common] = (
        counts[is_common] / symbol_counts[symbol_of[lexicon_indices[is_common]]]
    )

    is_unlisted = ~is_listed[words.codes]
    n_words = np.diff(words.bounds)
    n_end_tokens = lexicon.counts[0]
    n_unlisted = segment_sums(is_unlisted, words.bounds)
    entries, offsets = lexicon.entries(words)
    symbol_log_probs = network.log_likelihoods(
        symbol_of[entries], offsets, window
    ) / math.log(10)
    return to_struct_array(
        n_tokens=n_words + 1,
        n_known=n_words - n_unlisted + (n_end_tokens > 0),
        log_counts=segment_sums(
            np.log10(counts + 1)[words.codes], words.bounds, np.float64
        )
        + math.log10(n_end_tokens + 1),
        score=symbol_log_probs
        + segment_sums(np.log10(emission_probs)[words.codes], words.bounds, np.float64),
        unlisted=pa.ListArray.from_arrays(
            lengths_to_offsets(n_unlisted).astype(np.int32),
            words.vocabulary.take(words.codes[is_unlisted]),
        ),
    )
