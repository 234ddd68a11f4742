"""Mix sources to target weights with a low-discrepancy schedule of fixed-size blocks.

The mix is a sequence of slots of ``block_words`` words. Slot ``i`` maps to the golden-ratio point
``i / phi mod 1`` and is assigned to a source by cumulative weight, so every range of slots
approximates the target proportions. Each source is reshuffled on every pass and split into
blocks, and its k-th slot takes its k-th block. Points are rounded to a lattice with one point per
slot, which makes each source's slot count exact.

Ranks and offsets are range-partitioned running totals, so no source ends up in a single task. The
schedule depends only on document sizes, so texts are read once and not shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.rows import document_key, replicate_documents
from boletim.llm.texts import count_words, make_text_udf
from boletim.operators.skew import lookup_join, with_running_aggregates
from boletim.workspace import stage

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping by source, where missing sources get zero weight, or a sequence
    assigned round-robin to the sorted sources, nulls last. The mix has ``budget`` times the corpus word
    count. Each target is capped at ``max_passes`` times its source's size, and the excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: int = 2
    block_words: int = 2048
    seed: int = 0


class Mix(NamedTuple):
    """Per-document allocations and the training order of a mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, the
    number of words ``taken`` and the ``slots`` containing them. ``segments`` is the training order: starting
    at ``offset``, each ``slot`` contains ``n_words`` words of ``doc_id`` from zero-based index ``first_word``,
    in pass ``pass_no``.
    """

    documents: DataFrame
    segments: DataFrame


def mix_sources(docs: DataFrame, config: MixConfig) -> Mix:
    """Schedule documents so that each ``source`` contributes its target size, to the nearest word.

    Size is the number of words after splitting on ASCII whitespace. Null and blank texts have size 0 and are
    never sampled. Null is a separate source, and duplicate rows are separate documents. Only the last
    document of a source may be truncated. Results are deterministic regardless of input partitioning.
    A long text spans as many slots as it needs. Empty input returns no rows, and other columns are ignored.
    """
    doc_stats, segments = _build_schedule(_word_counts(docs), config)
    allocations = segments.groupBy("row").agg(
        F.sum("n_words").alias("taken"), F.collect_list("slot").alias("slots")
    )
    documents = doc_stats.join(allocations, "row", "left").select(
        *("key.doc_id", "key.source", "size", "source_size", "target"),
        F.zeroifnull("taken").alias("taken"),
        F.sort_array(F.coalesce("slots", F.array())).alias("slots"),
    )
    training_order = segments.select(
        "slot", "offset", "key.doc_id", "key.source", "pass_no", "first_word", "n_words"
    )
    return Mix(documents, training_order)


def select_mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row unchanged, once per time it is sampled. A partial sample counts if it covers at least half the text."""
    doc_stats, segments = _build_schedule(_word_counts(docs), config)
    allocations = segments.groupBy("row").agg(F.sum("n_words").alias("taken"))
    copies = (
        F.zeroifnull(F.sum(F.round(F.try_divide("taken", "size"))))
        .cast("long")
        .alias("copies")
    )
    copy_counts = (
        doc_stats.join(allocations, "row", "left")
        .groupBy("key")
        .agg(copies, F.count("*").alias("n_rows"))
    )
    return replicate_documents(docs, copy_counts, ["source"])


def build_training_order(
    stored_docs: DataFrame, block_tokens: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the read order for a stored mix from each document's ``source``, ``start`` and ``n_tokens``.

    Starting at ``offset``, each ``slot`` contains ``n_tokens`` tokens from position ``start``. Every token
    appears exactly once, and sources are interleaved by the same schedule as in a mix.
    """
    sizes = stored_docs.select(
        F.struct("start", "source").alias("key"), F.col("n_tokens").alias("size")
    )
    _, segments = _build_schedule(
        sizes, MixConfig([1], max_passes=1, block_words=block_tokens, seed=seed)
    )
    return segments.selectExpr(
        "slot",
        "offset",
        "key.source",
        "key.start + first_word AS start",
        "n_words AS n_tokens",
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key("source"),
        make_text_udf(docs.sparkSession, count_words, "bigint")("text").alias("size"),
    )


def _build_schedule(sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    doc_sizes = stage(sizes.withColumn("row", F.monotonically_increasing_id()))
    doc_sizes = doc_sizes.withColumn("origin", F.struct("key.source"))
    sources = _compute_source_targets(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), config
    )
    doc_stats = lookup_join(doc_sizes, sources, ["origin"], "inner")
    return doc_stats, _blocks(doc_stats, config).join(
        _assign_slots(sources, config.block_words), ["source_no", "block"]
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``source_no``, ``target`` and ``quota`` (the target rounded to whole words)."""
    numbered = with_running_aggregates(
        sources, [], [F.col("origin.source").asc_nulls_last()], {"source_no": F.lit(1)}
    )
    weighted = stage(numbered.withColumn("weight", _source_weight(config.weights)))
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_passes
    # Increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (config.budget * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped
    targets = weighted.withColumn(
        "target", F.least(weight * words_per_weight, cap.cast("double"))
    )
    return targets.withColumn("quota", F.round("target").cast("long")).drop("weight")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Weights must be given, and none may be negative.")
    if isinstance(weights, Mapping):
        source = F.col("origin.source")
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    return F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("source_no") - 1) % len(weights)).cast("int"),
    )


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` to a source. Its rank among that source's slots is the ``block`` to read."""
    spark = sources.sparkSession
    slot_counts = sources.filter("quota > 0").selectExpr(
        "source_no", f"(quota - 1) DIV {block_words} + 1 AS share"
    )
    n_slots = slot_counts.agg(F.sum("share")).first()[0] or 0
    stride = round(n_slots * _GOLDEN_FRACTION)
    while n_slots and math.gcd(stride, n_slots) != 1:
        stride += 1
    points = spark.range(n_slots).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(19, 0)) * {stride} % {max(n_slots, 1)}) AS point",
    )
    # Bin the cumulative weights into cells to turn the point-in-interval range join into an equi-join.
    intervals = with_running_aggregates(
        slot_counts, [], ["source_no"], {"end": F.col("share")}
    ).selectExpr(
        "*",
        f"explode(sequence((end - share) DIV {_POINTS_PER_CELL}, (end - 1) DIV {_POINTS_PER_CELL})) AS cell",
    )
    in_interval = F.expr(
        f"point DIV {_POINTS_PER_CELL} = cell AND point >= end - share AND point < end"
    )
    assigned_slots = points.join(intervals, in_interval)
    ranked = with_running_aggregates(
        assigned_slots.select("source_no", "slot"),
        ["source_no"],
        ["slot"],
        {"rank": F.lit(1)},
    )
    return ranked.selectExpr("source_no", "rank - 1 AS block", "slot")


def _blocks(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's documents into segments at ``block`` boundaries, up to the source's quota."""
    block_words = config.block_words
    passes = doc_stats.filter("size > 0 AND quota > 0").selectExpr(
        "row",
        "key",
        "size",
        "source_no",
        "quota",
        "explode(sequence(0, int((quota - 1) DIV source_size))) AS pass_no",
    )
    shuffled = passes.withColumn(
        "draw", F.xxhash64("key", "pass_no", F.lit(config.seed))
    )
    end_offsets = with_running_aggregates(
        shuffled, ["source_no"], ["pass_no", "draw", "row"], {"end": F.col("size")}
    )
    sampled = end_offsets.withColumns(
        {"start": F.expr("end - size"), "end": F.least("end", "quota")}
    ).filter("start < end")
    return sampled.withColumn(
        "block",
        F.expr(
            f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
        ),
    ).selectExpr(
        "row",
        "key",
        "source_no",
        "pass_no",
        "block",
        f"greatest(start - block * {block_words}, 0) AS offset",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least(end, (block + 1) * {block_words}) - greatest(start, block * {block_words}) AS n_words",
    )
