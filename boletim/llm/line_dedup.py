"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Lines within ``k`` edits of each other become equal after deleting at most ``k`` words from each (Bocek, Hunt
and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Each line emits the hashes of its
deletion variants, lines are joined on those hashes, and candidate pairs are verified by edit distance.

Two optimizations reduce the data volume without losing matches. Exact duplicates are first reduced to
their earliest occurrence. And since a single edit leaves a prefix or suffix of at least half the line intact,
with ``max_edits=1`` a line that shares neither its prefix nor its suffix with another emits no variants.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.llm.rows import document_key, unpack, join_findings
from boletim.llm.texts import (
    to_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_byte_buffer,
    iter_text_chunks,
    offsets_to_segment_ids,
    splitmix64_finalize,
    split_words,
)
from boletim.workspace import stage

_WORD_BYTES = 8
_POSITION_BASE = 2**40 + 435
_LINES_DDL = (
    "line_no int, n_lines int, forward bigint, backward bigint, anchors array<bigint>"
)
_VARIANTS_DDL = "rank bigint, variant bigint, deleted bigint, is_new boolean"
_VARIANTS_PER_BATCH = 200_000


@dataclass(frozen=True)
class EditBound:
    """Lines match if they are within ``max_edits`` word insertions, deletions or substitutions.

    Lines with fewer than ``min_words`` words must match exactly, since any two short lines have a small
    edit distance. A line of n words has about ``n ** max_edits`` variants.
    """

    max_edits: int = 1
    min_words: int = 5

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_words or self.min_words < 2:
            raise ValueError(
                f"Lines need more words than edits, and two at least: {self}."
            )


def remove_repeated_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Remove lines that match an earlier line from ``text`` and add ``n_lines`` and ``n_removed``, keeping all rows.

    Lines are split on line feeds and compared word by word, with A-Z lowercased. They are ordered by
    document id (nulls last), then line number; an earlier line counts as a match even if it is itself removed.
    Blank lines are kept and not counted, and null texts stay null. Rows with the same id and text are treated
    as one document and get the same result; other rows that share an id are ordered by text hash.
    With ``max_edits=1``, runtime is linear in line length. Empty input gives empty output, and existing
    ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keyed_df = docs.select(document_key(), "text")
    lines_df = keyed_df.mapInArrow(
        partial(_fingerprint_lines, bound), _schema_with_key(keyed_df, _LINES_DDL)
    )
    sort_key = F.struct(
        F.isnull("key.doc_id").alias("is_unnamed"),
        "key",
        "line_no",
        "n_lines",
        "anchors",
    )
    distinct_lines_df = lines_df.groupBy("forward", "backward").agg(
        F.min(sort_key).alias("first")
    )
    distinct_lines_df = stage(
        distinct_lines_df.select(
            "first.*", F.monotonically_increasing_id().alias("line")
        ).drop("is_unnamed")
    )

    keep_flags_df = distinct_lines_df.select(
        "key", "line_no", "n_lines", F.lit(True).alias("stays")
    )
    if bound.max_edits:
        near_duplicates_df = _find_near_duplicate_lines(
            _find_candidate_lines(docs, distinct_lines_df, bound), bound.max_edits
        )
        keep_flags_df = keep_flags_df.union(
            near_duplicates_df.select("key", "line_no", F.lit(None), F.lit(False))
        )
    keep_lines, drop_lines = (
        F.collect_list(F.when(F.col("stays") == keep, F.col("line_no")))
        for keep in (True, False)
    )
    # Add back documents with only duplicate lines, which have no flags. Unchanged documents need no row in the join.
    keep_flags_df = keep_flags_df.unionByName(
        keyed_df.select("key"), allowMissingColumns=True
    )
    retained_lines_df = keep_flags_df.groupBy("key").agg(
        F.array_except(keep_lines, drop_lines).alias("staying"),
        F.max("n_lines").alias("n_lines"),
    )
    joined_df = join_findings(
        docs,
        stage(
            retained_lines_df.filter("NOT size(staying) <=> n_lines").drop("n_lines")
        ),
    )

    filter_lines_udf = F.arrow_udf(
        _filter_lines, "text string, n_lines bigint, n_removed bigint"
    )
    deduplicated_df = joined_df.select(
        "row", filter_lines_udf("row.text", "staying").alias("rebuilt")
    )
    return unpack(
        deduplicated_df,
        {name: F.col("rebuilt")[name] for name in ("text", "n_lines", "n_removed")},
    )


def _schema_with_key(keyed_df: DataFrame, ddl: str) -> StructType:
    return StructType(
        [*keyed_df.select("key").schema.toNullable(), *StructType.fromDDL(ddl)]
    )


def _find_candidate_lines(
    docs: DataFrame, distinct_lines_df: DataFrame, bound: EditBound
) -> DataFrame:
    """Return distinct lines that may have a near duplicate, with hashed ``words`` and a ``rank`` in corpus order."""
    if bound.max_edits == 1:
        anchors_df = distinct_lines_df.select(
            "line", F.explode("anchors").alias("anchor")
        )
        shared_anchors_df = stage(
            anchors_df.groupBy("anchor").count().filter("count > 1")
        )
        distinct_lines_df = distinct_lines_df.join(
            anchors_df.join(shared_anchors_df, "anchor", "left_semi"),
            "line",
            "left_semi",
        )
    line_numbers_df = stage(
        distinct_lines_df.filter(F.size("anchors") > 0)
        .groupBy("key")
        .agg(F.collect_list("line_no").alias("wanted"))
    )
    texts_df = join_findings(
        docs.select("doc_id", "text"), line_numbers_df, "inner"
    ).select("key", "row.text", "wanted")
    lines_df = stage(
        texts_df.mapInArrow(
            _extract_line_words, _schema_with_key(texts_df, "line_no int, words binary")
        )
    )
    sort_cols = [F.asc_nulls_last("key.doc_id"), "key.text_hash", "line_no"]
    sorted_df = (
        lines_df.dropDuplicates(["key", "line_no"])
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return stage(sorted_df.withColumn("rank", F.monotonically_increasing_id()))


def _find_near_duplicate_lines(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the candidate lines that are within ``max_edits`` of an earlier candidate.

    Lines that produce a variant by deleting the same positions are equally distant from any other line via
    that variant, so the earliest represents the group. This avoids an all-pairs join within each variant.
    """

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (
            [np.frombuffer(words, np.uint64) for words in side.to_pylist()]
            for side in (left, right)
        )
        return pa.array(
            [
                _is_within_edit_distance(left_words, right_words, max_edits)
                for left_words, right_words in zip(*sides)
            ],
            pa.bool_(),
        )

    words_df = candidates_df.select("rank", "words")
    variants_df = words_df.mapInArrow(
        partial(_generate_deletion_variants, max_edits), _VARIANTS_DDL
    )
    earliest_df = (
        variants_df.groupBy("variant", "deleted")
        .agg(F.min("rank").alias("earlier"))
        .drop("deleted")
    )
    # Stage the aggregate so that Spark can split skewed variant keys in the join.
    matches_df = (
        variants_df.filter("is_new")
        .join(stage(earliest_df), "variant")
        .filter("earlier < rank")
    )
    pairs_df = matches_df.select("rank", "earlier").distinct()
    pair_words_df = pairs_df.join(
        words_df.toDF("earlier", "earlier_words"), "earlier"
    ).join(candidates_df, "rank")
    return pair_words_df.filter(is_near_duplicate("words", "earlier_words")).select(
        "key", "line_no"
    )


def _is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, branching only at the first mismatch."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not len(mismatches):
        return True
    pos = mismatches[0]
    return max_edits > 0 and any(
        _is_within_edit_distance(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(pc.list_value_length(lines).to_numpy())


def _fingerprint_lines(
    bound: EditBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two hashes per non-blank line, plus prefix and suffix hashes (``anchors``) if it is long enough.

    Each word is hashed with its position from the start and from the end of the line, so summing over all
    words, the first few or the last few gives a hash of the line, a prefix or a suffix.
    """
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"]):
            lines, line_offsets = _split_lines(texts)
            words = split_words(lines)
            non_blank = np.flatnonzero(np.diff(words.bounds))
            starts, ends = words.bounds[non_blank], words.bounds[non_blank + 1]
            n_words, hashes, positions = (
                ends - starts,
                words.hashes(),
                np.arange(len(words.codes)),
            )
            forward, backward = (
                np.concatenate(
                    [
                        np.zeros(1, np.uint64),
                        splitmix64_finalize(hashes + distance.view(np.uint64)).cumsum(),
                    ]
                )
                for distance in (
                    positions - np.repeat(starts, n_words),
                    positions - np.repeat(ends, n_words),
                )
            )
            # The longer line of a pair has n or n + 1 words. Both lines round half that length down to a power of two.
            anchor_len, longer_anchor_len = (
                1 << np.frexp(np.maximum(n // 2, 1))[1].astype(np.int64) - 1
                for n in (n_words, n_words + 1)
            )
            prefix_hashes = [
                forward[starts + n] - forward[starts]
                for n in (anchor_len, longer_anchor_len)
            ]
            suffix_hashes = [
                backward[ends] - backward[ends - n]
                for n in (anchor_len, longer_anchor_len)
            ]
            anchors = np.column_stack(
                [prefix_hashes[0], suffix_hashes[0], prefix_hashes[1], suffix_hashes[1]]
            )
            n_anchors = np.where(
                n_words >= bound.min_words,
                np.where(anchor_len == longer_anchor_len, 2, 4),
                0,
            )
            text_indices = offsets_to_segment_ids(line_offsets)[non_blank]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_offset + text_indices),
                    "line_no": (non_blank - line_offsets[text_indices]).astype(
                        np.int32
                    ),
                    "n_lines": np.bincount(text_indices)[text_indices].astype(np.int32),
                    "forward": (forward[ends] - forward[starts]).view(np.int64),
                    "backward": (backward[ends] - backward[starts]).view(np.int64),
                    "anchors": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_anchors).astype(np.int32),
                        anchors[np.arange(4) < n_anchors[:, None]].view(np.int64),
                    ),
                }
            )
            row_offset += len(texts)


def _extract_line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, line_offsets = _split_lines(batch["text"])
        text_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        line_numbers = batch["wanted"].flatten()
        words = split_words(
            lines.take(line_offsets[text_indices] + line_numbers.to_numpy())
        )
        hashes = to_binary_array(words.hashes(), words.bounds)
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "line_no": line_numbers,
                "words": hashes,
            }
        )


def _deletion_neighbourhoods(
    word_hashes: np.ndarray, offsets: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For 0 to ``max_edits`` deletions, yield each variant's line index, hash and encoded deletion positions.

    A variant's hash is the sum of its words' position-dependent hashes. All words between two deletions
    shift by the same amount, so one difference of prefix sums covers a run of any length.
    """
    positions = np.arange(len(word_hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    line_indices = np.arange(len(offsets) - 1)
    start = offsets[:-1]
    prefix_hash = deleted = np.zeros(len(line_indices), np.uint64)
    for n_deleted in range(max_edits + 1):
        shifted_positions = (positions - n_deleted).view(np.uint64)
        end = offsets[line_indices + 1]
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                splitmix64_finalize(word_hashes + shifted_positions).cumsum(),
            ]
        )
        yield line_indices, (prefix_hash + prefix_sums[end] - prefix_sums[start]).view(
            np.int64
        ), deleted.view(np.int64)
        if n_deleted < max_edits:
            child_offsets = lengths_to_offsets(end - start)
            parent = offsets_to_segment_ids(child_offsets)
            delete_pos = (start - child_offsets[:-1])[parent] + np.arange(len(parent))
            prefix_hash = (prefix_hash - prefix_sums[start])[parent] + prefix_sums[
                delete_pos
            ]
            deleted = (
                deleted[parent] * _POSITION_BASE + shifted_positions[delete_pos] + 1
            )
            line_indices = line_indices[parent]
            start = delete_pos + 1


def _generate_deletion_variants(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield deletion variants. Deletions in a run of equal words give the same variant; ``is_new`` flags the first."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["words"]).to_numpy() // _WORD_BYTES)
            // _VARIANTS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), batch.num_rows]
        ):
            (data, offsets), ranks = (
                to_byte_buffer(batch["words"][start:end]),
                batch["rank"][start:end].to_numpy(),
            )
            for line_indices, variant, deleted in _deletion_neighbourhoods(
                data.view(np.uint64), offsets // _WORD_BYTES, max_edits
            ):
                is_new = (np.diff(line_indices, prepend=-1) != 0) | (
                    variant != np.roll(variant, 1)
                )
                yield pa.record_batch(
                    {
                        "rank": ranks[line_indices],
                        "variant": variant,
                        "deleted": deleted,
                        "is_new": is_new,
                    }
                )


def _filter_lines(texts: pa.Array, staying: pa.Array) -> pa.Array:
    lines, line_offsets = _split_lines(texts.fill_null(""))
    has_words = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = offsets_to_segment_ids(line_offsets)
    keep_mask = (
        ~has_words | staying.is_null().to_numpy(zero_copy_only=False)[text_indices]
    )
    staying = staying.fill_null([])
    text_starts = np.repeat(line_offsets[:-1], pc.list_value_length(staying).to_numpy())
    keep_mask[text_starts + staying.flatten().to_numpy()] = True
    n_kept, n_lines, n_removed = (
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (keep_mask, has_words, ~keep_mask)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_kept).astype(np.int32), lines.filter(keep_mask)
        ),
        "\n",
    )
    text = pc.if_else(texts.is_valid(), joined, None)
    return pa.StructArray.from_arrays(
        [text, n_lines, n_removed], ["text", "n_lines", "n_removed"]
    )
