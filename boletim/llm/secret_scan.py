"""Detect and redact credentials in texts using a single pass of a combined automaton.

The combined automaton for all rules scans each text backwards, so it accepts exactly where a match
*starts*. A per-rule automaton then scans forward from only those few positions to find the match end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.automaton import Matcher, compile_patterns
from boletim.llm.rows import with_derived_columns
from boletim.llm.texts import (
    lengths_to_offsets,
    to_byte_buffer,
    make_text_udf,
    to_struct_array,
)

_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` is matched against UTF-8 bytes, leftmost-longest and non-overlapping.

    A match is discarded unless it also fully matches ``only_if``. Put length constraints there: in
    ``pattern`` they multiply the number of states in the combined automaton.
    """

    kind: str
    pattern: str
    only_if: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", ".{40,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{24,}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", ".{24,}"),
    Rule("google", "AIza[A-Za-z0-9_-]+", ".{39}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]+:[^\x00-\x20/@\x7f-\xff]+@"),
)


class SecretScanner:
    """Scanner for a set of rules, compiled once and serialized to the executors."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.kinds = [rule.kind for rule in rules]
        self.starts = compile_patterns(
            [rule.pattern for rule in rules], anchored=False, backwards=True
        )
        self._ends = [
            Matcher(
                compile_patterns([rule.pattern, rule.only_if or rule.pattern], True)
            )
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's (``kind``, ``start``, ``end``) spans in code points, sorted by start, then rule order."""
        data, offsets = to_byte_buffer(texts)
        positions, rule_masks = self.starts.scan(data[::-1], len(data) - offsets[:0:-1])
        positions, rule_masks = len(data) - 1 - positions[::-1], rule_masks[::-1]
        matches = sorted(
            (start, rule_id, end)
            for rule_id in range(len(self.kinds))
            for start, end in self._matches(
                rule_id, positions[rule_masks >> rule_id & 1 == 1], data, offsets
            )
        )
        starts, rule_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T
        text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
        continuations = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets
                - text_starts
                - (
                    np.searchsorted(continuations, byte_offsets)
                    - np.searchsorted(continuations, text_starts)
                )
            )

        kinds = pa.array(self.kinds, pa.string()).take(rule_ids)
        spans = to_struct_array(
            kind=kinds, start=to_char_offsets(starts), end=to_char_offsets(ends)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(np.searchsorted(starts, offsets))).astype(
                np.int32
            ),
            spans,
        )

    def _matches(
        self, rule_id: int, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        view, start_index = memoryview(data), 0
        while start_index < len(starts):
            start = int(starts[start_index])
            text_end = offsets[np.searchsorted(offsets, start, side="right")]
            end, pattern_mask = self._ends[rule_id].longest(view[:text_end], start)
            if pattern_mask & 2:
                yield start, end
            start_index = np.searchsorted(starts, end)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` as 0-based code point offsets.

    Spans of the same kind never overlap; spans of different kinds may. Null and empty texts have no spans.
    Every row, including duplicates, is scanned in full and independently, without a shuffle. Empty input
    gives empty output, and an existing ``secrets`` column is replaced.
    """
    ddl = "array<struct<kind: string, start: bigint, end: bigint>>"
    scan_udf = make_text_udf(
        docs.sparkSession, SecretScanner(rules).spans, ddl, _CHUNK_BYTES
    )
    return with_derived_columns(
        docs, scan_udf("text"), lambda spans: {"secrets": spans}
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping or adjacent spans. Keeps all rows and nulls."""
    scanner = SecretScanner(rules)

    def redact_chunk(texts: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(texts.to_pylist(), scanner.spans(texts).to_pylist()):
            gap_starts = np.maximum.accumulate([0, *(span["end"] for span in spans)])
            gaps = list(
                zip(gap_starts, [*(span["start"] for span in spans), len(text)])
            )
            inner_gaps = [(start, end) for start, end in gaps[1:-1] if start < end]
            results.append(
                mask.join(
                    text[start:end] for start, end in [gaps[0], *inner_gaps, gaps[-1]]
                )
                if spans
                else text
            )
        return pa.array(results, pa.string())

    redacted_text = make_text_udf(
        docs.sparkSession, redact_chunk, "string", _CHUNK_BYTES
    )("text")
    return with_derived_columns(
        docs, F.when(F.isnotnull("text"), redacted_text), lambda text: {"text": text}
    )
