"""Unicode script lookup and tokenization of texts into single-script letter runs."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boletim.llm.texts import to_binary_array, lengths_to_offsets

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "Latin": (
        (0x41, 0x2FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x870, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFD)),
}
# Script ids start at 2. Ids 0 and 1 are reserved for non-letters and for letters of unlisted scripts.
NO_LETTER, UNLISTED = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2

_MARK = 255
# Only the first four Unicode planes contain letters.
_CODE_POINTS = 0x40000


class LetterRuns(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``codes`` index into the UTF-32 encoded ``vocabulary``. ``starts`` and ``ends`` are each word's code
    point offsets within its text, end exclusive. ``scripts`` holds the script id of each vocabulary entry.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    scripts: np.ndarray


class Alphabet:
    """Lookup tables from code point to script id (``script``) and to lowercase code point (``lower``)."""

    def __init__(self):
        self.lower = np.arange(_CODE_POINTS, dtype=np.uint32)
        self.script = np.full(_CODE_POINTS, UNLISTED, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in ranges:
                self.script[first : last + 1] = script_id
        categories = np.array(
            [
                unicodedata.category(chr(code_point))
                for code_point in range(_CODE_POINTS)
            ]
        )
        self.script[~np.strings.startswith(categories, "L")] = NO_LETTER
        self.script[np.strings.startswith(categories, "M")] = _MARK
        capitals = np.flatnonzero(np.isin(categories, ["Lu", "Lt"]))
        self.lower[capitals] = [
            ord(chr(code_point).lower()[0]) for code_point in capitals
        ]

    def split(self, texts: pa.Array) -> LetterRuns:
        """Split texts into words: maximal runs of same-script letters, including their combining marks."""
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in decoded]) + 1

        script_ids = self.script.take(code_points, mode="clip")
        if (is_mark := script_ids == _MARK).any():
            script_ids = script_ids[
                np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(script_ids))))
            ]
        run_offsets = np.concatenate(
            [[0], np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1]
        )
        word_runs = np.flatnonzero(script_ids[run_offsets[:-1]])
        starts = run_offsets[word_runs]
        ends = run_offsets[word_runs + 1]

        encoded = (
            to_binary_array(code_points, run_offsets)
            .take(word_runs)
            .dictionary_encode()
        )
        codes = encoded.indices.to_numpy()
        vocab_scripts = np.empty(len(encoded.dictionary), np.uint8)
        vocab_scripts[codes] = script_ids[starts]
        bounds = np.searchsorted(starts, text_starts)
        offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return LetterRuns(
            codes,
            starts - offsets,
            ends - offsets,
            bounds,
            encoded.dictionary,
            vocab_scripts,
        )
