"""Encode batches of texts to token ids with a tokenizer from the ``tokenizers`` library."""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boletim.llm.texts import lengths_to_offsets, split_words

MAX_CACHE_BYTES = 48 * 1024**2

_PIECES_PER_BATCH = 8192
# Tokenizer pipeline steps that process each word independently of its context.
_LOCAL_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WHITESPACE_PRE_TOKENIZERS = ("BertPreTokenizer", "Whitespace", "WhitespaceSplit")
_LOCAL_PRE_TOKENIZERS = (
    "ByteLevel",
    "Digits",
    "Punctuation",
    "Split",
    *_WHITESPACE_PRE_TOKENIZERS,
)
# A regex alternative that cannot match whitespace: literal letters, or a class of letters, digits or non-whitespace.
_NON_WHITESPACE_PATTERN = re.compile(
    r"[a-z']+|\[(?:\\p\{[LMN]\})+\]\+?|\[\^\\s(?:\\p\{[LMN]\})*\]\+?"
)


class Encoder:
    """Produces the same ids as tokenizing whole texts, without special tokens, padding or truncation.

    Most words in a corpus repeat. If the tokenizer's config shows that it drops whitespace and
    encodes words independently, each word is encoded once and its ids are cached.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        max_remembered_bytes: int = MAX_CACHE_BYTES,
    ):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._max_remembered_bytes = max_remembered_bytes
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self.by_word = _supports_per_word_encoding(
            self._tokenizer, json.loads(tokenizer_json)
        )
        self._words, self._ids = pa.array([], pa.string()), self._encode([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
        if self.by_word:
            words = split_words(texts, fold_case=False)
            piece_ids = self._ids_of(words.vocabulary.cast(pa.string())).take(
                words.codes
            )
            piece_offsets = words.bounds
        else:
            piece_ids = self._encode(texts.to_pylist())
            piece_offsets = np.arange(len(texts) + 1)
        offsets = piece_ids.offsets.to_numpy()[piece_offsets].astype(np.int64)
        return (
            np.insert(piece_ids.flatten().to_numpy(), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_remembered_bytes:
            # Evict the newer half of the cache: the words seen first are the most likely to recur.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Build the hash table from the batch's words and probe it with the larger cache to keep the table small.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(uncached.to_numpy(zero_copy_only=False).tolist())]
        )
        return self._ids.take(cache_indices)

    def _encode(self, pieces: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for start in range(0, len(pieces), _PIECES_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                pieces[start : start + _PIECES_PER_BATCH], add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.fromiter(chain.from_iterable(ids), self.dtype)
        )


def _supports_per_word_encoding(tokenizer: Tokenizer, config: dict) -> bool:
    """Return whether every step is known to be safe to apply per word. Other tokenizers are given whole texts."""
    normalizers = _steps(config["normalizer"], "normalizers")
    first, *rest = _steps(config["pre_tokenizer"], "pretokenizers") or [{"type": None}]
    keeps_only_matches = (
        first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
    )
    branches = (
        first["pattern"].get("Regex", "").split("|") if keeps_only_matches else [""]
    )
    added_text = "".join(token["content"] for token in config["added_tokens"])
    return (
        all(
            step["type"] in _LOCAL_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and (
            first["type"] in _WHITESPACE_PRE_TOKENIZERS
            or all(map(_NON_WHITESPACE_PATTERN.fullmatch, branches))
        )
        and all(step["type"] in _LOCAL_PRE_TOKENIZERS for step in rest)
        and not re.search(
            r"\s",
            added_text
            + (tokenizer.normalizer.normalize_str(added_text) if normalizers else ""),
        )
        and not config["model"].get("dropout")
    )


def _steps(step: dict | None, key: str) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [leaf for child in step[key] for leaf in _steps(child, key)]
    return [step] if step else []
