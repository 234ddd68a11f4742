"""Token store round-trip tests, checked against tokenizing each full text directly."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boletim.llm import queries
from boletim.llm.encoder import Encoder
from boletim.llm.perfect_hash import PerfectHash
from boletim.llm.token_store import TokenStore, read_token_store, write_token_store
from tests.llm.corpus import (
    SAMPLE_SCALE,
    documents,
    build_edge_case_rows,
    generate_words,
    load_sample_documents,
)
from tests.support import (
    get_data_dir,
    create_df,
    collect_records,
    collect_sorted_tuples,
)

WORDS, BYTES = (
    Path(os.environ["TOKENIZER_DIR"]) / name
    for name in (queries.TOKENIZER_FILE, "byte_bpe_50k.json")
)
TOKENIZERS = {path: Tokenizer.from_file(str(path)) for path in (WORDS, BYTES)}
ENCODERS = {
    path: Encoder(path.read_text("utf-8"), 1, max_remembered_bytes=300)
    for path in (WORDS, BYTES)
}
TEXT_FRAGMENTS = [
    "It's",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "ΟΣ",
    "e",
    "́",
    "İ",
    "12",
    "'",
    "s",
    "...",
    "😀",
    "<|endoftext|>",
    "\x00",
]


def reference_token_ids(text: str | None, path: Path = WORDS) -> list[int]:
    return [*TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("n_keys", [0, 1, 65, 20_000])
def test_hash_is_perfect_and_minimal(n_keys):
    digests = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(n_keys))
    assert perfect_hash.level_bits.sum() <= 4 * n_keys + 256
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("path", [WORDS, BYTES], ids=["words", "bytes"])
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join), max_size=4
    )
)
def test_word_cache_preserves_token_ids(path, texts):
    ids, counts = ENCODERS[path].encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, path) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )
    assert ENCODERS[path].by_word == (path == WORDS)


def test_multi_word_token_is_not_split():
    tokenizer = Tokenizer.from_file(str(WORDS))
    tokenizer.add_tokens(["sao paulo"])
    ids, _ = Encoder(tokenizer.to_str(), 1).encode(pa.array(["to sao paulo"]))
    assert (
        ids.tolist()
        == [*tokenizer.encode("to sao paulo", add_special_tokens=False).ids, 1]
        and len(ids) == 3
    )


def test_all_rows_round_trip_by_key_and_in_order(spark, tmp_path):
    rows = (
        [(n * 7 % 40 - 5, " ".join(generate_words(n, 30))) for n in range(40)]
        + build_edge_case_rows()
        + [(12, "a flood of one row")] * 30
    )
    path = tmp_path / "a store"
    write_token_store(
        documents(spark, rows),
        str(path),
        str(WORDS),
        1,
        shard_text_bytes=20_000,
        keys_per_index=7,
    )
    stored = sorted(
        collect_records(read_token_store(spark, str(path))),
        key=lambda row: row["start"],
    )
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in stored]

    assert Counter(
        (row["doc_id"], *token_ids) for row, token_ids in zip(stored, ids)
    ) == Counter((r[0], *reference_token_ids(r[1])) for r in rows)
    assert [row["doc_id"] for row in stored] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None]
    assert [row["start"] for row in stored] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    assert [row["copy"] for row in stored if row["doc_id"] == 12] == list(range(31))
    shards = sorted((path / "shards").iterdir())
    assert len(shards) > 3 and np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(ids, [])

    store = TokenStore(str(path))
    assert [store.ids(row["doc_id"], row["copy"]).tolist() for row in stored] == ids
    for missing_id in range(100, 300):
        with pytest.raises(KeyError):
            store.ids(missing_id)
    keys_df = create_df(
        spark, "doc_id bigint, copy int", [(3, 0), (3, 1), (555, 0), (None, 0)]
    )
    assert collect_sorted_tuples(
        read_token_store(spark, str(path), keys_df), "doc_id"
    ) == [(None,), (3,)]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(path), str(WORDS), 1)


def test_long_texts_with_adjacent_ids_do_not_skew_shards(spark, tmp_path):
    rows = [(n, "word " * (4000 if n < 40 else 1)) for n in range(2000)]
    write_token_store(
        documents(spark, rows), str(tmp_path), str(WORDS), 1, shard_text_bytes=100_000
    )
    doc_shards = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "documents")), "doc_id", "shard"
    )
    text_bytes = Counter()
    for doc_id, shard in doc_shards:
        text_bytes[shard] += len(rows[doc_id][1])
    assert [doc_id for doc_id, _ in doc_shards] == list(range(2000))
    assert max(text_bytes.values()) <= 250_000


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), str(WORDS), 1)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(KeyError):
        TokenStore(str(tmp_path)).ids(1)


def test_token_ids_query_returns_offsets_and_checksums(spark):
    expected, start = [], 0
    for doc_id, text, _ in sorted(load_sample_documents()):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_tuples(
            queries.token_ids(spark, get_data_dir(SAMPLE_SCALE)),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
