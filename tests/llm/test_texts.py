"""Test the tokenization, chunking and connected components utilities shared by several operators."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from boletim.llm.components import connected_components
from boletim.llm.texts import to_byte_buffer, iter_text_chunks, count_words, split_words
from tests.llm.corpus import find_component_min_ids, words_of
from tests.support import create_df, collect_sorted_tuples


@given(
    st.lists(
        st.none() | st.text("aZÉ😀 \t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12),
        max_size=8,
    ),
    st.integers(1, 30),
)
def test_chunking_preserves_all_texts_bytes_and_words(texts, max_bytes):
    words, counts, encoded = [], [], []
    for chunk in iter_text_chunks(pa.array(texts, pa.string()), max_bytes):
        codes, vocabulary, bounds = split_words(chunk)
        words += [
            vocabulary.take(codes[start:end]).to_pylist()
            for start, end in zip(bounds, bounds[1:])
        ]
        counts += count_words(chunk).to_pylist()
        data, bounds = to_byte_buffer(chunk)
        encoded += [data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]
    assert words == [words_of(text) for text in texts]
    assert counts == [len(text_words) for text_words in words]
    assert encoded == [(text or "").encode() for text in texts]


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    rng, nodes = random.Random(1), list(range(300))
    rng.shuffle(nodes)
    chain = list(zip(nodes[:100], nodes[1:100]))
    star = [(nodes[100], leaf) for leaf in nodes[101:200]]
    edges = (
        chain
        + star
        + [tuple(rng.sample(nodes[200:], 2)) for _ in range(60)]
        + [(nodes[0], nodes[0])]
        + star[:5]
    )
    rng.shuffle(edges)
    expected = [
        (node, root)
        for node, root in enumerate(find_component_min_ids(list(range(300)), edges))
        if node != root
    ]
    assert (
        collect_sorted_tuples(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges), links_per_task=60
            )
        )
        == expected
    )
