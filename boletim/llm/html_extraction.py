"""Extract the main text of web pages with a decision tree that classifies blocks as content or boilerplate."""

from collections.abc import Iterable
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm import decision_tree
from boletim.llm.decision_tree import Tree
from boletim.llm.html_blocks import BLOCK_SEPARATOR, extract_text_blocks
from boletim.llm.html_features import block_features
from boletim.llm.labelled_pages import load_bundled_examples
from boletim.llm.rows import with_derived_columns
from boletim.llm.texts import lengths_to_offsets, make_text_udf

MAX_LABELLED_PAGES = 2_000
MAX_DEPTH = 14
MIN_LEAF = 8


def fit_extractor(
    labelled_df: DataFrame | None = None, max_pages: int = MAX_LABELLED_PAGES
) -> Tree:
    """Fit the classifier on pages with ``html`` and expected main ``text``, defaulting to the bundled examples.

    Larger inputs are sampled down to the ``max_pages`` rows with the lowest hashes. Nulls are treated as empty.
    """
    if labelled_df is None:
        return _fit(load_bundled_examples())
    return _fit(
        labelled_df.select("html", "text")
        .orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
        .collect()
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the main content blocks of the full ``html``, in page order, separated by blank lines.

    Null or empty HTML and pages without an article yield an empty string. Each row is processed
    independently, including duplicates, without a shuffle and in time linear in its length. An empty
    DataFrame stays empty, and an existing ``text`` column is replaced.
    """
    extract_udf = make_text_udf(pages.sparkSession, partial(_extract, tree), "string")
    return with_derived_columns(pages, extract_udf("html"), lambda text: {"text": text})


def _fit(examples: Iterable[tuple[str | None, str | None]]) -> Tree:
    features, labels = [block_features([])], []
    for html, text in examples:
        blocks, main_texts = extract_text_blocks(html or ""), set(
            (text or "").split(BLOCK_SEPARATOR)
        )
        features.append(block_features(blocks))
        labels += [block.text in main_texts for block in blocks]
    return decision_tree.fit_tree(
        np.concatenate(features), np.array(labels, bool), MAX_DEPTH, MIN_LEAF
    )


def _extract(tree: Tree, pages: pa.Array) -> pa.Array:
    blocks_by_page = [extract_text_blocks(html) for html in pages.to_pylist()]
    is_main = tree.predict(
        np.concatenate([block_features([]), *map(block_features, blocks_by_page)])
    )
    page_ranges = pairwise(lengths_to_offsets([len(page) for page in blocks_by_page]))
    main_blocks = (
        compress(page, is_main[start:end])
        for page, (start, end) in zip(blocks_by_page, page_ranges)
    )
    return pa.array(
        [BLOCK_SEPARATOR.join(block.text for block in page) for page in main_blocks],
        pa.string(),
    )
