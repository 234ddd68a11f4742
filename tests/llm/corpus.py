"""Small synthetic corpora and pure-Python reference helpers for testing the operators."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, create_df

DOCS_DDL = "doc_id bigint, text string, source string"
SAMPLE_SCALE = "sf0.001"

# Names that collide with the operators' internal and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "value",
    "copies",
    "n_rows",
    "words",
    "size",
    "node",
    "Score",
    "secrets",
    "_salt",
    "a.b`c",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def build_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with nulls in each column, blank and long texts, odd whitespace and case, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        " Straße ÉTÉ \x0bİ\x0c😀\x00 X\x1cy ",
        " ".join(generate_words(99, 30_000)),
    ]
    rows = [(first_id + n, text, "odd") for n, text in enumerate(texts)]
    duplicate_row = (first_id + 50, "this very row is there two times over", None)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 50, "another text under the same id", "odd"),
        (None, "a text with no id", None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples and add the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(spark, DOCS_DDL, [(*row, "web")[:3] for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def load_sample_table(name: str, scale: str = SAMPLE_SCALE) -> list[dict]:
    return pq.read_table(Path(get_data_dir(scale)) / f"{name}.parquet").to_pylist()


def load_sample_documents() -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in load_sample_table("documents")
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each entry's connected component. Edges are pairs of indices into ``ids``."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for index in components[dst]:
                components[index] = components[src]
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
