"""Helpers for joining results back to document rows, preserving extra columns and handling duplicate ids."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions import quoted
from boletim.operators.skew import fits_broadcast, salted_join
from boletim.workspace import stage

# Number of 64-bit cells in the Bloom filter. The false positive rate is about 4% at eight million keys.
SIEVE_CELLS = 2**20

_BITS_PER_KEY = 3


def document_key(*extra_key_cols: str) -> Column:
    """Build a document's join key from its id, text hash and ``extra_key_cols``. The struct makes joins null-safe."""
    return F.struct(
        "doc_id", F.xxhash64("text").alias("text_hash"), *extra_key_cols
    ).alias("key")


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    extra_key_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``findings`` on ``key``.

    ``how`` is ``inner``, ``left`` or ``left_anti``. Texts are not shuffled if ``findings`` is small
    enough to broadcast, so stage it first for the size check. Otherwise a Bloom filter of its keys
    (at most ``SIEVE_CELLS`` rows) is broadcast, and only the texts that pass it are shuffled.
    """
    packed = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"), document_key(*extra_key_cols)
    )
    if fits_broadcast(findings):
        return packed.join(F.broadcast(findings), "key", how)
    candidates, unmatched = _split_by_key_filter(packed, findings)
    joined = salted_join(candidates, findings, ["key"], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_key_filter(
    packed: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter of the keys in ``findings``."""
    cell = F.pmod(F.xxhash64("key"), F.lit(SIEVE_CELLS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(key, {bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = stage(
        findings.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(mask) == mask)
    return packed.join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    ), packed.join(F.broadcast(bloom_filter), might_contain, "left_anti")


def unpack(
    packed: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_columns``, replacing same-named columns in place (case-insensitive)."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (extra_columns or {}).items()
    }
    return packed.select(*columns.values())


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add several columns derived from an expensive expression ``value``, evaluating it only once."""
    packed = df.select(
        F.struct(*map(quoted, df.columns)).alias("row"), value.alias("value")
    )
    return unpack(packed, derive_columns(F.col("value")))


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, extra_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each document ``copies`` times, as given by ``copy_counts``, which must list every document ``key``.

    ``copy_counts.n_rows`` is the number of rows in ``docs`` with that key; they are deduplicated before
    replication. Unique rows with one copy need no join match, so the cost scales with the remaining rows.
    """
    changes = stage(copy_counts.filter("copies != 1 OR n_rows > 1"))
    selected = (
        join_findings(docs, changes, "left", extra_key_cols)
        .fillna(1, ["copies", "n_rows"])
        .filter("copies > 0")
    )
    if not changes.filter("copies > 0 AND n_rows > 1").isEmpty():
        selected = selected.filter("n_rows = 1").unionByName(
            selected.filter("n_rows > 1").dropDuplicates(["key"])
        )
    return unpack(selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))))
