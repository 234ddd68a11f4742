"""Change detection between full input tables and a job's last published state, by year and municipality.

Input tables have no change log, so each *unit* (a year and municipality) gets a digest: the sum of
its row hashes. This takes one scan and shuffles one row per unit and task. The digest is independent
of row order and detects inserted, duplicated, updated and deleted rows.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.layout import PARTITION_COLUMNS
from boletim.sources.tables import build_partition_filter
from boletim.workspace import stage


class Changes(NamedTuple):
    """The ``years`` with at least one changed unit, and a filter matching the ``unchanged`` units in those years."""

    years: list[int]
    unchanged: Column


def unit_digests(tables: Sequence[DataFrame]) -> DataFrame:
    """Compute each unit's ``digest`` across all ``tables``, which must not contain personal data."""

    def hash_rows(table_index: int, table: DataFrame) -> DataFrame:
        # Spark's hashes skip nulls, so include null flags to detect a value moving to an adjacent null column.
        row_hash = F.xxhash64(
            F.lit(table_index), *table.columns, *map(F.isnull, table.columns)
        )
        return table.select(
            *PARTITION_COLUMNS, row_hash.cast("decimal(28)").alias("digest")
        )

    row_hashes = reduce(
        DataFrame.unionByName,
        (hash_rows(index, table) for index, table in enumerate(tables)),
    )
    return row_hashes.groupBy(*PARTITION_COLUMNS).agg(F.sum("digest").alias("digest"))


def detect_changes(previous: DataFrame, current: DataFrame) -> Changes:
    """Compare two stored sets of :func:`unit_digests`. A unit present in only one of them counts as changed."""
    digest_counts = stage(
        previous.unionByName(current).groupBy(*PARTITION_COLUMNS, "digest").count()
    )
    changed_years = sorted(
        digest_counts.filter("count = 1").agg(F.collect_set("ano")).first()[0]
    )
    unchanged_units = digest_counts.filter(
        (F.col("count") == 2) & F.col("ano").isin(changed_years)
    )
    return Changes(
        changed_years, build_partition_filter(unchanged_units, PARTITION_COLUMNS)
    )
