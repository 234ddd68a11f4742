"""Partial aggregates for rolling means up to any coarser grain.

Group means cannot be averaged again, and the candidate count is the wrong weight because it
includes absentees. Jobs therefore pre-aggregate candidates to a sum and a count per subject before
any join, and divide at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boletim.functions import ColumnOrName, quoted
from boletim.layout import SUBJECTS

# Floating-point summation can make equal means differ. Score changes within FLOAT_TOLERANCE are
# reported as zero, and values whose range is within _VARIATION_TOLERANCE are treated as constant.
FLOAT_TOLERANCE = 1e-6
_VARIATION_TOLERANCE = 1e-9


def sum_columns(subjects: Sequence[str] = SUBJECTS) -> list[str]:
    return [f"{prefix}_{subject}" for subject in subjects for prefix in ("sum", "n")]


def score_sums(subjects: Sequence[str] = SUBJECTS) -> list[Column]:
    """Return the ``sum_<subject>`` and ``n_<subject>`` aggregates over candidate scores."""
    aggs = {"sum": "sum", "n": "count"}
    return [
        F.expr(f"{agg}(nota_{subject}) AS {prefix}_{subject}")
        for subject in subjects
        for prefix, agg in aggs.items()
    ]


def merge_partial_sums(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that sum partial results, preserving their column names."""
    return [F.expr(f"sum({quoted(name)}) AS {quoted(name)}") for name in columns]


def total(count_column: ColumnOrName) -> Column:
    """Sum partial counts, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(count_column), F.lit(0))


def pooled_mean(subject: str, predicate: str = "true") -> Column:
    """Aggregate partial sums into a mean score over the rows matching the SQL ``predicate``."""
    return F.expr(_pooled_mean_sql(subject, predicate))


def pooled_means(subjects: Sequence[str] = SUBJECTS) -> list[Column]:
    return [
        F.expr(f"{_pooled_mean_sql(subject, 'true')} AS avg_{subject}")
        for subject in subjects
    ]


def _pooled_mean_sql(subject: str, predicate: str) -> str:
    return f"try_divide(sum(if({predicate}, sum_{subject}, NULL)), sum(if({predicate}, n_{subject}, NULL)))"


def means_from_sums(
    subjects: Sequence[str] = SUBJECTS, prefix: str = "avg"
) -> list[Column]:
    """Compute per-row means by dividing each subject's sum by its count."""
    return [
        F.expr(f"try_divide(sum_{subject}, n_{subject}) AS {prefix}_{subject}")
        for subject in subjects
    ]


def has_variation(column: ColumnOrName) -> Column:
    """Return an aggregate that checks whether the values differ by more than floating-point error."""
    return F.max(column) - F.min(column) > _VARIATION_TOLERANCE


def zero_if_negligible(difference: Column) -> Column:
    """Replace a difference between two means with 0 if it is within floating-point tolerance."""
    return F.when(F.abs(difference) <= FLOAT_TOLERANCE, 0.0).otherwise(difference)
