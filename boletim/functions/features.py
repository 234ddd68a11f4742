"""Feature expressions for candidates and schools."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from boletim.functions import literal, quoted
from boletim.layout import FLAGS, NETWORKS, SCORES, SOCIO_ITEMS

# Inclusive upper bound of each age band except the last, which is open-ended.
AGE_BAND_UPPER_BOUNDS = (17, 19, 24)


def _sum_non_null_sql(terms: Sequence[str]) -> str:
    return " + ".join(f"coalesce({term}, 0)" for term in terms)


def _mean_non_null_sql(terms: Sequence[str]) -> str:
    return f"try_divide({_sum_non_null_sql(terms)}, {' + '.join(f'int({term} IS NOT NULL)' for term in terms)})"


def _min_max_scale_sql(name: str, lower: int, upper: int) -> str:
    column = quoted(name)
    return f"if({column} >= {lower} AND {column} <= {upper}, ({column} - {lower}) / {upper - lower}, NULL)"


def sum_non_null(columns: Sequence[str]) -> Column:
    """Sum the non-null values in each row, returning 0 if all are null."""
    return F.expr(_sum_non_null_sql([quoted(name) for name in columns]))


def overall_score(score_columns: Sequence[str] = SCORES) -> Column:
    """Average a candidate's non-null subject scores, returning null if all are null."""
    return F.expr(_mean_non_null_sql([quoted(name) for name in score_columns]))


def infra_index(flag_columns: Sequence[str] = FLAGS) -> Column:
    """Count a school's facilities (lab, library, internet). Null flags count as 0."""
    return sum_non_null(flag_columns)


def scaled_item(name: str, lower: int, upper: int) -> Column:
    """Min-max scale a questionnaire answer to [0, 1]. Out-of-range answers become null."""
    return F.expr(_min_max_scale_sql(name, lower, upper))


def socio_index(items: Mapping[str, tuple[int, int]] = SOCIO_ITEMS) -> Column:
    """Compute the socio-economic index (0 to 1): the mean of the scaled valid answers in integer columns ``items``."""
    return F.expr(
        _mean_non_null_sql(
            [_min_max_scale_sql(name, *bounds) for name, bounds in items.items()]
        )
    )


def possible_socio_index_values(
    items: Mapping[str, tuple[int, int]] = SOCIO_ITEMS,
) -> list[float]:
    """Enumerate the small set of values that :func:`socio_index` can take, in ascending order."""
    scales = (
        [None, *(step / (upper - lower) for step in range(upper - lower + 1))]
        for lower, upper in items.values()
    )
    valid_answers = (
        [answer for answer in answers if answer is not None]
        for answers in product(*scales)
    )
    return sorted({sum(answers) / len(answers) for answers in valid_answers if answers})


def age_band_labels(upper_bounds: Sequence[int] = AGE_BAND_UPPER_BOUNDS) -> list[str]:
    """Return the age band labels from youngest to oldest, such as ``<=17``, ``18-19`` and ``>=25``."""
    middle_labels = [
        f"{previous + 1}-{upper}"
        for previous, upper in zip(upper_bounds, upper_bounds[1:])
    ]
    return [f"<={upper_bounds[0]}", *middle_labels, f">={upper_bounds[-1] + 1}"]


def age_band(name: str, upper_bounds: Sequence[int] = AGE_BAND_UPPER_BOUNDS) -> Column:
    """Map an integer age to its band label, preserving nulls."""
    conditions = [*(f"<= {upper}" for upper in upper_bounds), f"> {upper_bounds[-1]}"]
    cases = (
        f"WHEN {quoted(name)} {condition} THEN {literal(band)}"
        for condition, band in zip(conditions, age_band_labels(upper_bounds))
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def bucket(name: str, lower: float, upper: float, n_buckets: int) -> Column:
    """Assign equal-width buckets numbered from 1. The last includes ``upper``; out-of-range values become null."""
    column = quoted(name)
    bucket_sql = f"int(least(width_bucket({column}, {lower}D, {upper}D, {n_buckets}), {n_buckets}))"
    return F.expr(
        f"if({column} >= {lower}D AND {column} <= {upper}D, {bucket_sql}, NULL)"
    )


def socio_bucket(name: str = "socio_index", n_buckets: int = 5) -> Column:
    return bucket(name, 0, 1, n_buckets)


def network_label(name: str, labels: Mapping[str, str] = NETWORKS) -> Column:
    cases = (
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return F.expr(f"CASE string({quoted(name)}) {' '.join(cases)} END")
