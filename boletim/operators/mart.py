"""The school mart: every input census row joined to its candidates' mean scores.

Candidates are aggregated before the census join, so the exam is scanned once and only one
row per school and year is shuffled, however many candidates a school has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.features import sum_non_null
from boletim.functions.moments import means_from_sums, score_sums, sum_columns
from boletim.layout import MART_COLUMNS, MEANS, PARTITION_COLUMNS, SCHOOL_KEY, SCORES
from boletim.operators.conform import LayoutError, find_column, add_missing_columns
from boletim.operators.skew import lookup_join, salted_join
from boletim.workspace import stage


def score_measures() -> list[Column]:
    """Return aggregate expressions for each subject's mean (ignoring nulls) and the total candidate count."""
    means = [F.expr(f"avg({score}) AS {mean}") for score, mean in zip(SCORES, MEANS)]
    return [*means, F.expr("count(*) AS count_inscritos")]


def aggregate_scores(exam: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a normalised exam to subject means and a candidate count per ``keys``, including null keys."""
    return exam.groupBy(*keys).agg(*score_measures())


def join_scores(census: DataFrame, scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mart columns for each census row with a municipality. Measures are null if it has no candidates."""
    valid_census = add_missing_columns(census, ["co_escola"]).filter(
        "codigo_municipio IS NOT NULL"
    )
    attributes = [
        name for name in MART_COLUMNS if name in keys or name not in scores.columns
    ]
    if "co_escola" in keys:
        return (
            valid_census.select(*attributes)
            .join(scores, list(keys), "left")
            .select(*MART_COLUMNS)
        )
    # The join key may be skewed: one municipality can contain a large share of all schools.
    return lookup_join(valid_census.select(*attributes), stage(scores), keys).select(
        *MART_COLUMNS
    )


def school_mart(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Join a normalised exam and census across all their years and municipalities.

    A candidate counts towards a school only if they sat the exam in its municipality, so a full run
    equals the union of per-municipality runs. If the exam has no school column, every school
    gets its municipality's aggregates instead, and counts are no longer additive
    across schools.
    """
    keys = SCHOOL_KEY if find_column(exam, "co_escola") else PARTITION_COLUMNS
    if "co_escola" in keys and not find_column(census, "co_escola"):
        raise LayoutError(
            "The exam names schools but the census has no school column; "
            "drop co_escola from the exam to get municipality figures."
        )
    return join_scores(census, aggregate_scores(exam, *keys), keys)


def delivery_mart(exam: DataFrame, census: DataFrame) -> DataFrame:
    """Build the mart for each delivery (``remessa_id``), whose exam files may or may not have a school column.

    A school's candidates are those with its code, plus everyone in its municipality from files
    without a school column. The boolean ``names_school`` distinguishes the two cases.
    """
    area_keys = ["remessa_id", *PARTITION_COLUMNS]
    partial_cols = [*sum_columns(), "count_inscritos"]
    sums = stage(
        exam.groupBy(*area_keys, "co_escola", "names_school").agg(
            *score_sums(), F.count("*").alias(partial_cols[-1])
        )
    )
    school_sums = sums.filter("names_school").select(
        *area_keys, "co_escola", *partial_cols
    )
    area_sums = sums.filter("NOT names_school").select(
        *area_keys, *(F.col(name).alias(f"area_{name}") for name in partial_cols)
    )

    attributes = [
        "remessa_id",
        *(name for name in MART_COLUMNS if name not in (*MEANS, "count_inscritos")),
    ]
    valid_census = census.filter(F.col("codigo_municipio").isNotNull()).select(
        *attributes
    )
    joined = salted_join(
        salted_join(valid_census, area_sums, area_keys),
        school_sums,
        [*area_keys, "co_escola"],
    )
    return (
        joined.withColumns(
            {name: sum_non_null([name, f"area_{name}"]) for name in partial_cols}
        )
        .select(
            *attributes,
            *means_from_sums(),
            F.nullif("count_inscritos", F.lit(0)).alias("count_inscritos"),
        )
        .select("remessa_id", *MART_COLUMNS)
    )
