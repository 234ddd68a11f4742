"""Year-over-year changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.moments import zero_if_negligible
from boletim.layout import FLAG_SOURCES, MEANS, SUBJECTS
from boletim.operators.schools import subject_statistics


def with_previous_year(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` with the previous calendar year's value, or null if that year is missing.

    ``df`` must have one row per ``keys`` and ``ano``, so window size is bounded by the number of
    years. Call this before any filter that could drop a key's previous year. Existing
    ``previous_<column>`` columns are left unchanged.
    """
    columns = [name for name in columns if f"previous_{name}" not in df.columns]
    window = Window.partitionBy(*keys).orderBy("ano")
    is_consecutive = F.lag("ano").over(window) + 1 == F.col("ano")
    return df.withColumns(
        {
            f"previous_{name}": F.when(is_consecutive, F.lag(name).over(window))
            for name in columns
        }
    )


def year_over_year_change(name: str) -> Column:
    """Return column ``name`` minus the previous year's value added by :func:`with_previous_year`."""
    return F.col(name) - F.col(f"previous_{name}")


def municipality_trends(
    candidates: DataFrame, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Return each municipality's mean score per subject and year, with the previous year's mean and the delta."""
    means = subject_statistics(
        candidates.filter(F.col("codigo_municipio").isNotNull()),
        ["ano", "codigo_municipio"],
        subjects,
        count_inscritos="count(*)",
        mean_score="avg({})",
    )
    return with_previous_year(
        means, ["codigo_municipio", "subject"], ["mean_score"]
    ).select(
        *means.columns,
        F.col("previous_mean_score").alias("previous_mean"),
        zero_if_negligible(year_over_year_change("mean_score")).alias("delta"),
    )


def school_history(
    schools: DataFrame, school_code: str | None = None, until: int | None = None
) -> DataFrame:
    """Return each school's yearly time series, optionally limited to ``school_code`` and years through ``until``."""
    if school_code is not None:
        schools = schools.filter(F.col("co_escola") == school_code)
    if until is not None:
        schools = schools.filter(F.col("ano") <= until)
    return with_previous_year(schools, ["co_escola"], ["avg_mt", "infra_index"]).select(
        "co_escola",
        "ano",
        *MEANS,
        "count_inscritos",
        "infra_index",
        zero_if_negligible(year_over_year_change("avg_mt")).alias("delta_mt"),
        year_over_year_change("infra_index").alias("delta_infra"),
    )


def upgrade_effect(schools: DataFrame, score_column: str = "avg_mt") -> DataFrame:
    """Compute the difference in differences between schools that gained a facility and those that still lack it."""
    lagged = with_previous_year(
        schools, ["co_escola"], [score_column, *FLAG_SOURCES.values()]
    )
    factors = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.col(f"previous_{flag}").alias("had"),
            F.col(flag).alias("has"),
        )
        for factor, flag in FLAG_SOURCES.items()
    ]
    is_treated = F.col("has") == 1
    score_change = F.col("change")
    return (
        lagged.select(
            "ano",
            year_over_year_change(score_column).alias("change"),
            F.inline(F.array(*factors)),
        )
        .filter(score_change.isNotNull() & (F.col("had") == 0))
        .groupBy("ano", "factor")
        .agg(
            F.count_if(is_treated).alias("n_gained"),
            F.count_if(~is_treated).alias("n_control"),
            F.avg(F.when(is_treated, score_change)).alias("change_gained"),
            F.avg(F.when(~is_treated, score_change)).alias("change_control"),
        )
        .withColumn("effect", F.col("change_gained") - F.col("change_control"))
    )
