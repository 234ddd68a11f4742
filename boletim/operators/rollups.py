"""Rollups and cubes for drill-down and fast filtering.

Candidates are pre-aggregated to partial sums per school before the grouping sets expand the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.moments import (
    merge_partial_sums,
    pooled_mean,
    pooled_means,
    score_sums,
    sum_columns,
)
from boletim.layout import SCHOOL_KEY, SUBJECTS
from boletim.operators.schools import with_district

GEO_LEVELS = {
    "ano": "ano",
    "diretoria": "diretoria",
    "municipio": "codigo_municipio",
    "escola": "co_escola",
}


def geo_rollup(
    candidates: DataFrame, municipalities: DataFrame, subject: str = "media"
) -> DataFrame:
    """Roll up candidate counts and mean scores by year, district, municipality and school code."""
    school_sums = candidates.groupBy(*SCHOOL_KEY).agg(
        F.count("*").alias("n_candidates"), *score_sums([subject])
    )
    dimensions = list(GEO_LEVELS.values())
    levels_from_finest = F.array(*map(F.lit, reversed(GEO_LEVELS)))
    return (
        with_district(school_sums, municipalities)
        .groupingSets(
            [dimensions[: depth + 1] for depth in range(len(dimensions))], *dimensions
        )
        .agg(
            levels_from_finest[F.bit_count(F.grouping_id())].alias("level"),
            *merge_partial_sums(["n_candidates"]),
            F.sum(f"n_{subject}").alias("n_scored"),
            pooled_mean(subject).alias(f"nota_{subject}"),
        )
        .select("level", *dimensions, "n_candidates", "n_scored", f"nota_{subject}")
    )


def filter_cells(
    schools: DataFrame, candidates: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute candidate counts and score sums per year, network, district, municipality and age band.

    Age bands have low cardinality, so even a large school contributes only a few rows to the join.
    """
    partial_sum_cols = ["n_candidates", *sum_columns()]
    cells = (
        candidates.groupBy(*SCHOOL_KEY, "faixa_etaria")
        .agg(F.count("*").alias("n_candidates"), *score_sums())
        .join(schools.select(*SCHOOL_KEY, "rede"), list(SCHOOL_KEY), "left")
        .groupBy("ano", "rede", "codigo_municipio", "faixa_etaria")
        .agg(*merge_partial_sums(partial_sum_cols))
    )
    return with_district(cells, municipalities)


def filter_cube(
    schools: DataFrame, candidates: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute counts and means per year for every combination of the network, district and age filters.

    ``rolled`` is a bitmask that distinguishes subtotals from null dimension values: 4 if the row is
    aggregated over all networks, 2 over all districts and 1 over all ages.
    """
    dimensions = ["rede", "diretoria", "faixa_etaria"]
    return (
        filter_cells(schools, candidates, municipalities)
        .groupingSets(
            [["ano", *subset] for subset in subsets(dimensions)], "ano", *dimensions
        )
        .agg(
            F.grouping_id().cast("int").alias("rolled"),
            *merge_partial_sums(["n_candidates"]),
            *pooled_means(),
        )
        .select(
            "ano",
            "rolled",
            *dimensions,
            "n_candidates",
            *(f"avg_{subject}" for subject in SUBJECTS),
        )
    )


def subsets(names: list[str]) -> list[list[str]]:
    return [
        [name for i, name in enumerate(names) if mask >> i & 1]
        for mask in range(2 ** len(names))
    ]
