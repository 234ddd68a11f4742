"""Dashboard filters, applied to a single request or to all saved views in one batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.features import possible_socio_index_values
from boletim.functions.moments import (
    merge_partial_sums,
    pooled_mean,
    pooled_means,
    score_sums,
    sum_columns,
    total,
)
from boletim.layout import MEANS, SCHOOL_KEY, SUBJECTS
from boletim.operators.distributions import BOX_COLUMNS, frequency_box_plots
from boletim.operators.maps import with_coordinates
from boletim.operators.schools import (
    with_district,
    with_results,
    with_school_attributes,
)
from boletim.operators.skew import many_to_many_join, lookup_join, salted_join
from boletim.workspace import stage

MAX_COMPARED = 3
COMPARED_METRICS = (*MEANS, "count_inscritos", "infra_index")


@dataclass(frozen=True)
class Filters:
    """The state of the filter bar. Filters are combined with AND, and an unset filter matches every row.

    They apply to any table that has the filtered columns. The age band exists only for
    candidates, so apply it before aggregating.
    """

    years: Sequence[int] = ()
    network: str | None = None
    district: str | None = None
    municipality: str | None = None
    schools: Sequence[str] = ()
    age_band: str | None = None
    socio_min: float | None = None
    socio_max: float | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        for name, values in (("ano", self.years), ("co_escola", self.schools)):
            if values:
                df = df.filter(F.col(name).isin(list(values)))
        equality_filters = {
            "diretoria": self.district,
            "codigo_municipio": self.municipality,
            "faixa_etaria": self.age_band,
        }
        for name, value in equality_filters.items():
            if value is not None:
                df = df.filter(F.col(name) == value)
        if self.network is not None:
            df = df.filter(F.lower("rede") == self.network.lower())
        if self.socio_min is not None:
            df = df.filter(F.col("socio_index") >= self.socio_min)
        if self.socio_max is not None:
            df = df.filter(F.col("socio_index") <= self.socio_max)
        return df


def restrict_to_schools(df: DataFrame, selected_schools: DataFrame) -> DataFrame:
    """Cross-filter ``df`` to the rows whose ``co_escola`` is in ``selected_schools``."""
    return df.join(selected_schools.select("co_escola"), "co_escola", "left_semi")


def evaluate_views(
    views: DataFrame,
    schools: DataFrame,
    candidates: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Return the count and mean maths score of the candidates matching each saved view's filters.

    Testing every view against every candidate would be a cross join. Instead, candidates are
    pre-aggregated and expanded into a cube in which a null dimension means "unset", so views can be
    matched with an equi-join. The socio-economic range is then applied to one row per index value,
    of which there are only a few dozen.
    """
    # A list of years becomes one lookup per year; a list containing only nulls matches nothing.
    years = F.when(_is_unset("anos"), F.expr("array(int(NULL))")).otherwise(
        _distinct_non_null("anos")
    )
    filter_key_expr = "struct(ano, lower(rede) AS rede, faixa_etaria, diretoria, co_municipio AS codigo_municipio)"
    view_filters = views.withColumn("ano", F.explode_outer(years)).select(
        "visao_id",
        F.expr(filter_key_expr).alias("filters"),
        (_is_unset("anos") | F.isnotnull("ano")).alias("possible"),
        "socio_min",
        "socio_max",
    )
    view_filters = stage(view_filters)

    dimensions = ["ano", "rede", "faixa_etaria", "diretoria", "codigo_municipio"]
    # Grouping by both school and socio-economic index would barely reduce the row count. Join the
    # network first so that each task can partially aggregate straight into the few final groups.
    networks = stage(schools.select(*SCHOOL_KEY, F.lower("rede").alias("rede")))
    enriched = with_school_attributes(candidates, networks, ["rede"])
    grouped = enriched.groupBy(
        "ano", "rede", "codigo_municipio", "faixa_etaria", "socio_index"
    )
    cube = with_district(
        grouped.agg(F.count("*").alias("n_candidates"), *score_sums(["mt"])),
        municipalities,
    )
    for name in dimensions:
        # A null dimension value never matches a set filter, so emit it only once, as "unset".
        cube = cube.withColumn(
            name,
            F.expr(f"explode(if({name} IS NULL, array(NULL), array({name}, NULL)))"),
        )
    filter_keys = view_filters.select("filters").distinct()
    totals = (
        lookup_join(
            cube.withColumn("filters", F.struct(*dimensions)),
            filter_keys,
            ["filters"],
            "inner",
        )
        .groupBy("filters", "socio_index")
        .agg(*merge_partial_sums(["n_candidates", *sum_columns(["mt"])]))
    )

    match_condition = """
        possible AND (socio_min IS NULL OR socio_index >= socio_min) AND (socio_max IS NULL OR socio_index <= socio_max)
    """
    return (
        salted_join(view_filters, totals, ["filters"])
        .groupBy("visao_id")
        .agg(
            total(F.when(F.expr(match_condition), F.col("n_candidates"))).alias(
                "n_candidates"
            ),
            pooled_mean("mt", match_condition).alias("avg_mt"),
        )
    )


def selection_results(
    views: DataFrame, schools: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Aggregate the results of all candidates in each saved view's selected schools, per view and year."""
    school_sums = with_results(
        schools.select(*SCHOOL_KEY),
        candidates,
        F.count("*").alias("n_candidates"),
        *score_sums(),
    )
    selections = views.select(
        "visao_id", "anos", F.explode(_distinct_non_null("escolas")).alias("co_escola")
    )
    return (
        salted_join(selections, school_sums, ["co_escola"], "inner")
        .filter(_is_unset("anos") | F.array_contains("anos", F.col("ano")))
        .groupBy("visao_id", "ano")
        .agg(
            F.count("*").alias("n_schools"),
            total("n_candidates").alias("n_candidates"),
            *pooled_means(),
        )
    )


def linked_panels(
    views: DataFrame,
    schools: DataFrame,
    candidates: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Return box plot statistics, rank and coordinates per saved view, selected school, year and subject.

    Years, network, municipality and district filter the selected schools. The age band and the
    socio-economic range filter their candidates. Views with the same candidate filters for a school share
    one box plot query, and ranges that match the same index values are treated as identical.
    Queries are joined to score frequencies rather than candidates, which bounds the work even for a popular school.
    """
    school_attributes = with_coordinates(with_district(schools, municipalities))
    school_attributes = stage(
        school_attributes.select(
            *SCHOOL_KEY, "rede", "diretoria", "latitude", "longitude"
        )
    )
    selections = views.withColumns(_snapped_socio_bounds()).select(
        "visao_id",
        F.struct("anos", "rede", "diretoria", "co_municipio").alias("bar"),
        F.struct("faixa_etaria", "socio_min", "socio_max").alias("asked"),
        F.explode(_distinct_non_null("escolas")).alias("co_escola"),
    )
    school_filter = (
        _is_unset("bar.anos") | F.array_contains("bar.anos", F.col("ano"))
    ) & F.expr(
        """
        (bar.rede IS NULL OR lower(bar.rede) = lower(rede))
        AND (bar.diretoria IS NULL OR bar.diretoria = diretoria)
        AND (bar.co_municipio IS NULL OR bar.co_municipio = codigo_municipio)
        """
    )
    view_schools = lookup_join(
        selections, school_attributes, ["co_escola"], "inner"
    ).filter(school_filter)
    view_schools = stage(view_schools.drop("bar", "rede", "diretoria"))

    queries = view_schools.select(*SCHOOL_KEY, "asked").distinct()
    queries = stage(queries.withColumn("question", F.monotonically_increasing_id()))
    join_key = F.struct(*SCHOOL_KEY).alias("school")
    matched_candidates = lookup_join(
        candidates, queries.select(*SCHOOL_KEY).distinct(), SCHOOL_KEY, "left_semi"
    )
    scores = matched_candidates.select(
        join_key,
        "faixa_etaria",
        "socio_index",
        *(F.col(f"nota_{s}").alias(s) for s in SUBJECTS),
    )
    scores = scores.unpivot(
        scores.columns[:3], list(SUBJECTS), "subject", "value"
    ).dropna(subset="value")
    score_counts = stage(scores.groupBy(*scores.columns).count())
    matched_counts = many_to_many_join(
        score_counts, queries.select(join_key, "asked", "question"), "school"
    ).filter(
        """
        (asked.faixa_etaria IS NULL OR asked.faixa_etaria = faixa_etaria)
        AND (asked.socio_min IS NULL OR socio_index >= asked.socio_min)
        AND (asked.socio_max IS NULL OR socio_index <= asked.socio_max)
        """
    )
    frequencies = matched_counts.groupBy("question", "subject", "value").agg(
        F.sum("count").alias("n")
    )
    box_plots = frequency_box_plots(
        frequencies, ["question", "subject"]
    ).withColumnRenamed("size", "n_scored")
    # Each window partition is bounded by one view's school selection, which came from a single row.
    rank_window = Window.partitionBy("visao_id", "ano", "subject").orderBy(
        F.round("mean_score", 6).desc(), "co_escola"
    )
    return view_schools.join(
        queries.join(box_plots, "question"), [*SCHOOL_KEY, "asked"]
    ).select(
        *(
            "visao_id",
            "ano",
            "co_escola",
            "subject",
            "n_scored",
            "mean_score",
            *BOX_COLUMNS,
        ),
        F.row_number().over(rank_window).alias("pos"),
        "latitude",
        "longitude",
    )


def _snapped_socio_bounds() -> dict[str, Column]:
    """Snap a view's bounds inwards to the nearest possible index value, or to an out-of-range sentinel if none."""
    values = F.lit(possible_socio_index_values())
    lower_bound = F.coalesce(
        F.array_min(F.filter(values, lambda value: value >= F.col("socio_min"))),
        F.lit(2.0),
    )
    upper_bound = F.coalesce(
        F.array_max(F.filter(values, lambda value: value <= F.col("socio_max"))),
        F.lit(-1.0),
    )
    bounds = {"socio_min": lower_bound, "socio_max": upper_bound}
    return {name: F.when(F.isnotnull(name), bound) for name, bound in bounds.items()}


def oversized_comparisons(views: DataFrame) -> DataFrame:
    """Return the saved views that select more than ``MAX_COMPARED`` schools."""
    school_counts = views.select(
        "visao_id", F.array_size(_distinct_non_null("escolas")).alias("n_schools")
    )
    return school_counts.filter(F.col("n_schools") > MAX_COMPARED).withColumn(
        "reason", F.lit(f"at most {MAX_COMPARED} schools can be compared")
    )


def compare_views(views: DataFrame, schools: DataFrame, default_year: int) -> DataFrame:
    """Return one row per metric and one column per school for each saved view that selects one to three schools.

    Schools appear in selection order. Each view uses its latest year, falling back to ``default_year``.
    """
    school_codes = _distinct_non_null("escolas")
    selections = views.filter(
        F.array_size(school_codes).between(1, MAX_COMPARED)
    ).select(
        "visao_id",
        F.coalesce(F.array_max("anos"), F.lit(default_year)).alias("ano"),
        F.posexplode(school_codes).alias("slot", "co_escola"),
    )
    metrics = schools.select(
        "ano", "co_escola", *(F.col(name).cast("double") for name in COMPARED_METRICS)
    )
    values = [
        F.max(F.when(F.col("slot") == i, F.col("value"))).alias(f"value_{i + 1}")
        for i in range(MAX_COMPARED)
    ]
    return (
        salted_join(selections, metrics, ["ano", "co_escola"])
        .unpivot(["visao_id", "ano", "slot"], list(COMPARED_METRICS), "metric", "value")
        .groupBy("visao_id", "metric", "ano")
        .agg(*values)
    )


def compare_schools(schools: DataFrame, codes: Sequence[str], year: int) -> DataFrame:
    """Compare one to three schools from a school table side by side, with one row per metric."""
    if not 1 <= len(set(codes)) <= MAX_COMPARED:
        raise ValueError(
            f"Choose between 1 and {MAX_COMPARED} schools, not {len(set(codes))}."
        )
    request = schools.sparkSession.range(1).select(
        F.col("id").alias("visao_id"),
        F.lit([year]).alias("anos"),
        F.lit(list(codes)).alias("escolas"),
    )
    return compare_views(
        request, Filters(years=[year], schools=codes).apply(schools), year
    ).drop("visao_id")


def _is_unset(array_column: str) -> Column:
    return F.col(array_column).isNull() | (F.size(array_column) == 0)


def _distinct_non_null(array_column: str) -> Column:
    return F.array_distinct(F.array_compact(array_column))
