"""Build the dashboard's cards, charts and insights for a given set of filters and subject.

The exam data is scanned once and aggregated per school. All panels except the box plots derive from that result.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from boletim.layout import FLAGS, MEANS, SCHOOL_KEY, SUBJECTS
from boletim.operators import distributions, kpis, maps, priorities, regression, trends
from boletim.operators.conform import add_missing_columns
from boletim.operators.schools import school_table, with_district
from boletim.operators.views import Filters
from boletim.sources.exports import export_json
from boletim.workspace import stage

_COORDINATES = ("nu_latitude", "nu_longitude")
_SCHOOL_COLUMNS = (*SCHOOL_KEY, "nome", *_COORDINATES, *FLAGS, "infra_index")
_RESULT_COLUMNS = (
    *MEANS,
    "nota_media",
    "socio_index",
    "count_inscritos",
    *kpis.CARD_MEASURES,
)


def build_panels(
    schools: DataFrame,
    candidates: DataFrame,
    municipalities: DataFrame,
    filters: Filters,
    subject: str | None = None,
) -> dict[str, DataFrame]:
    """Return all panels keyed by name. ``subject`` applies to all except the cards, history and insights.

    The age band filters candidates. The other filters select schools, which are then compared
    with one another. Previous-year values are added before schools are filtered, so a school keeps its
    year-over-year change even if its previous year is filtered out. The year filter is applied last.
    """
    if subject not in (None, *SUBJECTS):
        raise ValueError(f"The subject must be one of {SUBJECTS}, not {subject!r}.")
    subjects = [subject] if subject else SUBJECTS
    mean_column = f"avg_{subject or 'mt'}"
    score_column = mean_column if subject else "nota_media"

    filtered_candidates = Filters(age_band=filters.age_band).apply(candidates)
    table = school_table(
        add_missing_columns(schools, _COORDINATES),
        filtered_candidates,
        *kpis.card_measures(),
    )
    lag_columns = list(dict.fromkeys(["avg_mt", mean_column, "infra_index"]))
    table = trends.with_previous_year(
        with_district(table, municipalities), ["co_escola"], lag_columns
    )
    filtered_schools = replace(filters, years=(), age_band=None).apply(table)
    filtered_schools = stage(
        filtered_schools.select(
            *_SCHOOL_COLUMNS,
            *_RESULT_COLUMNS,
            *(f"previous_{name}" for name in lag_columns),
        )
    )
    year_filter = Filters(years=filters.years)
    panels = {
        "cards": kpis.headline_cards(filtered_schools),
        "between_schools": kpis.between_schools(filtered_schools, subjects),
        "low_infra_gap": kpis.low_infra_gap(filtered_schools, subjects),
        "scatter": regression.socio_trend(filtered_schools, score_column),
        "box_plots": distributions.school_boxplot(
            filtered_schools, year_filter.apply(filtered_candidates), subject or "mt"
        ),
        "heat_map": kpis.infra_correlation(filtered_schools, subjects=subjects),
        "map": maps.school_features(filtered_schools, score_column),
        "ranking": priorities.rank_schools(filtered_schools, score_column),
        "history": trends.school_history(filtered_schools),
        "at_risk": priorities.find_at_risk_schools(filtered_schools, mean_column),
        "insights": priorities.build_insights(filtered_schools),
        "intervention_plan": priorities.intervention_plan(
            filtered_schools, mean_column
        ),
    }
    return {name: year_filter.apply(panel) for name, panel in panels.items()}


def export_panels(
    schools: DataFrame,
    candidates: DataFrame,
    municipalities: DataFrame,
    filters: Filters,
    output_path: str,
    subject: str | None = None,
) -> dict[str, DataFrame]:
    """Write the :func:`build_panels` output as JSON Lines, in a new directory per panel and year, and read it back."""
    panels = build_panels(schools, candidates, municipalities, filters, subject)
    return {
        name: export_json(panel, f"{output_path}/{name}", ["ano"])
        for name, panel in panels.items()
    }
