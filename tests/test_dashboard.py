"""Tests for map layers, insights, dashboard requests and undefined statistics."""

import json
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from boletim.layout import CENSUS_RAW_DDL, EXAM_RAW_DDL
from boletim.operators import priorities, trends, views
from boletim.operators.schools import school_table, to_candidates, to_schools
from boletim.operators.views import Filters
from boletim.queries import dashboard, indicators
from boletim.sources.exports import export_layers
from boletim.sources.inputs import Inputs
from tests import plain_files
from tests.support import (
    assert_same_rows,
    create_df,
    collect_records,
    collect_sorted_tuples,
)


def create_schools_and_candidates(spark, *schools: tuple):
    """Create school and candidate DataFrames from (year, school code, lab flag, maths scores) tuples."""
    census = [
        {
            "registro_id": n,
            "ano": year,
            "co_escola": code,
            "co_municipio": "1",
            "laboratorio_ciencias": lab,
        }
        for n, (year, code, lab, _) in enumerate(schools)
    ]
    exam = [
        {
            "ano": year,
            "co_escola": code,
            "co_municipio_prova": "1",
            "nu_nota_mt": str(score),
            "socio_renda": "8",
        }
        for year, code, _, scores in schools
        for score in scores
    ]
    return to_schools(create_df(spark, CENSUS_RAW_DDL, census)), to_candidates(
        create_df(spark, EXAM_RAW_DDL, exam)
    )


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_every_municipality_has_a_feature_in_every_year(spark, tables, tmp_path):
    candidates = collect_records(Inputs(spark, tables).candidates)
    expected = []
    municipalities = {
        row["co_municipio"]: row for row in plain_files.load(tables, "municipalities")
    }
    for year in {row["ano"] for row in candidates}:
        for code, municipality in municipalities.items():
            scores = [
                row["nota_media"]
                for row in candidates
                if (row["ano"], row["codigo_municipio"]) == (year, code)
            ]
            properties = {
                "ano": year,
                "codigo_municipio": code,
                "nome": municipality["no_municipio"],
            }
            has_geometry = parse_json_object(municipality["geometria"]) is not None
            expected.append(
                {
                    **properties,
                    "n_candidates": len(scores),
                    "nota_media": plain_files.mean(scores),
                    "has_geometry": has_geometry,
                }
            )

    features = dashboard.municipality_layer(spark, tables)
    assert_same_rows(features.drop("feature"), expected)
    for row in collect_records(features):
        assert json.loads(row["feature"]) == {
            "type": "Feature",
            "geometry": parse_json_object(
                municipalities[row["codigo_municipio"]]["geometria"]
            ),
            "properties": {
                name: row[name]
                for name in ("ano", "codigo_municipio", "nome", "nota_media")
            },
        }

    export_layers(features, str(tmp_path / "layers"))
    lines = [
        line
        for path in (tmp_path / "layers" / "ano=2023").glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(
        json.loads(line)["properties"]["codigo_municipio"] for line in lines
    ) == sorted(municipalities)


def test_schools_with_valid_coordinates_become_points(spark, tables):
    tooltip_columns = ("co_escola", "nota_media", "count_inscritos", "infra_index")
    expected = []
    for row in collect_records(Inputs(spark, tables).school_table):
        latitude = plain_files.number(row["nu_latitude"])
        longitude = plain_files.number(row["nu_longitude"])
        if (
            latitude is not None
            and longitude is not None
            and abs(latitude) <= 90
            and abs(longitude) <= 180
        ):
            expected.append(
                {
                    "latitude": latitude,
                    "longitude": longitude,
                    **{name: row[name] for name in ("ano", *tooltip_columns)},
                }
            )

    points = dashboard.school_layer(spark, tables)
    assert_same_rows(points.drop("feature"), expected)
    for row in collect_records(points):
        assert json.loads(row["feature"]) == {
            "type": "Feature",
            "geometry": {
                "type": "Point",
                "coordinates": [row["longitude"], row["latitude"]],
            },
            "properties": {name: row[name] for name in tooltip_columns},
        }


def test_insight_metrics_match_reference(spark, tables):
    schools_by_year, expected = defaultdict(dict), []
    for row in collect_records(
        Inputs(spark, tables).school_table.dropna(subset="avg_mt")
    ):
        schools_by_year[row["ano"]][row["co_escola"]] = row
    for year, schools in schools_by_year.items():
        means, previous_schools = [
            row["avg_mt"] for row in schools.values()
        ], schools_by_year.get(year - 1, {})
        low_infra_means, other_means = (
            [
                row["avg_mt"]
                for row in schools.values()
                if (row["infra_index"] <= 1) == is_low
            ]
            for is_low in (True, False)
        )
        score_drops = [
            previous_schools[code]["avg_mt"] - row["avg_mt"]
            for code, row in schools.items()
            if code in previous_schools and row["infra_index"] <= 1
        ]
        priority_scores = [
            (fmean(means) - row["avg_mt"])
            * row["count_inscritos"]
            * (3 - row["infra_index"])
            for row in schools.values()
        ]
        metrics = {
            "gap": (
                fmean(low_infra_means) - fmean(other_means)
                if low_infra_means and other_means
                else None
            ),
            "risk": float(sum(drop >= 0.8 * stdev(means) for drop in score_drops)),
            "priority": sum(max(value, 0.0) for value in sorted(priority_scores)[-5:]),
        }
        expected += [
            {"ano": year, "kind": kind, "figure": metric}
            for kind, metric in metrics.items()
        ]

    insights = indicators.insights(spark, tables)
    assert_same_rows(insights.select("ano", "kind", "figure"), expected)
    assert all(
        message and action
        for message, action in collect_sorted_tuples(insights, "message", "action")
    )


def test_year_over_year_deltas_are_null_after_missing_year(spark):
    table = school_table(
        *create_schools_and_candidates(
            spark,
            (2021, "A", "0", [500]),
            (2023, "A", "0", [400]),
            (2024, "A", "1", [450]),
            (2024, "B", "1", []),
        )
    )
    history = trends.school_history(table, "A")
    assert collect_sorted_tuples(history, "ano", "delta_mt", "delta_infra") == [
        (2021, None, None),
        (2023, None, None),
        (2024, 50.0, 1),
    ]
    assert collect_sorted_tuples(trends.school_history(table, until=2023), "ano") == [
        (2021,),
        (2023,),
    ]


def test_top_and_bottom_rankings_break_ties_by_lowest_school_code(spark):
    table = school_table(
        *create_schools_and_candidates(
            spark,
            (2023, "B", "0", [0.1, 0.2]),
            (2023, "A", "0", [0.15]),
            (2023, "C", "0", []),
        )
    )
    assert collect_sorted_tuples(
        priorities.rank_schools(table, k=1), "side", "co_escola"
    ) == [("bottom", "A"), ("top", "A")]


def test_views_filter_rows_and_compare_schools(spark, awkward):
    inputs = Inputs(spark, awkward)
    filters = Filters(
        years=[2023, 2024], municipality="3524902", age_band="<=17", socio_min=0.5
    )
    filtered_df = filters.apply(inputs.candidates)
    assert filtered_df.count() == sum(
        row["ano"] in (2023, 2024)
        and row["codigo_municipio"] == "3524902"
        and row["faixa_etaria"] == "<=17"
        and (row["socio_index"] or 0) >= 0.5
        for row in collect_records(inputs.candidates)
    )

    table = school_table(
        *create_schools_and_candidates(
            spark,
            (2023, "A", "1", [500]),
            (2023, "B", "0", [400, 300]),
            (2024, "A", "1", [1]),
        )
    )
    comparison = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            views.compare_schools(table, ["B", "A", "B"], 2023).drop("ano")
        )
    }
    assert comparison["avg_mt"] == (350.0, 500.0, None) and comparison[
        "count_inscritos"
    ] == (2.0, 1.0, None)
    with pytest.raises(ValueError, match="between 1 and 3"):
        views.compare_schools(table, list("ABCD"), 2023)

    selected_schools = create_df(spark, "co_escola string", [("B",), ("B",), (None,)])
    assert collect_sorted_tuples(
        views.restrict_to_schools(table, selected_schools), "co_escola"
    ) == [("B",)]
    saved_views = create_df(
        spark,
        "visao_id int, escolas array<string>",
        [(1, ["A", "B", "C", "D"]), (2, ["A", "A", None, "B", "C"]), (3, None)],
    )
    assert collect_sorted_tuples(
        views.oversized_comparisons(saved_views), "visao_id"
    ) == [(1,)]
