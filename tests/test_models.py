"""Tests comparing model fits with NumPy, predictions with held-out years, and estimates with exact results."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim.layout import FLAGS, SUBJECTS
from boletim.operators import models
from boletim.operators.distributions import PERCENTILES
from boletim.operators.regression import fit_coefficients, least_squares
from boletim.operators.schools import to_candidates, with_district
from boletim.queries import indicators, predictions
from boletim.sources.inputs import Inputs
from tests import plain_files
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_df,
    collect_records,
    collect_sorted_tuples,
)

SAMPLE_SCALE = "sf0.01"


def rmse(pairs) -> float:
    return math.sqrt(fmean((a - b) ** 2 for a, b in pairs))


def group_rows(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_yearly_regression_coefficients_match_numpy(spark, tables):
    terms = ["intercept", "socio_index", *FLAGS]
    expected = []
    schools = collect_records(
        Inputs(spark, tables).school_table.dropna(subset=["socio_index", "avg_mt"])
    )
    for (year,), rows in group_rows(schools, "ano").items():
        design_matrix = np.array(
            [[1, *(row[term] for term in terms[1:])] for row in rows]
        )
        solution, _, rank, _ = np.linalg.lstsq(
            design_matrix, [row["avg_mt"] for row in rows]
        )
        coefficients = solution.tolist() if rank == len(terms) else [None] * len(terms)
        expected += [
            {"ano": year, "term": t, "n_schools": len(rows), "coefficient": v}
            for t, v in zip(terms, coefficients)
        ]
    assert_same_rows(indicators.infra_effects(spark, tables), expected)


def test_regression_handles_collinear_features_and_empty_input(spark):
    df = create_df(
        spark,
        "a double, b double, y double",
        [(x / 7, 2 * x / 7, 3 + 5 * x / 7) for x in range(9)],
    )
    assert collect_sorted_tuples(least_squares(df, ["a", "b"], "y"), "is_unique") == [
        (False,)
    ]
    assert fit_coefficients(df, ["a", "b"], "y") == {
        "intercept": 3.0,
        "a": 1.0,
        "b": 2.0,
    }
    assert fit_coefficients(df.filter("a < 0"), ["a", "b"], "y") == {}


def test_expected_scores_beat_the_income_baseline(spark):
    exam = plain_files.load(get_data_dir(SAMPLE_SCALE), "exam_raw")
    scored = [
        {**row, "score": score}
        for row in exam
        if (score := plain_files.number(row["nu_nota_mt"])) is not None
    ]
    by_income = group_rows((row for row in scored if row["ano"] < 2025), "socio_renda")
    baseline = {
        income: fmean(row["score"] for row in rows)
        for (income,), rows in by_income.items()
    }
    baseline_error = rmse(
        (row["score"], baseline[row["socio_renda"]])
        for row in scored
        if row["ano"] == 2025
    )

    predicted = collect_records(
        predictions.expected_scores(spark, get_data_dir(SAMPLE_SCALE))
    )
    assert len(predicted) == sum(row["ano"] == 2025 for row in exam)
    assert (
        rmse(
            (row["nota_mt"], row["predicted"])
            for row in predicted
            if row["nota_mt"] is not None
        )
        < baseline_error
    )


def test_forecasts_beat_last_years_mean(spark):
    rows = [
        row
        for row in collect_records(
            predictions.school_forecast(spark, get_data_dir(SAMPLE_SCALE))
        )
        if row["actual"] is not None
    ]
    assert len(rows) >= 100
    errors = {
        name: rmse((row[name], row["actual"]) for row in rows)
        for name in ("forecast", "last_mean")
    }
    assert errors["forecast"] <= 0.95 * errors["last_mean"]


def test_predictions_are_finite_deterministic_and_free_of_target_leakage(
    spark, awkward
):
    inputs = Inputs(spark, awkward)
    altered_exam = inputs.exam.withColumn(
        "nu_nota_mt", F.expr("if(ano = 2025, '999', nu_nota_mt)")
    ).repartition(5)
    runs = [
        (
            collect_sorted_tuples(
                models.expected_scores(candidates, inputs.schools, 2025),
                "nu_inscricao",
                "predicted",
            ),
            collect_sorted_tuples(
                models.forecast_schools(inputs.schools, candidates, 2024),
                "co_escola",
                "forecast",
            ),
        )
        for candidates in (inputs.candidates, to_candidates(altered_exam))
    ]
    assert runs[0] == runs[1]
    assert all(
        rows and all(math.isfinite(value) for _, value in rows) for rows in runs[0]
    )


def test_models_handle_missing_history(spark, awkward):
    inputs = Inputs(spark, awkward)
    single_year_df = inputs.candidates.filter("ano = 2024")
    assert set(
        collect_sorted_tuples(
            models.expected_scores(single_year_df, inputs.schools, 2024), "predicted"
        )
    ) == {(500.0,)}
    assert all(
        value is not None
        for (value,) in collect_sorted_tuples(
            models.forecast_schools(inputs.schools, single_year_df, 2024), "forecast"
        )
    )


@pytest.mark.parametrize("source", ["awkward", SAMPLE_SCALE])
def test_peer_group_clusters_are_compact_and_deterministic(spark, awkward, source):
    data_dir = awkward if source == "awkward" else get_data_dir(source)
    rows = collect_sorted_tuples(predictions.peer_groups(spark, data_dir))
    assert rows == collect_sorted_tuples(predictions.peer_groups(spark, data_dir))
    points = np.array([(row[2], row[3] / 3) for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(6))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert (squared_errors <= squared_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert squared_errors.sum() <= 0.25 * np.square(points - points.mean(axis=0)).sum()


def test_portfolio_recovers_known_effects_and_respects_budgets(spark):
    ddl = """
        ano int, diretoria string, co_escola string, avg_mt double, count_inscritos bigint, socio_index double,
        has_lab int, has_library int, has_internet int
    """
    schools = [(n % 7 / 7, n % 2, n // 2 % 2, n // 4 % 2) for n in range(56)]
    rows = [
        (
            2024,
            ("north", "south", None)[n % 3],
            f"E{n:02}",
            400 + 200 * socio_index + 30 * has_lab + 5 * has_internet,
            10 + n,
            socio_index,
            has_lab,
            has_library,
            has_internet,
        )
        for n, (socio_index, has_lab, has_library, has_internet) in enumerate(schools)
    ]
    rows += [
        (2024, "north", "unscored", None, 40, None, 0, 0, 0),
        (2024, "north", "empty", None, None, None, 0, 0, 0),
    ]
    prices = [
        (1, 2024, "laboratorio", 1, 0),
        (2, 2024, "laboratorio", 60, 1),
        (3, 2024, "laboratorio", 0, 0),
        (4, 2024, "conectividade", 25, 0),
    ]
    costs = create_df(
        spark,
        "preco_id bigint, ano int, acao string, custo_fixo bigint, custo_por_candidato bigint",
        prices,
    )
    budget = [
        (2024, "north", 600),
        (2024, "north", -40),
        (2024, "south", -5),
        (2024, None, 999),
        (2024, "north", None),
    ]
    allocations = create_df(spark, "ano int, diretoria string, valor bigint", budget)
    portfolio = collect_records(
        models.investment_portfolio(create_df(spark, ddl, rows), costs, allocations)
    )

    assert {(row["action"], row["gain_per_candidate"]) for row in portfolio} == {
        ("laboratorio", 30.0),
        ("conectividade", 5.0),
    }
    assert {
        (row["action"], row["cost"])
        for row in portfolio
        if row["co_escola"] in ("unscored", "empty")
    } == {("laboratorio", 100), ("conectividade", 25)}
    assert {(row["diretoria"], row["budget"]) for row in portfolio} == {
        ("north", 560),
        ("south", 0),
        (None, 0),
    }
    remaining_budget = {"north": 560, "south": 0, None: 0}
    for row in sorted(
        portfolio, key=lambda row: (-row["roi"], row["co_escola"], row["action"])
    ):
        assert row["selected"] == (row["cost"] <= remaining_budget[row["diretoria"]])
        remaining_budget[row["diretoria"]] -= row["cost"] * row["selected"]
    assert remaining_budget["north"] < 25

    optimal_points = [0.0] * 561
    north_rows = [row for row in portfolio if row["diretoria"] == "north"]
    for row in north_rows:
        for budget in range(560, row["cost"] - 1, -1):
            optimal_points[budget] = max(
                optimal_points[budget],
                optimal_points[budget - row["cost"]] + row["expected_points"],
            )
    best_unselected = max(
        (row for row in north_rows if not row["selected"]), key=lambda row: row["roi"]
    )
    assert (
        sum(row["expected_points"] for row in north_rows if row["selected"])
        >= optimal_points[560] - best_unselected["expected_points"]
    )


@pytest.mark.parametrize("source", ["awkward", SAMPLE_SCALE])
def test_percentile_rank_error_is_within_one_percent(spark, awkward, source):
    data_dir = awkward if source == "awkward" else get_data_dir(source)
    scores_by_group = {
        (*key, subject): scores
        for key, rows in group_rows(
            collect_records(Inputs(spark, data_dir).candidates),
            "ano",
            "codigo_municipio",
        ).items()
        for subject in SUBJECTS
        if (
            scores := sorted(
                row[f"nota_{subject}"]
                for row in rows
                if row[f"nota_{subject}"] is not None
            )
        )
    }
    estimates = group_rows(
        collect_records(indicators.score_percentiles(spark, data_dir)),
        "ano",
        "codigo_municipio",
        "subject",
    )
    assert estimates.keys() == scores_by_group.keys()
    for key, (row,) in estimates.items():
        scores, n = scores_by_group[key], row["n_scored"]
        assert n == len(scores)
        for name, p in PERCENTILES.items():
            lower_index = max(math.floor((p - 0.01) * n), 1) - 1
            upper_index = min(math.ceil((p + 0.01) * n), n - 1)
            assert scores[lower_index] <= row[name] <= scores[upper_index]


@pytest.mark.parametrize("source", ["awkward", SAMPLE_SCALE])
def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, awkward, source
):
    data_dir = awkward if source == "awkward" else get_data_dir(source)
    inputs = Inputs(spark, data_dir)
    rows = collect_records(with_district(inputs.candidates, inputs.municipalities))
    rows_by_group = {("total", None, None): rows}
    rows_by_group |= {
        ("ano", year, None): group for (year,), group in group_rows(rows, "ano").items()
    }
    rows_by_group |= {
        ("diretoria", *key): group
        for key, group in group_rows(rows, "ano", "diretoria").items()
    }

    estimates = group_rows(
        collect_records(indicators.distinct_volumes(spark, data_dir)),
        "level",
        "ano",
        "diretoria",
    )
    assert estimates.keys() == rows_by_group.keys()
    for key, (row,) in estimates.items():
        assert row["n_rows"] == len(rows_by_group[key])
        for name, column in (
            ("est_candidates", "nu_inscricao"),
            ("est_schools", "co_escola"),
        ):
            assert row[name] == pytest.approx(
                len({record[column] for record in rows_by_group[key]} - {None}),
                rel=0.05,
                abs=2,
            )
