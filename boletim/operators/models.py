"""Score prediction, school forecasting, peer clustering and investment allocation.

Spark aggregates the data to sums or to a fixed-size grid, so model fitting is deterministic and
its cost is independent of the input size.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.features import age_band_labels, scaled_item
from boletim.layout import FLAGS, NETWORKS, SCORE_RANGE, SOCIO_ITEMS
from boletim.operators.regression import fit_coefficients, predict
from boletim.operators.schools import with_results, with_school_attributes
from boletim.operators.skew import (
    lookup_join,
    with_running_aggregates,
    with_yearly_aggregates,
)
from boletim.workspace import stage


def _clamp_score(score_col: str) -> Column:
    """Clamp the score to the exam's range, so that a single data entry error cannot distort a model."""
    min_score, max_score = SCORE_RANGE
    value = F.col(score_col)
    return (
        F.when(value < min_score, float(min_score))
        .when(value > max_score, float(max_score))
        .otherwise(value)
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def expected_scores(
    candidates: DataFrame, schools: DataFrame, year: int, score_col: str = "nota_mt"
) -> DataFrame:
    """Return the candidates of ``year`` with a score ``predicted`` from their background and school facilities.

    A linear model is trained on earlier years. It deliberately excludes a school's own past results,
    because it is the baseline against which those are measured. All features are discrete, so the
    training data aggregates to a bounded number of rows. Exam difficulty is assumed to match the
    last training year.
    """
    attribute_cols = ["rede", *FLAGS]
    school_attributes = stage(
        schools.select("ano", "co_escola", "codigo_municipio", *attribute_cols)
    )
    answers = {item: scaled_item(item, *bounds) for item, bounds in SOCIO_ITEMS.items()}
    features = {
        # Impute a missing answer from the other item, as the two are strongly correlated.
        **{
            f"x_{item}": F.coalesce(answer, "socio_index", F.lit(0.5))
            for item, answer in answers.items()
        },
        **{f"x_{flag}": _indicator(F.col(flag) == 1) for flag in FLAGS},
        **{
            f"x_{label.lower()}": _indicator(F.col("rede") == label)
            for label in NETWORKS.values()
        },
        **{
            f"x_age_{i}": _indicator(F.col("faixa_etaria") == band)
            for i, band in enumerate(age_band_labels()[1:])
        },
        "x_no_school": _indicator(F.isnull("has_lab")),
        "x_recent": _indicator(F.col("ano") >= year - 1),
    }
    features_df = with_school_attributes(
        candidates, school_attributes, attribute_cols
    ).withColumns(features)
    training_df = (
        features_df.filter(F.col("ano") < year)
        .groupBy(*features)
        .agg(
            F.avg(_clamp_score(score_col)).alias("target"),
            F.count(score_col).alias("weight"),
        )
    )
    model = fit_coefficients(training_df, list(features), "target", "weight")
    predicted = predict(model) if model else F.lit(sum(SCORE_RANGE) / 2)
    return features_df.filter(F.col("ano") == year).select(
        *candidates.columns, predicted.alias("predicted")
    )


def forecast_schools(
    schools: DataFrame,
    candidates: DataFrame,
    last_year: int,
    score_col: str = "nota_mt",
    decay: float = 0.75,
    prior_weight: float = 8.0,
) -> DataFrame:
    """Return each school's ``last_year`` mean, its next-year ``forecast``, and the ``actual`` mean if known.

    Most schools have few candidates, so a single year's mean is mostly noise. A school's deviation
    from the yearly mean is averaged over its history, weighted by candidate count with an exponential
    ``decay`` per year, and shrunk towards zero as if ``prior_weight`` average candidates were added.
    Next year's deviation is regressed on that average, the school's socio-economic background and
    its facilities, using pairs of consecutive years up to ``last_year``.
    """
    results = stage(
        with_results(
            schools.select("ano", "co_escola", "codigo_municipio", "infra_index"),
            candidates.filter(F.col("ano") <= last_year + 1),
            F.avg(score_col).alias("mean"),
            F.avg(_clamp_score(score_col)).alias("result"),
            F.count(score_col).alias("n"),
            F.avg("socio_index").alias("socio"),
            how="inner",
        ).filter(F.col("n") > 0)
    )
    n = F.col("n")
    history = with_yearly_aggregates(
        results.filter(F.col("ano") <= last_year),
        (F.sum(n * F.col("result")) / F.sum(n)).alias("level"),
        F.avg("socio").alias("usual_socio"),
    ).withColumns(
        {
            "distance": F.col("result") - F.col("level"),
            "background": F.col("socio") - F.col("usual_socio"),
        }
    )

    school_window = Window.partitionBy("co_escola").orderBy("ano")
    recency_weight = F.pow(F.lit(decay), last_year - F.col("ano"))

    def decayed_sum(value: Column) -> Column:
        return F.try_divide(
            F.sum(recency_weight * n * value).over(school_window), recency_weight
        )

    total_weight = decayed_sum(F.lit(1))
    features = {
        "history": decayed_sum(F.col("distance")) / (total_weight + prior_weight),
        "history_socio": decayed_sum(F.col("background"))
        / (total_weight + prior_weight),
        "steady_socio": decayed_sum(F.col("background")) / (total_weight + 1),
        "facilities": F.col("infra_index"),
    }
    has_next_year = F.lead("ano").over(school_window) == F.col("ano") + 1
    features_df = history.withColumns(
        {
            **{name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()},
            "next_distance": F.when(
                has_next_year, F.lead("distance").over(school_window)
            ),
            "reliability": F.lead(n / (n + prior_weight)).over(school_window),
        }
    )
    model = fit_coefficients(
        features_df, list(features), "next_distance", "reliability"
    ) or {"history": 1.0}

    forecast = F.round(F.col("level") + predict(model), 4)
    actual = results.filter(F.col("ano") == last_year + 1).select(
        "co_escola", F.col("mean").alias("actual")
    )
    return (
        features_df.filter(F.col("ano") == last_year)
        .select(
            "co_escola", F.col("mean").alias("last_mean"), forecast.alias("forecast")
        )
        .join(actual, "co_escola", "left")
    )


def peer_groups(
    table: DataFrame, num_clusters: int = 6, resolution: int = 2_000
) -> DataFrame:
    """Cluster all years of a school table with k-means on socio-economic index and infrastructure.

    Both features are scaled to [0, 1]. Schools are binned into at most ``4 * (resolution + 1)`` grid
    points, centroids are fitted to that grid, and each school is assigned to its nearest centroid.
    Clusters are numbered in ascending order of infrastructure.
    """
    points = stage(
        table.select("ano", "co_escola", "socio_index", "infra_index").dropna(
            subset="socio_index"
        )
    )
    infra = F.col("infra_index") / len(FLAGS)
    socio = F.col("socio_index")
    grid = (
        points.groupBy(infra, F.round(socio * resolution) / resolution)
        .count()
        .collect()
    )
    centroids = _fit_cluster_centres(
        np.array(sorted(grid), dtype=float).reshape(-1, 3), num_clusters
    )
    distances = [
        F.pow(infra - float(x), 2) + F.pow(socio - float(y), 2) for x, y in centroids
    ]
    nearest = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
        if distances
        else F.lit(0)
    )
    return points.withColumn("peer_group", nearest.cast("int"))


def _fit_cluster_centres(
    grid: np.ndarray, k: int, num_runs: int = 16
) -> list[tuple[float, float]]:
    """Return the centroids of the best of several seeded k-means++ runs on ``(x, y, weight)`` rows."""
    points, weights = grid[:, :2], grid[:, 2]
    if len(points) <= k:
        return [tuple(point) for point in points]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    def run_kmeans(seed: int) -> tuple[float, list[tuple[float, float]]]:
        rng = np.random.default_rng(seed)
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        previous_labels = None
        while not np.array_equal(
            previous_labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points[labels == cluster],
                    axis=0,
                    weights=weights[labels == cluster],
                )
            previous_labels = labels
        return weights @ squared_distances(centroids).min(axis=1), sorted(
            map(tuple, centroids)
        )

    return min(map(run_kmeans, range(num_runs)))[1]


@dataclass(frozen=True)
class InvestmentAssumptions:
    """Planning assumptions about teacher training."""

    # Fraction of a school's score gap to comparable schools that training closes.
    training_recovery: float = 0.25
    # Shrinkage prior weight: the candidate count at which an observed gap is discounted by half.
    doubt: float = 8.0


def latest_valid_costs(costs: DataFrame) -> DataFrame:
    """Return the latest costs that fall within the valid ranges, per year and ``action``."""
    valid_costs = costs.filter(
        "custo_fixo BETWEEN 1 AND 1000000000 AND custo_por_candidato BETWEEN 0 AND 1000000"
    )
    latest_price = F.max_by(
        F.struct("custo_fixo", "custo_por_candidato"), "preco_id"
    ).alias("price")
    return (
        valid_costs.groupBy("ano", F.col("acao").alias("action"))
        .agg(latest_price)
        .select("ano", "action", "price.*")
    )


def yearly_budgets(allotments: DataFrame) -> DataFrame:
    """Sum allotments and cuts into a ``budget`` per year and district, floored at 0."""
    budget = F.greatest(F.sum("valor"), F.lit(0)).alias("budget")
    return allotments.dropna(subset="diretoria").groupBy("ano", "diretoria").agg(budget)


def investment_portfolio(
    table: DataFrame,
    costs: DataFrame,
    allotments: DataFrame,
    assumptions: InvestmentAssumptions = InvestmentAssumptions(),
) -> DataFrame:
    """List each school's investment options with their expected return, flagging those its district's budget funds.

    The gain per candidate of a lab or of connectivity is that facility's coefficient in a regression
    of maths means on background and facilities. Training recovers part of a school's negative residual,
    so it is the only action that requires the school's own mean and background. Every school with
    candidates gets an option per missing facility; ``cost`` is null if it has no price that year.

    ``roi`` is score points gained per thousand spent. Within a district and year, options with a positive
    return are ``selected`` greedily by ``roi``, skipping those that exceed the remaining budget. The result
    is within one option's return of the optimal portfolio. The estimates are correlational, so they
    rank options but do not guarantee gains.
    """
    features = ["socio_index", *FLAGS]
    candidate_count = F.col("count_inscritos")
    schools = stage(
        table.filter(candidate_count > 0).select(
            "ano", "diretoria", "co_escola", "avg_mt", candidate_count, *features
        )
    )
    schools = with_yearly_aggregates(
        schools, F.avg("avg_mt").alias("level")
    ).withColumn("distance", F.expr("avg_mt - level"))
    model = fit_coefficients(
        schools.dropna(subset=[*features, "distance"]), features, "distance"
    ) or dict.fromkeys(features, 0.0)

    training_gain = F.round(
        (predict(model) - F.col("distance"))
        * candidate_count
        / (candidate_count + assumptions.doubt)
        * assumptions.training_recovery,
        4,
    )
    gains = {
        "laboratorio": F.when(F.col("has_lab") == 0, round(model["has_lab"], 4)),
        "conectividade": F.when(
            F.col("has_internet") == 0, round(model["has_internet"], 4)
        ),
        "formacao_docente": F.when(training_gain > 0, training_gain),
    }
    gain_cols = [gain.alias(action) for action, gain in gains.items()]
    school_actions = schools.unpivot(
        ["ano", "diretoria", "co_escola", candidate_count],
        gain_cols,
        "action",
        "gain_per_candidate",
    )
    school_actions = school_actions.dropna(subset="gain_per_candidate")
    priced_actions = lookup_join(
        school_actions, latest_valid_costs(costs), ["ano", "action"]
    )
    options = lookup_join(
        priced_actions, yearly_budgets(allotments), ["ano", "diretoria"]
    ).select(
        *school_actions.columns,
        F.expr("gain_per_candidate * count_inscritos AS expected_points"),
        F.expr("custo_fixo + custo_por_candidato * count_inscritos AS cost"),
        F.expr("expected_points / cost * 1000 AS roi"),
        F.expr("coalesce(budget, 0) AS budget"),
    )
    options = stage(options)
    join_keys = ["ano", "co_escola", "action"]
    selected = _allocate_budget_greedily(options.filter("roi > 0")).select(
        *join_keys, F.lit(True).alias("selected")
    )
    return options.join(selected, join_keys, "left").select(
        *options.columns, F.isnotnull("selected").alias("selected")
    )


def _allocate_budget_greedily(options: DataFrame) -> DataFrame:
    """Select options in descending order of ``roi`` within each district's yearly budget.

    Each iteration stops at the first option whose running total exceeds the budget. The remaining
    budget is then less than that option's cost, so the next iteration excludes it.
    """
    keys = ["ano", "diretoria"]
    order = [F.desc("roi"), "co_escola", "action"]
    pending = options.filter("cost <= budget").select(
        *keys, "co_escola", "action", "cost", "roi", "budget"
    )
    selected_batches = []
    while not pending.isEmpty():
        running_totals = with_running_aggregates(
            pending, keys, order, {"spent": F.col("cost")}
        )
        selected_batches.append(stage(running_totals.filter("spent <= budget")))
        remaining_budgets = (
            selected_batches[-1]
            .groupBy(*keys)
            .agg(F.min(F.col("budget") - F.col("spent")).alias("budget"))
        )
        over_budget = running_totals.filter("spent > budget").drop("spent", "budget")
        pending = stage(
            lookup_join(over_budget, remaining_budgets, keys, "inner").filter(
                "cost <= budget"
            )
        )
    return (
        reduce(DataFrame.unionByName, selected_batches) if selected_batches else pending
    )
