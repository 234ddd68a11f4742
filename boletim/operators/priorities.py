"""School rankings, risk alerts and recommended interventions.

All operators take a school table. Those that compare a school with yearly aggregates read the table
twice, so they stage the few columns they need to avoid re-aggregating the candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.moments import FLOAT_TOLERANCE, has_variation
from boletim.layout import FLAGS
from boletim.operators.conform import existing_columns
from boletim.operators.kpis import LOW_INFRA
from boletim.operators.skew import top_k_per_group, with_yearly_aggregates
from boletim.operators.trends import year_over_year_change, with_previous_year
from boletim.workspace import stage

# A drop of this many standard deviations of the year's school means marks a school as at risk.
RISK_DROP_THRESHOLD = 0.8
MAX_PRIORITY_SCHOOLS = 5


def rank_schools(
    table: DataFrame, score_col: str = "nota_media", k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` schools per year. Both rankings break ties by ascending school code."""
    exploded = table.filter(F.col(score_col).isNotNull()).withColumn(
        "side", F.explode(F.lit(["top", "bottom"]))
    )
    sort_key = F.when(
        F.col("side") == "top", -_round_for_comparison(score_col)
    ).otherwise(_round_for_comparison(score_col))
    ranked = top_k_per_group(exploded, ["ano", "side"], [sort_key, "co_escola"], k)
    return ranked.select("ano", "side", "pos", "co_escola", "nome", score_col)


def benchmark_schools(table: DataFrame, score_col: str = "avg_mt") -> DataFrame:
    """Compare each school that has a non-null ``score_col`` with the yearly mean and its own previous year.

    ``shortfall`` is the gap below the unweighted mean of the year's schools. ``expected_return``
    multiplies it by the candidate count and the number of missing facilities. ``delta`` is the
    year-over-year change, and ``z`` is ``delta`` divided by the year's standard deviation ``sigma``.
    """
    previous_cols = existing_columns(table, [f"previous_{score_col}"])
    projected = table.select(
        "ano",
        "co_escola",
        score_col,
        *previous_cols,
        "count_inscritos",
        *FLAGS,
        "infra_index",
    )
    scored = stage(projected.filter(F.col(score_col).isNotNull()))
    with_stats = with_yearly_aggregates(
        scored,
        F.avg(score_col).alias("year_mean"),
        F.when(has_variation(score_col), F.stddev_samp(score_col)).alias("sigma"),
    )
    shortfall = F.col("year_mean") - F.col(score_col)
    return (
        with_previous_year(with_stats, ["co_escola"], [score_col])
        .withColumns(
            {
                "shortfall": F.when(shortfall >= FLOAT_TOLERANCE, shortfall).otherwise(
                    0.0
                ),
                "delta": year_over_year_change(score_col),
            }
        )
        .withColumns(
            {
                "expected_return": F.col("shortfall")
                * F.col("count_inscritos")
                * (len(FLAGS) - F.col("infra_index")),
                "z": F.try_divide("delta", "sigma"),
            }
        )
    )


def find_at_risk_schools(
    table: DataFrame,
    score_col: str = "avg_mt",
    infra_threshold: int = LOW_INFRA,
    drop_threshold: float = RISK_DROP_THRESHOLD,
) -> DataFrame:
    """Return low-infrastructure schools whose mean dropped by at least ``drop_threshold`` standard deviations."""
    at_risk = benchmark_schools(table, score_col).filter(
        _is_at_risk(infra_threshold, drop_threshold)
    )
    return at_risk.select(
        "ano", "co_escola", "infra_index", score_col, "delta", "sigma", "z"
    )


def priority_schools(
    table: DataFrame, score_col: str = "avg_mt", k: int = MAX_PRIORITY_SCHOOLS
) -> DataFrame:
    """Return the ``k`` schools with the highest positive expected return per year."""
    return _top_by_expected_return(benchmark_schools(table, score_col), k).select(
        "ano",
        "pos",
        "co_escola",
        score_col,
        "count_inscritos",
        "infra_index",
        "expected_return",
    )


def intervention_plan(table: DataFrame, score_col: str = "avg_mt") -> DataFrame:
    """Return one row per school and needed action, with the school's shortfall and its expected return as ``impact``."""
    action_conditions = {
        "laboratorio": F.col("has_lab") == 0,
        "conectividade": F.col("has_internet") == 0,
        "formacao_docente": F.col("shortfall") > 0,
    }
    actions = F.array_compact(
        F.array(
            *(
                F.when(condition, action)
                for action, condition in action_conditions.items()
            )
        )
    )
    return benchmark_schools(table, score_col).select(
        "ano",
        "co_escola",
        F.explode(actions).alias("action"),
        "shortfall",
        F.col("expected_return").alias("impact"),
    )


def build_insights(
    table: DataFrame,
    infra_threshold: int = LOW_INFRA,
    drop_threshold: float = RISK_DROP_THRESHOLD,
    k: int = MAX_PRIORITY_SCHOOLS,
) -> DataFrame:
    """Build three dashboard insights on maths scores per year, each with a metric, a message and an action."""
    benchmarks = benchmark_schools(table, "avg_mt")
    is_low_infra = F.col("infra_index") <= infra_threshold
    mean = F.col("avg_mt")
    metrics = benchmarks.groupBy("ano").agg(
        (F.avg(F.when(is_low_infra, mean)) - F.avg(F.when(~is_low_infra, mean))).alias(
            "gap"
        ),
        F.count_if(_is_at_risk(infra_threshold, drop_threshold)).alias("risk"),
    )
    priority_summary = (
        _top_by_expected_return(benchmarks, k)
        .groupBy("ano")
        .agg(
            F.sum("expected_return").alias("priority"),
            F.array_join(F.array_sort(F.collect_list("co_escola")), ", ").alias(
                "codes"
            ),
        )
    )

    gap_message = F.when(
        F.col("gap").isNull(),
        "Não há escolas suficientes para comparar níveis de infraestrutura.",
    ).otherwise(
        F.format_string(
            "Escolas com pouca infraestrutura ficam %.1f pontos %s das demais em Matemática.",
            F.abs("gap"),
            F.when(F.col("gap") > 0, "acima").otherwise("abaixo"),
        )
    )
    risk_message = F.format_string(
        f"%d escola(s) com pouca infraestrutura caíram {drop_threshold} desvio-padrão ou mais em Matemática.",
        "risk",
    )
    priority_message = F.coalesce(
        F.concat(
            F.lit("O maior retorno esperado está nas escolas "), "codes", F.lit(".")
        ),
        F.lit(
            "Nenhuma escola combina média abaixo da geral com falta de infraestrutura."
        ),
    )

    def build_insight(
        kind: str, metric: Column, message: Column, action: str
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            metric.cast("double").alias("figure"),
            message.alias("message"),
            F.lit(action).alias("action"),
        )

    total_return = F.coalesce("priority", F.lit(0.0))
    insights = F.array(
        build_insight(
            "gap",
            F.col("gap"),
            gap_message,
            "Levar laboratório e conectividade às escolas que não os têm.",
        ),
        build_insight(
            "risk",
            F.col("risk"),
            risk_message,
            "Oferecer formação docente em Matemática a essas escolas.",
        ),
        build_insight(
            "priority",
            total_return,
            priority_message,
            "Começar os investimentos por elas.",
        ),
    )
    return metrics.join(priority_summary, "ano", "left").select(
        "ano", F.inline(insights)
    )


def _round_for_comparison(name: str) -> Column:
    """Round off floating-point noise, which depends on the order in which Spark summed the scores."""
    return F.round(name, 6)


def _is_at_risk(infra_threshold: int, drop_threshold: float) -> Column:
    return (F.col("infra_index") <= infra_threshold) & (F.col("z") <= -drop_threshold)


def _top_by_expected_return(benchmarks: DataFrame, k: int) -> DataFrame:
    eligible = benchmarks.filter(_round_for_comparison("expected_return") > 0)
    return top_k_per_group(
        eligible,
        ["ano"],
        [_round_for_comparison("expected_return").desc(), "co_escola"],
        k,
    )
