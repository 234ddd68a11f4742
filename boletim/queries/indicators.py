"""Queries for the dashboard's KPI cards, charts, rankings and insights."""

from pyspark.sql import DataFrame, SparkSession

from boletim.operators import (
    distributions,
    kpis,
    priorities,
    regression,
    rollups,
    trends,
)
from boletim.operators.schools import school_table, with_district
from boletim.sources.exports import export_csv
from boletim.sources.inputs import Inputs
from boletim.workspace import new_output_path


def subject_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per subject and year, with its year-over-year change."""
    return kpis.subject_means(Inputs(spark, data_dir).candidates)


def between_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the between-school variation in mean scores, per year and subject."""
    return kpis.between_schools(Inputs(spark, data_dir).school_table)


def within_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average within-school variation in scores, per year and subject."""
    inputs = Inputs(spark, data_dir)
    return kpis.within_schools(inputs.schools, inputs.candidates)


def lab_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score gap and effect size between candidates at schools with and without a science lab."""
    inputs = Inputs(spark, data_dir)
    renames = {
        "n_with": "n_lab",
        "n_without": "n_no_lab",
        "mean_with": "mean_lab",
        "mean_without": "mean_no_lab",
    }
    return kpis.flag_gap(
        inputs.schools, inputs.candidates, "has_lab"
    ).withColumnsRenamed(renames)


def lab_gap_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maths results and the lab gap per socio-economic bucket."""
    inputs = Inputs(spark, data_dir)
    return kpis.lab_gap_by_background(inputs.schools, inputs.candidates)


def socio_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of the schools' socio-economic index, per year and network."""
    return kpis.socio_spread(Inputs(spark, data_dir).school_table)


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four headline KPI cards per district and year."""
    inputs = Inputs(spark, data_dir)
    school_metrics = school_table(
        inputs.schools, inputs.candidates, *kpis.card_measures()
    )
    return kpis.headline_cards(
        with_district(school_metrics, inputs.municipalities), by=["diretoria"]
    )


def low_infra_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score gap between low-infrastructure schools and all others, per year and subject."""
    return kpis.low_infra_gap(Inputs(spark, data_dir).school_table)


def infra_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly correlations between infrastructure and scores for the heat map."""
    return kpis.infra_correlation(Inputs(spark, data_dir).school_table)


def municipality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's mean score per subject, with its year-over-year change."""
    return trends.municipality_trends(Inputs(spark, data_dir).candidates)


def school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's yearly time series of results and infrastructure."""
    return trends.school_history(Inputs(spark, data_dir).school_table)


def upgrade_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the change in maths scores between schools that gained a facility and those that still lack it."""
    return trends.upgrade_effect(Inputs(spark, data_dir).school_table)


def socio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress schools' overall score on their socio-economic index, and return the trend line and residuals."""
    return regression.socio_trend(Inputs(spark, data_dir).school_table)


def infra_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of school maths scores on socio-economic background and facilities, per year."""
    return regression.infra_effects(Inputs(spark, data_dir).school_table)


def school_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of maths scores per school and year."""
    inputs = Inputs(spark, data_dir)
    return distributions.school_boxplot(inputs.schools, inputs.candidates)


def school_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's score histogram with 50-point bins."""
    inputs = Inputs(spark, data_dir)
    return distributions.school_histogram(inputs.schools, inputs.candidates)


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per municipality, year and subject."""
    return distributions.approx_percentiles(Inputs(spark, data_dir).candidates)


def distinct_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of candidates and schools per district, per year and overall."""
    inputs = Inputs(spark, data_dir)
    return distributions.approx_volumes(inputs.candidates, inputs.municipalities)


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up overall score and candidate count by year, district, municipality and school, for drill-down."""
    inputs = Inputs(spark, data_dir)
    return rollups.geo_rollup(inputs.candidates, inputs.municipalities)


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and means for every combination of the network, district and age filters."""
    inputs = Inputs(spark, data_dir)
    return rollups.filter_cube(inputs.schools, inputs.candidates, inputs.municipalities)


def school_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten and bottom ten schools by overall score."""
    return priorities.rank_schools(Inputs(spark, data_dir).school_table)


def at_risk_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-infrastructure schools whose mean maths score fell sharply."""
    return priorities.find_at_risk_schools(Inputs(spark, data_dir).school_table)


def priority_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five schools per year with the highest expected benefit from investment."""
    return priorities.priority_schools(Inputs(spark, data_dir).school_table)


def intervention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each school's recommended interventions as CSV, and return them."""
    plan = priorities.intervention_plan(Inputs(spark, data_dir).school_table)
    export_csv(plan, new_output_path(spark, "intervention_plan"))
    return plan


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three text insights per year for the dashboard's story panel."""
    return priorities.build_insights(Inputs(spark, data_dir).school_table)
