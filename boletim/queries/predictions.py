"""Model queries: baselines, forecasts, peer groups and the investment portfolio."""

from pyspark.sql import DataFrame, SparkSession

from boletim.operators import models
from boletim.operators.privacy import anonymize
from boletim.operators.schools import with_district
from boletim.sources.inputs import Inputs
from boletim.workspace import get_session_salt


def expected_scores(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return each candidate's actual maths score in ``year`` and the score predicted from background features."""
    inputs = Inputs(spark, data_dir)
    predictions = models.expected_scores(inputs.candidates, inputs.schools, year)
    return anonymize(predictions, get_session_salt(spark)).select(
        "aluno_anon_id", "co_escola", "nota_mt", "predicted"
    )


def school_forecast(
    spark: SparkSession, data_dir: str, last_year: int = 2024
) -> DataFrame:
    """Forecast each school's mean maths score for the year after ``last_year`` from its history."""
    inputs = Inputs(spark, data_dir)
    return models.forecast_schools(inputs.schools, inputs.candidates, last_year)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools into six peer groups by socio-economic profile and infrastructure."""
    return models.peer_groups(Inputs(spark, data_dir).school_table)


def investment_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROI of a lab, connectivity or teacher training per school, and allocate each district's budget."""
    inputs = Inputs(spark, data_dir)
    schools = with_district(inputs.school_table, inputs.municipalities)
    return models.investment_portfolio(
        schools, inputs.table("intervention_costs"), inputs.table("district_budgets")
    )
