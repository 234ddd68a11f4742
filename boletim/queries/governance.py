"""Data governance queries: privacy, retention, access control and lineage."""

from pyspark.sql import DataFrame, SparkSession

from boletim.layout import MEANS, PARTITION_COLUMNS
from boletim.operators import access, lineage, privacy
from boletim.operators.conform import normalize_exam
from boletim.operators.schools import with_district
from boletim.plans import governance, publishing, release
from boletim.sources.inputs import Inputs
from boletim.sources.warehouse import Warehouse
from boletim.workspace import new_output_path, get_session_salt


def anonymized_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exam rows pseudonymised, without registration number, sex or age."""
    exam = normalize_exam(Inputs(spark, data_dir).exam)
    return privacy.anonymize(exam, get_session_salt(spark)).select(
        *privacy.ANONYMOUS_COLUMNS
    )


def anonymized_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a deterministic sample of candidates, stratified by municipality and year."""
    return privacy.sample_candidates_from_rows(
        anonymized_exam(spark, data_dir), PARTITION_COLUMNS, size
    )


def releasable_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school means for public release, suppressing those based on fewer than ten candidates."""
    inputs = Inputs(spark, data_dir)
    return privacy.suppress_small_groups(inputs.schools, inputs.candidates)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates who could be re-identified by school, municipality, year and age band."""
    return privacy.reidentification_risk(Inputs(spark, data_dir).candidates)


def retention_receipt(
    spark: SparkSession, data_dir: str, as_of: int = 2025, keep_years: int = 5
) -> DataFrame:
    """Write the candidate table, enforce the retention period, and report what was retained and purged."""
    warehouse = Warehouse.new(spark, "retention")
    publishing.store_candidates(
        Inputs(spark, data_dir).exam, warehouse, get_session_salt(spark)
    )
    return governance.enforce_retention(warehouse, as_of, keep_years)


def candidates_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidate table, apply the erasure requests, and return the remaining rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark, "erasure")
    salt = get_session_salt(spark)
    publishing.store_candidates(inputs.exam, warehouse, salt)
    governance.erase_candidates(warehouse, inputs.table("erasure_requests"), salt)
    return warehouse.table(publishing.CANDIDATES_TABLE).select(
        *privacy.ANONYMOUS_COLUMNS
    )


def released_candidates(
    spark: SparkSession, data_dir: str, expired_up_to: int = 2020
) -> DataFrame:
    """Publish and return candidate microdata for external use, without expired or erased rows or groups under five."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "release")
    salt = get_session_salt(spark)
    return release.release_candidates(
        inputs.exam, path, salt, inputs.table("erasure_requests"), expired_up_to
    ).read()


def role_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one extract per role with the schools in its districts, and read all extracts back."""
    inputs = Inputs(spark, data_dir)
    schools = with_district(inputs.school_table, inputs.municipalities).select(
        "ano", "co_escola", "diretoria", "codigo_municipio", *MEANS, "count_inscritos"
    )
    return governance.write_role_extracts(
        schools, inputs.table("role_grants"), new_output_path(spark, "role_extracts")
    )


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise access counts and times per user and report."""
    return access.summarize_accesses(Inputs(spark, data_dir).table("access_log"))


def access_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accesses to a district's data that none of the user's roles permits."""
    inputs = Inputs(spark, data_dir)
    return access.find_violations(
        *map(inputs.table, ("access_log", "dashboard_users", "role_grants"))
    )


def lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered lineage history of each dataset."""
    return lineage.history(Inputs(spark, data_dir).table("lineage_log"))


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last update, volume and code version of each dataset."""
    return lineage.freshness(Inputs(spark, data_dir).table("lineage_log"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, retries, status and resume point of each run."""
    return lineage.run_status(Inputs(spark, data_dir).table("lineage_log"))


def upstream_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive upstream dependencies of each dataset."""
    return lineage.find_upstream_datasets(Inputs(spark, data_dir).table("lineage_log"))


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all datasets downstream of a dataset whose last write failed."""
    return lineage.failure_impact(Inputs(spark, data_dir).table("lineage_log"))
