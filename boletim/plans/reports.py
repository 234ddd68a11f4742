"""Data exports for the yearly district reports and the aggregates API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.functions.moments import pooled_means, score_sums, total
from boletim.layout import MEANS, PARTITION_COLUMNS, SCORES
from boletim.operators.conform import normalize_exam
from boletim.operators.privacy import anonymize, sample_candidates
from boletim.operators.schools import with_district
from boletim.operators.views import Filters
from boletim.sources.exports import export_csv, export_json, read_json
from boletim.workspace import stage

SCHOOL_RECORD_DDL = """
    ano int, rede string, co_escola string, nome string, codigo_municipio string, avg_mt double, avg_cn double,
    avg_ch double, avg_lc double, avg_redacao double, infra_index int, socio_index double, count_inscritos bigint
"""


def write_report_bundle(
    exam: DataFrame,
    municipalities: DataFrame,
    output_path: str,
    salt: str,
    sample_size: int = 20,
) -> DataFrame:
    """Write the ``summary``, the ``quality`` metrics and the anonymised ``sample`` as CSV, and return the summary.

    The exam data is scanned once and aggregated by year, district and pseudonym. All three outputs derive from that.
    """
    group_keys = ["ano", "diretoria"]
    candidate_totals = stage(
        with_district(anonymize(normalize_exam(exam), salt), municipalities)
        .groupBy(*group_keys, "aluno_anon_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.coalesce(*SCORES).isNull()).alias("n_unscored"),
            F.count_if(F.isnull("co_escola")).alias("n_no_school"),
            *score_sums(),
        )
    )
    quality_metrics = {
        "share_unscored": F.sum("n_unscored") / F.sum("n_rows"),
        "share_no_school": F.sum("n_no_school") / F.sum("n_rows"),
        "surplus_rows": total(
            F.when(F.isnotnull("aluno_anon_id"), F.col("n_rows") - 1)
        ),
    }
    summary = stage(
        candidate_totals.groupBy(*group_keys).agg(
            F.sum("n_rows").alias("n_rows"),
            *pooled_means(),
            *(metric.alias(name) for name, metric in quality_metrics.items()),
            F.least(F.count("aluno_anon_id"), F.lit(sample_size)).alias("sample_size"),
        )
    )
    export_csv(
        summary.select(*group_keys, "n_rows", *quality_metrics),
        f"{output_path}/quality",
    )
    export_csv(
        sample_candidates(candidate_totals, group_keys, sample_size),
        f"{output_path}/sample",
    )
    export_csv(summary, f"{output_path}/summary")
    return summary


def export_school_records(schools: DataFrame, output_path: str) -> DataFrame:
    """Export a school table as JSON Lines, partitioned by year and municipality, and read the records back."""
    columns = StructType.fromDDL(SCHOOL_RECORD_DDL).names
    return export_json(
        schools.withColumn("rede", F.lower("rede")).select(*columns),
        output_path,
        PARTITION_COLUMNS,
    )


def fetch_school_records(
    spark: SparkSession,
    path: str,
    year: int | None = None,
    municipality: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Read exported records filtered by year, municipality and network. The first two use partition pruning."""
    records = read_json(
        spark, path, StructType.fromDDL(SCHOOL_RECORD_DDL), PARTITION_COLUMNS
    )
    return Filters(
        years=[] if year is None else [year], municipality=municipality, network=network
    ).apply(records)


def export_schools(schools: DataFrame, filters: Filters, output_path: str) -> DataFrame:
    """Export the schools matching the dashboard filters as CSV, and read the rows back."""
    columns = [
        "ano",
        "co_escola",
        "nome",
        "codigo_municipio",
        "socio_index",
        *MEANS,
        "count_inscritos",
    ]
    return export_csv(filters.apply(schools).select(*columns), output_path)
