"""Queries for the normalised inputs and the tables published from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.features import socio_bucket
from boletim.layout import FLAGS, MEANS, SCORES
from boletim.operators import mart
from boletim.operators.conform import normalize_census, normalize_exam
from boletim.operators.privacy import anonymize
from boletim.operators.schools import with_district
from boletim.plans import publishing
from boletim.plans.restrictions import Restrictions
from boletim.plans.run_log import RunLog
from boletim.plans.school_mart import backfill, build_with_lineage
from boletim.sources.inputs import Inputs
from boletim.sources.tables import write_table
from boletim.sources.warehouse import Warehouse
from boletim.workspace import new_output_path, get_session_salt

_RESULTS_BY_NETWORK_SQL = """
    SELECT ano, rede, infra_index,
           count(*) AS n_schools,
           coalesce(sum(count_inscritos), 0) AS n_candidates,
           avg(avg_mt) AS mean_mt,
           count(*) / sum(count(*)) OVER (PARTITION BY ano) AS share_of_year
    FROM escolas
    WHERE ano >= :first_year
    GROUP BY ano, rede, infra_index
"""
_CANDIDATES_LEFT_BEHIND_SQL = """
    SELECT escolas.ano, rede, infra_index,
           count(nota_mt) AS n_scored,
           count_if(round(avg_mt - nota_mt, 6) > :margin) AS n_behind,
           avg(abs(nota_mt - avg_mt)) AS mean_distance
    FROM candidatos JOIN escolas USING (chave_escola)
    GROUP BY ALL
"""


def normalized_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exam rows with canonical column names and numeric scores."""
    return normalize_exam(Inputs(spark, data_dir).exam)


def normalized_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all census rows with their infrastructure flags and index."""
    census = normalize_census(Inputs(spark, data_dir).census)
    return census.select(
        "registro_id", "ano", "co_escola", "codigo_municipio", *FLAGS, "infra_index"
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymised candidate's overall score, socio-economic index and bucket, and age band."""
    candidates = anonymize(Inputs(spark, data_dir).candidates, get_session_salt(spark))
    return candidates.select(
        "aluno_anon_id",
        "ano",
        "nota_media",
        "socio_index",
        socio_bucket().alias("socio_bucket"),
        "faixa_etaria",
    )


def school_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject means and candidate count per school code and year, using only exam data."""
    return mart.aggregate_scores(
        normalize_exam(Inputs(spark, data_dir).exam), "ano", "co_escola"
    )


def municipality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subject means and candidate count per municipality and year, using only exam data."""
    return mart.aggregate_scores(
        normalize_exam(Inputs(spark, data_dir).exam), "ano", "codigo_municipio"
    )


def school_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input census row with its flags and mean candidate scores, for all years and municipalities."""
    inputs = Inputs(spark, data_dir)
    return mart.school_mart(
        normalize_exam(inputs.exam), normalize_census(inputs.census)
    )


def enriched_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current school record with its name, network, district, results and indexes."""
    inputs = Inputs(spark, data_dir)
    dimension_columns = [
        "ano",
        "co_escola",
        "nome",
        "rede",
        "codigo_municipio",
        "diretoria",
        *FLAGS,
        "infra_index",
    ]
    metric_columns = [*MEANS, "nota_media", "socio_index", "count_inscritos"]
    return with_district(inputs.school_table, inputs.municipalities).select(
        *dimension_columns, *metric_columns
    )


def backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the school mart for all years and municipalities in one run, and read it back."""
    inputs = Inputs(spark, data_dir)
    return backfill(
        inputs.exam, inputs.census, new_output_path(spark, "school_mart")
    ).read()


def recorded_build(
    spark: SparkSession, data_dir: str, version: str = "v1"
) -> DataFrame:
    """Build the school mart and return the lineage records written by the run."""
    inputs = Inputs(spark, data_dir)
    root = new_output_path(spark, "recorded_build")
    run_log = RunLog(spark, f"{root}/lineage", version)
    build_with_lineage(inputs.exam, inputs.census, f"{root}/schools", run_log)
    return run_log.this_run().select(
        "ano", "step", "origin", "version", "rows_in", "rows_out", "recorded_at"
    )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return school features for the years that pass the quality gate."""
    inputs = Inputs(spark, data_dir)
    root = new_output_path(spark, "gated_publish")
    salt = get_session_salt(spark)
    return publishing.gated_publish(
        inputs.exam, inputs.census, root, Warehouse.new(spark, "gated"), salt
    )


def candidate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the anonymised candidate fact table, and read it back."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "candidate_fact")
    salt = get_session_salt(spark)
    tables = inputs.exam, inputs.census, inputs.municipalities
    return publishing.publish_candidates(
        *tables, path, salt, Restrictions.at(spark, path)
    ).read()


def stored_exam_partitions(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2023, 2024),
    municipalities: Sequence[str] = ("3524902", "0761688"),
) -> DataFrame:
    """Write exam rows with a municipality, partitioned by year and municipality, and read the requested partitions."""
    valid_df = normalized_exam(spark, data_dir).dropna(subset="codigo_municipio")
    scores_df = valid_df.select("ano", "codigo_municipio", "co_escola", *SCORES)
    stored_df = write_table(scores_df, new_output_path(spark, "exam")).read()
    return stored_df.filter(
        F.col("ano").isin(*years) & F.col("codigo_municipio").isin(*municipalities)
    )


def results_by_network(
    spark: SparkSession, data_dir: str, first_year: int = 2021
) -> DataFrame:
    """Publish the school table and aggregate its results by network and infrastructure level in SQL."""
    warehouse = Warehouse.new(spark, "analysis")
    columns = [
        "co_escola",
        "ano",
        "nome",
        "rede",
        "codigo_municipio",
        *MEANS,
        "count_inscritos",
        "infra_index",
    ]
    warehouse.publish("escolas", Inputs(spark, data_dir).school_table.select(*columns))
    return warehouse.sql(_RESULTS_BY_NETWORK_SQL, {"first_year": first_year})


def candidates_left_behind(
    spark: SparkSession, data_dir: str, margin: int = 100
) -> DataFrame:
    """Publish bucketed tables and count candidates more than ``margin`` below their school's maths mean in SQL."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.new(spark, "analysis")
    publishing.create_joinable_tables(warehouse, publishing.buckets_for(inputs.exam))
    publishing.store_candidates(inputs.exam, warehouse, get_session_salt(spark))
    publishing.publish_schools(
        inputs.exam, inputs.census, inputs.municipalities, warehouse
    )
    warehouse.analyze(publishing.SCHOOLS_TABLE)
    return warehouse.sql(_CANDIDATES_LEFT_BEHIND_SQL, {"margin": margin})
