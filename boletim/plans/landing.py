"""Incrementally build a validated school table from new and corrected files in a landing directory.

:mod:`boletim.plans.intake` validates and parses the files. These jobs merge its partial sums into the
``schools`` table under the output path, overwriting only the year and municipality partitions a run affects.
A school has a facility if any census record reports it, and its candidates are all exam records with
its year, municipality and code.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.features import infra_index
from boletim.functions.moments import (
    merge_partial_sums,
    pooled_mean,
    pooled_means,
    total,
)
from boletim.layout import FLAGS, MEANS, PARTITION_COLUMNS, SCHOOL_KEY
from boletim.operators.quality import GateLimits
from boletim.plans.intake import Intake, Run, n_records
from boletim.plans.restrictions import Restrictions
from boletim.plans.run_log import build_step
from boletim.sources.tables import ParquetTable, build_partition_filter
from boletim.sources.warehouse import Warehouse
from boletim.workspace import stage

log = logging.getLogger(__name__)

PUBLISHED, WITHDRAWN = "published", "withdrawn"

_UNIT_KEYS = list(PARTITION_COLUMNS)
_SCHOOLS_DDL = """
    co_escola string, codigo_municipio string, ano int, has_lab int, has_library int, has_internet int,
    avg_mt double, avg_cn double, avg_ch double, avg_lc double, avg_redacao double, count_inscritos bigint,
    infra_index int, socio_index double
"""
_CHECKS_DDL = """
    ano int, codigo_municipio string, status string, exam_rows bigint, census_rows bigint,
    no_maths double, exam_surplus double, run int
"""


def school_table(spark: SparkSession, output_path: str) -> ParquetTable:
    return ParquetTable(spark, f"{output_path}/schools", _SCHOOLS_DDL, _UNIT_KEYS)


def update_from_landing(
    spark: SparkSession,
    landing_path: str,
    manifest: DataFrame,
    output_path: str,
    salt: str,
    restrictions: Restrictions | None = None,
) -> ParquetTable:
    """Incrementally update the school table from ``landing_path`` and return it. The result equals a full rebuild."""
    table = school_table(spark, output_path)
    with Intake(spark, output_path).run(
        landing_path, manifest, salt, restrictions
    ) as run:
        if run:
            _publish(table, run, run.units.withColumn("status", F.lit(PUBLISHED)))
    return table


def publish_downloads(
    landing_path: str,
    manifest: DataFrame,
    output_path: str,
    warehouse: Warehouse,
    table_name: str,
    salt: str,
    limits: GateLimits = GateLimits(),
) -> DataFrame:
    """Like :func:`update_from_landing`, but also apply the quality gate and publish to a warehouse table.

    Each affected unit (year and municipality) gets a ``status``: ``counts`` if it has too few exam or census
    records, ``nulls`` if too many lack a maths score, ``duplicates`` if too many repeat a registration
    number, or ``published`` otherwise. A failing unit is logged as an error and keeps its last good release.
    A unit with no remaining records is withdrawn. All check results are stored under ``checks``.

    Returns the latest check result per unit, with ``n_schools`` and ``n_candidates`` from the warehouse table.
    """
    spark = warehouse.spark
    intake = Intake(spark, output_path)
    table = school_table(spark, output_path)
    checks = ParquetTable(spark, f"{output_path}/checks", _CHECKS_DDL, ["run"])
    warehouse.create_table(table_name, table.schema)
    with intake.run(landing_path, manifest, salt, Restrictions.of(warehouse)) as run:
        years = {
            year
            for year in set(table.years()) - set(warehouse.years(table_name))
            if table.usage(year).n_bytes
        }
        if run:
            check_results = stage(
                _evaluate_quality_gate(run, intake.distinct_candidates(run), limits)
            )
            checks.replace_partitions(check_results)
            for failure in (
                check_results.filter(_fails_quality_gate())
                .groupBy("status")
                .agg(F.count("*"), F.min(_unit_label()))
                .collect()
            ):
                log.error(
                    "The check of %s fails for %d unit(s), such as %s. They keep their last release.",
                    *failure,
                )
            years |= set(_publish(table, run, check_results))
        if years:
            warehouse.replace_years(
                table_name,
                stage(table.read_partitions([year] for year in years)),
                years,
            )

    latest_checks = (
        checks.read()
        .groupBy(*_UNIT_KEYS)
        .agg(F.max_by(F.struct(*checks.schema.names), "run").alias("verdict"))
    )
    count_exprs = {"n_schools": F.count("*"), "n_candidates": total("count_inscritos")}
    warehouse_counts = (
        warehouse.table(table_name)
        .groupBy(*_UNIT_KEYS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    active_checks = latest_checks.select("verdict.*").filter(
        F.col("status") != WITHDRAWN
    )
    return stage(
        active_checks.join(warehouse_counts, _UNIT_KEYS, "left").fillna(
            0, list(count_exprs)
        )
    )


def school_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two table snapshots, labelling each school ``added``, ``removed`` or ``kept``, with metrics from both."""

    def add_suffix(schools: DataFrame, suffix: str) -> DataFrame:
        metric_exprs = (f"{name} AS {name}_{suffix}" for name in MEANS)
        return schools.selectExpr(
            *SCHOOL_KEY,
            f"true AS in_{suffix}",
            f"count_inscritos AS count_{suffix}",
            *metric_exprs,
        )

    change_type = (
        F.when(F.isnull("in_after"), "removed")
        .when(F.isnull("in_before"), "added")
        .otherwise("kept")
    )
    metric_columns = [
        f"{name}_{suffix}"
        for name in ("count", *MEANS)
        for suffix in ("before", "after")
    ]
    joined = add_suffix(before, "before").join(
        add_suffix(after, "after"), list(SCHOOL_KEY), "full"
    )
    return joined.select(
        *_UNIT_KEYS, "co_escola", change_type.alias("change"), *metric_columns
    )


def _evaluate_quality_gate(
    run: Run, distinct_counts: DataFrame, limits: GateLimits
) -> DataFrame:
    count_columns = ["exam_rows", "census_rows", "n_mt", "n_identified"]
    totals = run.units.join(
        run.sums.groupBy(*_UNIT_KEYS).agg(*merge_partial_sums(count_columns)),
        _UNIT_KEYS,
        "left",
    ).join(distinct_counts, _UNIT_KEYS, "left")
    ratios = {
        "no_maths": F.expr("try_divide(exam_rows - n_mt, exam_rows)"),
        "exam_surplus": F.expr("try_divide(n_identified - n_distinct, exam_rows)"),
    }
    status = (
        F.when(n_records() == 0, WITHDRAWN)
        .when(F.least("exam_rows", "census_rows") < limits.min_rows, "counts")
        .when(F.col("no_maths") > limits.no_maths, "nulls")
        .when(F.col("exam_surplus") > limits.exam_surplus, "duplicates")
        .otherwise(PUBLISHED)
    )
    metrics = totals.fillna(0, [*count_columns, "n_distinct"]).withColumns(ratios)
    return metrics.withColumns({"status": status, "run": F.lit(run.number)})


def _publish(table: ParquetTable, run: Run, check_results: DataFrame) -> list[int]:
    """Overwrite the partitions of non-failing units, record lineage for all units, and return the years written."""
    passing_units = check_results.filter(~_fails_quality_gate())
    is_passing = build_partition_filter(passing_units, _UNIT_KEYS)
    schools = stage(_schools_from_sums(run.sums.filter(is_passing)))
    table.replace(
        table.read_partitions([year] for year in run.years).filter(is_passing), schools
    )

    file_counts = stage(
        run.sums.groupBy(*_UNIT_KEYS, "source").agg(F.sum(n_records()).alias("read"))
    )
    records_dataset = F.concat(F.lit("records/"), _unit_label())
    run.log.record(
        file_counts,
        build_step("read_file", file_counts.source, file_counts.read, file_counts.read),
        dataset=records_dataset,
    )
    unit_counts = (
        check_results.select(
            *_UNIT_KEYS,
            F.when(
                _fails_quality_gate(), F.concat(F.lit("failed the check of "), "status")
            ).alias("error"),
        )
        .join(
            file_counts.groupBy(*_UNIT_KEYS).agg(*merge_partial_sums(["read"])),
            _UNIT_KEYS,
            "left",
        )
        .join(
            schools.groupBy(*_UNIT_KEYS).agg(F.count("*").alias("written")),
            _UNIT_KEYS,
            "left",
        )
        .fillna(0)
    )
    publish_step = build_step(
        "publish_schools",
        records_dataset,
        unit_counts.read,
        unit_counts.written,
        unit_counts.error,
    )
    run.log.record(
        unit_counts, publish_step, dataset=F.concat(F.lit("schools/"), _unit_label())
    )
    return passing_units.agg(F.collect_set("ano")).first()[0]


def _schools_from_sums(partial_sums: DataFrame) -> DataFrame:
    schools = (
        partial_sums.dropna(subset="co_escola")
        .groupBy(*SCHOOL_KEY)
        .agg(
            *merge_partial_sums(["census_rows"]),
            *(F.max(flag).alias(flag) for flag in FLAGS),
            *pooled_means(),
            F.nullif(F.sum("exam_rows"), F.lit(0)).alias("count_inscritos"),
            pooled_mean("socio").alias("socio_index"),
        )
    )
    return schools.filter("census_rows > 0").withColumn("infra_index", infra_index())


def _fails_quality_gate() -> Column:
    return ~F.col("status").isin(PUBLISHED, WITHDRAWN)


def _unit_label() -> Column:
    return F.concat_ws("/", "ano", F.url_encode("codigo_municipio"))
