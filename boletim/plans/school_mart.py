"""Build the school mart: a table of mean scores and infrastructure, partitioned by year and municipality.

Every job here overwrites only the partitions that it writes, so runs for different years or
municipalities share one output directory and are idempotent.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.moments import total
from boletim.layout import PARTITION_COLUMNS, SCHOOL_KEY
from boletim.operators.conform import (
    filter_municipality,
    normalize_census,
    normalize_exam,
)
from boletim.operators.mart import join_scores, school_mart, aggregate_scores
from boletim.operators.privacy import anonymize
from boletim.operators.skew import lookup_join
from boletim.plans.run_log import RunLog, build_step
from boletim.sources.csv_folders import CsvFormat, read_by_header
from boletim.sources.origins import tag_dataset
from boletim.sources.tables import ParquetTable, write_table
from boletim.workspace import RowCounter, stage

log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    exam_path: str,
    census_path: str,
    output_path: str,
    year: int,
    municipality: str,
    salt: str,
    csv_format: CsvFormat = CsvFormat(),
) -> ParquetTable:
    """Build the mart for one year and municipality from directories of exam and census CSVs."""
    return backfill_from_csv(
        spark,
        {year: exam_path},
        {year: census_path},
        output_path,
        salt,
        municipality,
        csv_format,
    )


def backfill_from_csv(
    spark: SparkSession,
    exam_paths: Mapping[int, str],
    census_paths: Mapping[int, str],
    output_path: str,
    salt: str,
    municipality: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> ParquetTable:
    """Backfill the mart for every census year, for one or all municipalities, in a single scan of the exam files.

    Files may be CSV or ZIP, each with its own header. A year whose exam has no school column falls back
    to municipality-level aggregates, and a year without an exam directory produces schools without results.
    """
    if not exam_paths or not census_paths:
        raise ValueError("At least one exam folder and one census folder are needed.")
    raw_dfs = read_by_header(
        spark, [*exam_paths.values(), *census_paths.values()], csv_format
    )
    exams = {}
    censuses = {}
    exam_counters = {}
    census_counters = {}
    for year, raw_df in zip(exam_paths, raw_dfs):
        exam_counters[year] = RowCounter()
        exams[year] = anonymize(
            normalize_exam(exam_counters[year].watch(raw_df), year, municipality), salt
        )
    for year, raw_df in zip(census_paths, raw_dfs[len(exam_paths) :]):
        census_counters[year] = RowCounter()
        censuses[year] = census_counters[year].watch(raw_df)

    # Group years by which inputs have a school column, so each group shares one aggregation and join.
    groups: dict[tuple[bool, bool], list[tuple[DataFrame, DataFrame]]] = {}
    empty_exam_df = next(iter(exams.values())).limit(0)
    for year, raw_df in censuses.items():
        pair = exams.get(year, empty_exam_df), normalize_census(
            raw_df, year, municipality
        )
        groups.setdefault(tuple("co_escola" in df.columns for df in pair), []).append(
            pair
        )
    marts = (
        school_mart(*map(_union_by_name, zip(*pairs))) for pairs in groups.values()
    )
    table = write_table(_union_by_name(marts), output_path)

    exam_count = sum(exam_counters[year].rows() for year in censuses if year in exams)
    census_count = sum(counter.rows() for counter in census_counters.values())
    log.info(
        "Read %d exam rows and %d census rows; wrote %s.",
        exam_count,
        census_count,
        output_path,
    )
    return table


def backfill(
    exam: DataFrame,
    census: DataFrame,
    output_path: str,
    year: int | None = None,
    municipality: str | None = None,
) -> ParquetTable:
    """Backfill the mart from exam and census DataFrames, optionally filtered by ``year`` and ``municipality``."""

    def apply_filters(df: DataFrame) -> DataFrame:
        return filter_municipality(
            df if year is None else df.filter(F.col("ano") == year), municipality
        )

    return write_table(
        school_mart(
            apply_filters(normalize_exam(exam)), apply_filters(normalize_census(census))
        ),
        output_path,
    )


def refresh(
    exam: DataFrame, census: DataFrame, output_path: str, since: datetime
) -> DataFrame:
    """Rebuild the partitions that received rows at or after ``since``, and return their keys.

    Files in all other partitions are left untouched, and years without late-arriving rows are not read.
    """
    keys = list(PARTITION_COLUMNS)
    inputs = [normalize_exam(exam, keep=["recebido_em"]), normalize_census(census)]
    late_keys = _union_by_name(
        df.filter(F.col("recebido_em") >= since).select(*keys) for df in inputs
    )
    changed_partitions = stage(late_keys.dropna().distinct())
    years = changed_partitions.agg(F.collect_set("ano")).first()[0]
    affected_dfs = (
        lookup_join(
            df.filter(F.col("ano").isin(years)), changed_partitions, keys, "inner"
        )
        for df in inputs
    )
    write_table(school_mart(*affected_dfs), output_path)
    return changed_partitions


def build_with_lineage(
    exam: DataFrame, census: DataFrame, output_path: str, run_log: RunLog
) -> ParquetTable:
    """Build the full mart and record each step's input and output row counts per year.

    The counts come from the job's own aggregate and from the output table, so the exam is still
    scanned only once. Each step's upstream datasets are extracted from its query plan.
    """
    exam_df = normalize_exam(exam)
    census_df = normalize_census(census)
    aggregated = aggregate_scores(tag_dataset(exam_df, "normalize_exam"), *SCHOOL_KEY)
    scores = stage(aggregated)
    joined = join_scores(
        tag_dataset(census_df, "normalize_census"),
        tag_dataset(scores, "aggregate"),
        SCHOOL_KEY,
    )
    table = write_table(joined, output_path)

    has_municipality = F.isnotnull("codigo_municipio")
    candidate_count = F.col("count_inscritos")
    exam_counts = scores.groupBy("ano").agg(
        F.sum(candidate_count).alias("exam"),
        total(F.when(has_municipality, candidate_count)).alias("exam_located"),
        F.count_if(has_municipality).alias("groups"),
    )
    census_counts = census_df.groupBy("ano").agg(
        F.count("*").alias("census"),
        F.count_if(has_municipality).alias("census_located"),
    )
    output_counts = table.read().groupBy("ano").agg(F.count("*").alias("written"))
    counts = (
        exam_counts.join(census_counts, "ano", "full")
        .join(output_counts, "ano", "left")
        .fillna(0)
    )
    run_log.record(
        counts,
        build_step("normalize_exam", exam_df, counts.exam, counts.exam_located),
        build_step("normalize_census", census_df, counts.census, counts.census_located),
        build_step("aggregate", aggregated, counts.exam_located, counts.groups),
        build_step(
            "join", joined, counts.groups + counts.census_located, counts.written
        ),
    )
    return table


def _union_by_name(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
