"""Candidate and school tables for the dashboard, and the joins between them.

A *school* is the latest census record for a year and school code. Its *candidates* are the exam
rows with the same year, school code and municipality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.features import (
    age_band,
    network_label,
    overall_score,
    socio_index,
)
from boletim.functions.hashing import shuffle_with_packed_pseudonyms
from boletim.functions.parsing import parse_integer
from boletim.layout import FLAGS, SCHOOL_KEY, SCORES, SOCIO_ITEMS, SUBJECTS
from boletim.operators.conform import (
    normalize_census,
    normalize_exam,
    add_missing_columns,
)
from boletim.operators.mart import score_measures
from boletim.operators.skew import lookup_join, top_k_per_group

FACT_COLUMNS = (
    "aluno_anon_id",
    "ano",
    "codigo_municipio",
    "co_escola",
    *SCORES,
    "nota_media",
    "socio_index",
    "faixa_etaria",
    "diretoria",
    "rede",
    *FLAGS,
)


def to_candidates(exam: DataFrame, year: int | None = None) -> DataFrame:
    """Normalise raw exam data and add each candidate's ``nota_media``, ``socio_index`` and ``faixa_etaria``."""
    normalised = normalize_exam(exam, year, keep=[*SOCIO_ITEMS, "recebido_em"])
    return (
        add_missing_columns(normalised, ["nu_idade", *SOCIO_ITEMS])
        .withColumns(
            {
                "_age": parse_integer("nu_idade"),
                **{item: parse_integer(item) for item in SOCIO_ITEMS},
            }
        )
        .withColumns(
            {
                "nota_media": overall_score(),
                "socio_index": socio_index(),
                "faixa_etaria": age_band("_age"),
            }
        )
        .drop("_age")
    )


def latest_school_records(
    census: DataFrame, keys: Sequence[str] = ("ano", "co_escola")
) -> DataFrame:
    """Deduplicate the census by ``keys``, keeping the last loaded record. Rows with a null school code are dropped."""
    return top_k_per_group(
        census.filter("co_escola IS NOT NULL"), keys, [F.desc("registro_id")], 1
    ).drop("pos")


def to_schools(census: DataFrame, year: int | None = None) -> DataFrame:
    """Convert a raw census to one row per school and year, with its name (``nome``), network (``rede``) and flags."""
    normalised = add_missing_columns(
        normalize_census(census, year), ["no_escola", "tp_dependencia"]
    )
    return latest_school_records(
        normalised.withColumns(
            {"nome": F.col("no_escola"), "rede": network_label("tp_dependencia")}
        )
    )


def with_district(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add the ``diretoria`` of each row's ``codigo_municipio``; null for an unknown code."""
    districts = municipalities.select(
        F.col("co_municipio").alias("codigo_municipio"), "diretoria"
    )
    return lookup_join(df, districts, ["codigo_municipio"])


def with_results(
    schools: DataFrame, candidates: DataFrame, *measures: Column, how: str = "left"
) -> DataFrame:
    """Add aggregates over each school's candidates. Both sides of the join have one row per key."""
    return schools.join(
        candidates.groupBy(*SCHOOL_KEY).agg(*measures), list(SCHOOL_KEY), how
    )


def school_table(
    schools: DataFrame, candidates: DataFrame, *measures: Column
) -> DataFrame:
    """Return every school with its subject means, ``count_inscritos``, ``nota_media``, ``socio_index`` and ``measures``."""
    averages = [
        F.expr(f"avg({name}) AS {name}") for name in ("nota_media", "socio_index")
    ]
    return with_results(schools, candidates, *score_measures(), *averages, *measures)


def unpivot_school_means(
    table: DataFrame, keep: Sequence[str], subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Unpivot a school table to long format, with the ``keep`` columns, ``subject`` and ``mean``."""
    means = [
        F.col("nota_media" if subject == "media" else f"avg_{subject}").alias(subject)
        for subject in subjects
    ]
    return table.unpivot(list(dict.fromkeys(keep)), means, "subject", "mean")


def subject_statistics(
    df: DataFrame,
    keys: Sequence[str],
    subjects: Sequence[str] = SUBJECTS,
    **statistics: str,
) -> DataFrame:
    """Aggregate scores per candidate group and ``subject``, with one column per named statistic.

    A statistic is a SQL aggregate with a ``{}`` placeholder for the score, such as ``"avg({})"``. All
    subjects are aggregated together before being exploded into rows, so each group is shuffled once.
    """

    def build_struct_sql(subject: str) -> str:
        fields = (
            f"{aggregate.format(f'nota_{subject}')} AS {name}"
            for name, aggregate in statistics.items()
        )
        return f"struct('{subject}' AS subject, {', '.join(fields)})"

    subject_structs = F.expr(
        f"array({', '.join(map(build_struct_sql, subjects))}) AS _subjects"
    )
    return df.groupBy(*keys).agg(subject_structs).select(*keys, F.inline("_subjects"))


def school_subject_statistics(
    schools: DataFrame,
    candidates: DataFrame,
    subjects: Sequence[str] = SUBJECTS,
    **statistics: str,
) -> DataFrame:
    """Join each school to its :func:`subject_statistics`, dropping schools without candidates."""
    return schools.join(
        subject_statistics(candidates, SCHOOL_KEY, subjects, **statistics),
        list(SCHOOL_KEY),
    )


def with_school_attributes(
    candidates: DataFrame, schools: DataFrame, attribute_cols: Sequence[str]
) -> DataFrame:
    """Add the given school columns to each candidate; null for candidates with no matching school."""
    return lookup_join(
        candidates, schools.select(*SCHOOL_KEY, *attribute_cols), SCHOOL_KEY
    )


def candidate_fact(
    anonymised: DataFrame, schools: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Build the fact table of anonymised candidates, with their district and their school's network and flags."""
    candidate_cols = [
        name for name in FACT_COLUMNS if name not in ("diretoria", "rede", *FLAGS)
    ]
    enriched = shuffle_with_packed_pseudonyms(
        anonymised.select(*candidate_cols),
        lambda packed: with_school_attributes(packed, schools, ["rede", *FLAGS]),
    )
    return with_district(enriched, municipalities).select(*FACT_COLUMNS)
