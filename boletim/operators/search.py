"""Autocomplete over schools, municipalities and districts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.text import fold, fold_text
from boletim.operators.schools import latest_school_records
from boletim.operators.skew import top_k_per_group

RESULT_COLUMNS = ("term", "kind", "pos", "code", "name", "n_matches")


def name_index(census: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Build the search index of ``kind``, ``code`` and ``name``, using each school's latest name."""

    def to_entries(df: DataFrame, kind: str, code_col: str, name_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(code_col).alias("code"),
            F.col(name_col).alias("name"),
        )

    districts = municipalities.select("diretoria").dropna().distinct()
    return (
        to_entries(
            latest_school_records(census, ["co_escola"]),
            "escola",
            "co_escola",
            "no_escola",
        )
        .unionByName(
            to_entries(municipalities, "municipio", "co_municipio", "no_municipio")
        )
        .unionByName(to_entries(districts, "diretoria", "diretoria", "diretoria"))
    )


def searchable_texts() -> list[Column]:
    """Return the case- and accent-folded search columns: the name and, for schools, the code."""
    return [fold("name"), F.when(F.col("kind") == "escola", fold("code"))]


def search(index: DataFrame, terms: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` matches by code and the total match count, per term and kind.

    An entry matches if its name, or a school's code, contains the term, ignoring case and accents.
    """
    folded = index.withColumns(dict(zip(("_name", "_code"), searchable_texts())))
    matched_terms = [
        F.when(
            F.col("_name").contains(fold_text(term))
            | F.col("_code").contains(fold_text(term)),
            term,
        )
        for term in dict.fromkeys(terms)
    ]
    matches = folded.select(
        *index.columns, F.explode(F.array(*matched_terms)).alias("term")
    ).dropna(subset="term")
    return first_matches(matches, limit).select(*RESULT_COLUMNS)


def first_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``code`` per ``term`` and ``kind``, with rank ``pos`` and total ``n_matches``."""
    counts = matches.groupBy("term", "kind").agg(F.count("*").alias("n_matches"))
    return top_k_per_group(matches, ["term", "kind"], ["code"], limit).join(
        counts, ["term", "kind"]
    )
