"""Conform deliveries from any year's layout to a common schema.

Source columns are resolved once per table from its header, never row by row.
Column names are matched case-insensitively, as in Spark.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from boletim import layout
from boletim.functions import quoted
from boletim.functions.features import infra_index
from boletim.functions.parsing import (
    parse_finite_double,
    parse_integer,
    parse_as,
    parse_yes_flag,
)
from boletim.functions.text import snake_case_name


class LayoutError(ValueError):
    """Raised when a delivery is missing a required column."""


def find_column(df: DataFrame, *aliases: str) -> str | None:
    """Return the first alias present in ``df``, as spelled by the caller, or ``None``."""
    present = {name.lower() for name in df.columns}
    return next((alias for alias in aliases if alias.lower() in present), None)


def require_column(df: DataFrame, aliases: Sequence[str], description: str) -> str:
    name = find_column(df, *aliases)
    if name is None:
        raise LayoutError(
            f"No {description} column: expected one of {list(aliases)}, found {df.columns}."
        )
    return name


def existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if find_column(df, name)]


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the columns in ``names`` that exist, in the given order."""
    return df.select(*existing_columns(df, names))


def add_missing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any missing columns in ``names`` as null string columns."""
    missing = [name for name in names if not find_column(df, name)]
    return (
        df.withColumns(dict.fromkeys(missing, F.expr("string(NULL)")))
        if missing
        else df
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist, replacing any column that already has a target name."""
    renames = {old: mapping[old] for old in existing_columns(df, list(mapping))}
    replaced = {new.lower() for new in renames.values()} - {
        old.lower() for old in renames
    }
    return df.drop(*replaced).withColumnsRenamed(renames)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to unaccented snake case. Raise ``LayoutError`` if the new names collide."""
    names = [snake_case_name(name) for name in df.columns]
    name_counts = Counter(names)
    collisions = [old for old, new in zip(df.columns, names) if name_counts[new] > 1]
    if collisions:
        raise LayoutError(
            f"Columns {collisions} collide once their names are normalised."
        )
    return df.toDF(*names)


def apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema`` by name; ``n_bad`` counts the values in each row that failed to parse.

    Columns outside the schema are dropped, and missing columns are filled with nulls.
    """
    typed_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    failure_exprs = [
        f"int({quoted('_had_' + field.name)} AND {quoted(field.name)} IS NULL)"
        for field in typed_fields
    ]
    return (
        add_missing_columns(raw_df, schema.names)
        .withColumns(
            {f"_had_{field.name}": F.isnotnull(field.name) for field in typed_fields}
        )
        .withColumns(
            {field.name: parse_as(field.name, field.dataType) for field in schema}
        )
        .select(*schema.names, F.expr(" + ".join(failure_exprs) or "0").alias("n_bad"))
    )


def normalize_exam(
    exam: DataFrame,
    year: int | None = None,
    municipality: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input candidate, with ``ano``, ``codigo_municipio`` and the five numeric scores.

    The school code, personal fields and ``keep`` columns are passed through if present. Missing
    subjects are null. ``year`` sets ``ano`` on every row; without it the input must have its own
    year column. ``municipality`` filters to rows with exactly that code.
    """
    municipality_col = require_column(
        exam, layout.EXAM_MUNICIPALITY, "exam municipality"
    )
    passthrough_cols = existing_columns(
        exam, ["co_escola", *layout.PERSONAL_FIELDS, *keep]
    )
    derived = {
        "ano": _year_column(exam, year),
        "codigo_municipio": F.expr(f"string({quoted(municipality_col)})"),
        **{
            score: parse_finite_double(raw)
            for raw, score in zip(layout.RAW_SCORES, layout.SCORES)
        },
    }
    normalized = add_missing_columns(exam, layout.RAW_SCORES).withColumns(derived)
    return filter_municipality(
        normalized.select("ano", "codigo_municipio", *passthrough_cols, *layout.SCORES),
        municipality,
    )


def normalize_census(
    census: DataFrame, year: int | None = None, municipality: str | None = None
) -> DataFrame:
    """Return one row per input school, with ``ano``, ``codigo_municipio``, the three flags and ``infra_index``.

    All other columns and duplicate rows are preserved. A flag is 0 for any value other than yes,
    and null only when its source column is missing.
    """
    renames = {
        require_column(
            census, layout.CENSUS_MUNICIPALITY, "census municipality"
        ): "codigo_municipio"
    }
    if school_col := find_column(census, *layout.CENSUS_SCHOOL):
        renames[school_col] = "co_escola"
    flags = {
        flag: (
            parse_yes_flag(source)
            if find_column(census, source)
            else F.lit(None).cast("int")
        )
        for source, flag in layout.FLAG_SOURCES.items()
    }
    normalized = rename_columns(census, renames).withColumns(
        {"ano": _year_column(census, year), **flags}
    )
    return filter_municipality(
        normalized.withColumn("infra_index", infra_index()), municipality
    )


def filter_municipality(df: DataFrame, municipality: str | None) -> DataFrame:
    """Filter to rows with exactly this municipality code, or return all rows if it is ``None``."""
    return (
        df
        if municipality is None
        else df.filter(F.col("codigo_municipio") == municipality)
    )


def _year_column(df: DataFrame, year: int | None) -> Column:
    if year is not None:
        return F.lit(year).cast("int")
    name = require_column(df, ("ano", "nu_ano"), "year")
    is_string = any(
        field.name.lower() == name and isinstance(field.dataType, StringType)
        for field in df.schema
    )
    return parse_integer(name) if is_string else F.expr(f"int({name})")
