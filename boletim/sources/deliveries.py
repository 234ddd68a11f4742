"""Read exam and census records from raw files, resolving each CSV's columns by header name.

The publisher's headers are upper case and are matched exactly. All functions take an inventory
from :mod:`boletim.sources.raw_files`. With ``strict=False``, CSVs that are missing a key column
are also read, and the missing column is filled with nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim import layout
from boletim.functions.features import infra_index
from boletim.functions.parsing import parse_finite_double, parse_yes_flag
from boletim.sources.raw_files import field_at, position_of, records

# The value of ``conjunto`` that marks an exam file; every other file belongs to the census.
EXAM_SET = "exame"

_EXAM_FIELDS = {
    "codigo_municipio": layout.EXAM_MUNICIPALITY,
    **{name: (name,) for name in ("co_escola", *layout.PERSONAL_FIELDS)},
    **{score: (raw,) for raw, score in zip(layout.RAW_SCORES, layout.SCORES)},
}
_CENSUS_FIELDS = {
    "codigo_municipio": layout.CENSUS_MUNICIPALITY,
    "co_escola": layout.CENSUS_SCHOOL,
    **{name: (name,) for name in ("no_escola", "tp_dependencia")},
    **{flag: (source,) for source, flag in layout.FLAG_SOURCES.items()},
}


def is_exam() -> Column:
    return F.col("conjunto").eqNullSafe(EXAM_SET)


def rejection_reason() -> Column:
    """Return the reason a CSV is rejected, or null if it is valid."""

    def is_missing(aliases: Sequence[str]) -> Column:
        return _header_position(aliases).isNull()

    return F.coalesce(
        "problem",
        F.when(
            F.when(is_exam(), is_missing(layout.EXAM_MUNICIPALITY)).otherwise(
                is_missing(layout.CENSUS_MUNICIPALITY)
            ),
            "no municipality column",
        ),
        F.when(~is_exam() & is_missing(layout.CENSUS_SCHOOL), "no school column"),
    )


def rejected_files(inventory_df: DataFrame) -> DataFrame:
    """Return the rejected files and archive members, each with its ``reason``."""
    return inventory_df.select(
        "caminho", "member", "remessa_id", "ano", rejection_reason().alias("reason")
    ).dropna(subset="reason")


def exam_records(
    inventory_df: DataFrame,
    passthrough_cols: Sequence[str],
    extra_fields: Sequence[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Return the records of all valid exam CSVs, with scores as doubles and ``extra_fields`` as strings.

    ``names_school`` and ``names_candidate`` indicate whether the source CSV has a school column and a
    registration number column, respectively.
    """
    presence_flags = {
        "names_school": F.isnotnull("_at_co_escola"),
        "names_candidate": F.isnotnull("_at_nu_inscricao"),
    }
    scores = {score: parse_finite_double(score) for score in layout.SCORES}
    field_aliases = {**_EXAM_FIELDS, **{name: (name,) for name in extra_fields}}
    records_df = _extract_fields(
        inventory_df.filter(is_exam()), field_aliases, passthrough_cols, strict
    )
    return records_df.withColumns({**scores, **presence_flags}).select(
        *passthrough_cols, *field_aliases, *presence_flags
    )


def census_records(
    inventory_df: DataFrame, passthrough_cols: Sequence[str], strict: bool = True
) -> DataFrame:
    """Return the records of all valid census CSVs. A flag is null only if its column is missing from the CSV."""
    records_df = _extract_fields(
        inventory_df.filter(~is_exam()), _CENSUS_FIELDS, passthrough_cols, strict
    )
    flags = {
        flag: F.when(F.isnotnull(f"_at_{flag}"), parse_yes_flag(flag))
        for flag in layout.FLAGS
    }
    return records_df.withColumns(flags).select(
        *passthrough_cols, *_CENSUS_FIELDS, infra_index().alias("infra_index")
    )


def _header_position(aliases: Sequence[str]) -> Column:
    return position_of(*(alias.upper() for alias in aliases))


def _extract_fields(
    inventory_df: DataFrame,
    field_aliases: Mapping[str, Sequence[str]],
    passthrough_cols: Sequence[str],
    strict: bool,
) -> DataFrame:
    """Resolve each field's header position once per CSV, then extract the field from every record."""
    positions = {
        f"_at_{name}": _header_position(aliases)
        for name, aliases in field_aliases.items()
    }
    resolved_df = (
        inventory_df.filter(rejection_reason().isNull()) if strict else inventory_df
    ).withColumns(positions)
    return records(resolved_df, [*passthrough_cols, *positions]).withColumns(
        {name: field_at(f"_at_{name}") for name in field_aliases}
    )
