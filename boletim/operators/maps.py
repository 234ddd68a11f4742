"""GeoJSON features for the map, one per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.parsing import parse_finite_double
from boletim.workspace import stage


def feature(geometry: Column, properties: Sequence[str]) -> Column:
    """Build a GeoJSON Feature as a single-line JSON string, including null properties."""
    feature_struct = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    return F.to_json(feature_struct, {"ignoreNullFields": "false"})


def parse_json_object(json_col: str) -> Column:
    """Parse a column containing exactly one JSON object, returning null for anything else."""
    # The parser stops after the first value, so wrap the input in an array to detect trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_col, F.lit(",0]"))) == 2
    )
    return F.when(
        F.col(json_col).rlike(r"^\s*\{") & is_single_value, F.try_parse_json(json_col)
    )


def municipality_features(
    candidates: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Build a polygon feature with the mean overall score per municipality and exam year, even with no candidates."""
    results = stage(
        candidates.groupBy("ano", "codigo_municipio").agg(
            F.count("*").alias("n_candidates"), F.avg("nota_media").alias("nota_media")
        )
    )
    years = results.agg(F.collect_set("ano")).scalar()
    shapes = municipalities.select(
        F.col("co_municipio").alias("codigo_municipio"),
        F.col("no_municipio").alias("nome"),
        parse_json_object("geometria").alias("geometry"),
        years.alias("years"),
    ).withColumn("ano", F.explode("years"))
    return shapes.join(results, ["ano", "codigo_municipio"], "left").select(
        "ano",
        "codigo_municipio",
        "nome",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        "nota_media",
        F.col("geometry").isNotNull().alias("has_geometry"),
        feature(
            F.col("geometry"), ["ano", "codigo_municipio", "nome", "nota_media"]
        ).alias("feature"),
    )


def with_coordinates(schools: DataFrame) -> DataFrame:
    """Add numeric ``latitude`` and ``longitude`` columns, each null if unparseable or out of range."""
    limits = {"latitude": 90, "longitude": 180}
    parsed = schools.withColumns(
        {name: parse_finite_double(f"nu_{name}") for name in limits}
    )
    return parsed.withColumns(
        {
            name: F.when(F.abs(name) <= limit, F.col(name))
            for name, limit in limits.items()
        }
    )


def school_features(
    school_table: DataFrame, score_col: str = "nota_media"
) -> DataFrame:
    """Build a point feature with tooltip metrics for each school with valid coordinates."""
    tooltip_cols = [score_col, "count_inscritos", "infra_index"]
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    return (
        with_coordinates(school_table)
        .dropna(subset=["latitude", "longitude"])
        .select("ano", "co_escola", "latitude", "longitude", *tooltip_cols)
        .withColumn("feature", feature(point, ["co_escola", *tooltip_cols]))
    )
