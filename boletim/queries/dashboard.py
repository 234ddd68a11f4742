"""Dashboard queries: saved views, search, map layers, exports and reports."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators import areas, maps, views
from boletim.operators.search import name_index, search
from boletim.operators.views import Filters
from boletim.plans import panels, reports
from boletim.sources.exports import export_csv, export_layers
from boletim.sources.inputs import Inputs
from boletim.sources.trigrams import TrigramIndex
from boletim.workspace import new_output_path, get_session_salt, stage

log = logging.getLogger(__name__)

# Default search terms and export filters, which callers can override.
DEFAULT_TERMS = ("sao", "ÁGI", "de-0", "3500")
DEFAULT_EXPORT_FILTERS = Filters(
    years=(2023, 2024, 2025), network="Estadual", socio_min=0.3, socio_max=0.6
)


def view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean maths score of the candidates that match each saved view's filters."""
    inputs = Inputs(spark, data_dir)
    return views.evaluate_views(
        inputs.table("saved_views"),
        inputs.schools,
        inputs.candidates,
        inputs.municipalities,
    )


def selection_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly results for the schools selected in each saved view."""
    inputs = Inputs(spark, data_dir)
    return views.selection_results(
        inputs.table("saved_views"), inputs.schools, inputs.candidates
    )


def linked_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plots, ranks and map points per subject for each saved view's schools, with its filters applied."""
    inputs = Inputs(spark, data_dir)
    return views.linked_panels(
        inputs.table("saved_views"),
        inputs.schools,
        inputs.candidates,
        inputs.municipalities,
    )


def saved_comparisons(
    spark: SparkSession, data_dir: str, default_year: int = 2025
) -> DataFrame:
    """Compare up to three schools per saved view. Views that select more are exported as rejects."""
    inputs = Inputs(spark, data_dir)
    rejects_path = new_output_path(spark, "rejected_comparisons")
    saved_views = inputs.table("saved_views")
    export_csv(views.oversized_comparisons(saved_views), rejects_path)
    log.info(
        "Views that select too many schools to compare are listed in %s.", rejects_path
    )
    return views.compare_views(saved_views, inputs.school_table, default_year)


def search_names(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Return the first twenty schools, municipalities and districts that match each search term."""
    inputs = Inputs(spark, data_dir)
    return search(name_index(inputs.census, inputs.municipalities), terms)


def indexed_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Write a trigram index of all names, and run the same search as ``search_names`` against its postings."""
    inputs = Inputs(spark, data_dir)
    index = TrigramIndex(spark, new_output_path(spark, "name_index"))
    index.build(name_index(inputs.census, inputs.municipalities))
    return index.search(terms)


def municipality_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GeoJSON layer of municipalities per year, and return its features."""
    inputs = Inputs(spark, data_dir)
    features = maps.municipality_features(inputs.candidates, inputs.municipalities)
    export_layers(features, new_output_path(spark, "municipality_layer"))
    return features


def school_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GeoJSON layer of school points per year, and return its features."""
    features = stage(maps.school_features(Inputs(spark, data_dir).school_table))
    export_layers(features, new_output_path(spark, "school_layer"))
    return features


def school_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GeoJSON layer per year with each school's Voronoi cell within its municipality."""
    inputs = Inputs(spark, data_dir)
    features = stage(areas.school_areas(inputs.school_table, inputs.municipalities))
    export_layers(features, new_output_path(spark, "school_areas"))
    return features


def school_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-school records for the aggregates API as JSON Lines, and read them back."""
    return reports.export_school_records(
        Inputs(spark, data_dir).school_table, new_output_path(spark, "school_records")
    )


def exported_schools(
    spark: SparkSession, data_dir: str, filters: Filters = DEFAULT_EXPORT_FILTERS
) -> DataFrame:
    """Export the schools that match the dashboard's filters as CSV, and read the file back."""
    return reports.export_schools(
        Inputs(spark, data_dir).school_table,
        filters,
        new_output_path(spark, "schools_csv"),
    )


def exported_panels(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Export every dashboard panel as JSON Lines, and return the row counts per panel and year."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "panels")
    panel_dfs = panels.export_panels(
        inputs.schools, inputs.candidates, inputs.municipalities, filters, path
    )
    labelled_dfs = (
        df.select(F.lit(name).alias("panel"), "ano") for name, df in panel_dfs.items()
    )
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("panel", "ano")
        .agg(F.count("*").alias("n_rows"))
    )


def district_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each district's yearly report data with its annexes, and return the summary."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "reports")
    return reports.write_report_bundle(
        inputs.exam, inputs.municipalities, path, get_session_salt(spark)
    )
