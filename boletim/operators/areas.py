"""Derive school areas from point locations using a grid, a point-in-polygon join and a nearest-neighbour search.

Degrees are treated as planar coordinates. Both spatial joins are equi-joins on grid cells, and only
built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.parsing import parse_finite_double
from boletim.operators.maps import feature, parse_json_object
from boletim.operators.skew import lookup_join
from boletim.workspace import stage

CELLS_PER_DEGREE = 64
# Distances within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-12

_REGION_KEY = "codigo_municipio"
# Each search tile has 2 ** _TILE_BITS child tiles per side.
_TILE_BITS = 2
# Prune a site only if it is this much farther across the whole tile, so rounding error cannot affect the result.
_PRUNING_TOLERANCE = 1e-9


def polygon_edges(
    municipalities: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return each municipality's edges from (``x1``, ``y1``) to (``x2``, ``y2``), once per grid ``row`` they touch.

    Only GeoJSON Polygons and MultiPolygons whose coordinates are all valid degree values produce edges.
    """

    def parse_coordinates(depth: int) -> Column:
        array_type = "array<" * depth + "double" + ">" * depth
        return F.from_json("geometria", f"coordinates {array_type}")["coordinates"]

    geom_type = F.try_variant_get(parse_json_object("geometria"), "$.type", "string")
    rings = F.when(geom_type == "Polygon", parse_coordinates(3)).when(
        geom_type == "MultiPolygon", F.flatten(parse_coordinates(4))
    )
    shapes = municipalities.select(
        F.col("co_municipio").alias(_REGION_KEY), rings.alias("rings")
    ).filter(
        "forall(rings, ring -> forall(ring, p -> abs(get(p, 0)) <= 360 AND abs(get(p, 1)) <= 360))"
    )
    next_vertex = "ring[(n + 1) % size(ring)]"
    endpoints = f"struct(p[0] AS x1, p[1] AS y1, {next_vertex}[0] AS x2, {next_vertex}[1] AS y2)"
    edges = shapes.select(_REGION_KEY, F.explode("rings").alias("ring"))
    edges = edges.selectExpr(
        _REGION_KEY, f"inline(transform(ring, (p, n) -> {endpoints}))"
    )
    row_bounds = (
        F.floor(bound_fn("y1", "y2") * cells_per_degree)
        for bound_fn in (F.least, F.greatest)
    )
    return edges.withColumn("row", F.explode(F.sequence(*row_bounds)))


def points_inside(
    points: DataFrame, edges: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the points whose ``x`` and ``y`` lie inside their municipality or on its boundary.

    ``points`` must be distinct rows, and ``edges`` the staged output of :func:`polygon_edges`.
    Uses ray casting: each point is joined only to the edges in its grid row, and is inside if an
    odd number of them cross the ray to its right.
    """
    indexed_points = points.withColumn("_row", F.floor(F.col("y") * cells_per_degree))
    joined = lookup_join(
        indexed_points,
        edges.withColumnRenamed("row", "_row"),
        [_REGION_KEY, "_row"],
        "inner",
    )
    cross_product = "(x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)"
    in_edge_bbox = "x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)"
    crosses_ray = f"(y1 > y) != (y2 > y) AND ({cross_product} > 0) = (y2 > y1)"
    is_inside = F.expr(
        f"count_if({crosses_ray}) % 2 = 1 OR bool_or({cross_product} = 0 AND {in_edge_bbox})"
    )
    return (
        joined.groupBy(*points.columns)
        .agg(is_inside.alias("_inside"))
        .filter("_inside")
        .drop("_inside")
    )


def cells_inside(
    edges: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return the ``row`` and ``col`` of every cell whose centre lies in each municipality."""
    spans = edges.groupBy(_REGION_KEY, "row").agg(
        F.expr("min(least(x1, x2)) west"), F.expr("max(greatest(x1, x2)) east")
    )
    col_indices = F.sequence(
        *(F.floor(F.col(bound) * cells_per_degree) for bound in ("west", "east"))
    )
    repartitioned = spans.repartition(
        edges.sparkSession.sparkContext.defaultParallelism
    )
    cells = repartitioned.select(
        _REGION_KEY, "row", F.explode(col_indices).alias("col")
    )
    return points_inside(
        cells.withColumns(_tile_centre(0, cells_per_degree)), edges, cells_per_degree
    ).drop("x", "y")


def nearest_sites(
    cells: DataFrame,
    sites: DataFrame,
    name: str,
    by: Sequence[str],
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Return the ``name`` of the nearest site in the same municipality for each cell and ``by`` group.

    ``cells`` must be staged. Ties are broken by the smallest name. To avoid a cross join of cells and
    sites, the search descends through progressively smaller tiles and prunes a site once the site nearest
    the tile's centre is closer across the whole tile (Kanungo et al., 2002). Each level therefore keeps
    only a few rows per site and tile.

    Joining those rows to child tiles yields many times more pairs, so the pairs are never materialised,
    shuffled or sorted. They are computed twice: once to find each tile's minimum and once to compare with it.
    """
    extents = cells.groupBy(_REGION_KEY).agg(
        F.expr("greatest(max(row) - min(row), max(col) - min(col)) AS extent")
    )
    max_level = (extents.agg(F.max("extent")).first()[0] or 0).bit_length() - 1
    sites_by_position = sites.groupBy(
        *by, _REGION_KEY, F.col("x").alias("site_x"), F.col("y").alias("site_y")
    )
    candidates = sites_by_position.agg(F.min(name).alias(name))
    site_cols = candidates.columns
    parent_keys = [_REGION_KEY]
    tile_keys = [*by, _REGION_KEY, "row", "col"]
    min_distance = F.min("distance").alias("best_distance")
    # A min over a struct would make Spark sort all pairs. Both min_by calls see the same rows, so they pick the same site.
    best_site = [
        F.min_by(f"site_{axis}", "distance").alias(f"best_{axis}") for axis in "xy"
    ]
    for level in range(max(max_level, 0) // _TILE_BITS * _TILE_BITS, 0, -_TILE_BITS):
        candidates = stage(candidates)
        tiles = cells.selectExpr(
            _REGION_KEY, f"row >> {level} AS row", f"col >> {level} AS col"
        ).distinct()
        nearest = (
            _pair_sites_with_tiles(
                candidates, tiles, parent_keys, level, cells_per_degree
            )
            .groupBy(*tile_keys)
            .agg(min_distance, *best_site)
        )
        pairs = _pair_sites_with_tiles(
            candidates, stage(nearest), [*by, *parent_keys], level, cells_per_degree
        )
        non_dominated = pairs.filter(~_is_dominated((2**level - 1) / cells_per_degree))
        candidates = non_dominated.selectExpr(
            *site_cols, "row AS outer_row", "col AS outer_col"
        )
        parent_keys = [_REGION_KEY, "outer_row", "outer_col"]
    # Partition by tile so each task holds only its own cells' minima. Rebalancing still splits skewed tiles.
    candidates = stage(candidates.hint("rebalance", *by, *parent_keys))
    nearest = (
        _pair_sites_with_tiles(candidates, cells, parent_keys, 0, cells_per_degree)
        .groupBy(*tile_keys)
        .agg(min_distance)
    )
    pairs = _pair_sites_with_tiles(
        candidates, stage(nearest), [*by, *parent_keys], 0, cells_per_degree
    )
    tied = pairs.filter(F.col("distance") - F.col("best_distance") <= TIE_TOLERANCE)
    return tied.groupBy(*tile_keys).agg(F.min(name).alias(name))


def cells_to_multipolygon(
    cells: DataFrame, by: Sequence[str], cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return ``n_cells`` and a MultiPolygon ``geometry`` per group, with one rectangle per horizontal run of cells."""
    run_id = F.col("col") - F.row_number().over(
        Window.partitionBy(*by, "row").orderBy("col")
    )
    runs = (
        cells.withColumn("run", run_id)
        .groupBy(*by, "row", "run")
        .agg(F.expr("min(col) col"), F.expr("count(*) n"))
    )

    def to_rectangle(run: Column) -> Column:
        west, east, south, north = (
            n / cells_per_degree
            for n in (run.col, run.col + run.n, run.row, run.row + 1)
        )
        corners = [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]
        return F.array(F.array(*(F.array(*corner) for corner in corners)))

    polygons = F.transform(
        F.array_sort(F.collect_list(F.struct("row", "col", "n"))), to_rectangle
    )
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), polygons.alias("coordinates")
    )
    return runs.groupBy(*by).agg(
        F.sum("n").alias("n_cells"), geometry.alias("geometry")
    )


def school_areas(
    school_table: DataFrame,
    municipalities: DataFrame,
    score_col: str = "nota_media",
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Return every school with a GeoJSON ``feature`` covering the ``n_cells`` for which it is the nearest school.

    A school is ``placed`` if its coordinates lie in its municipality. For each year, a municipality's
    cells are assigned to its placed schools. A school with no cells has a null geometry.
    """
    school_keys = ["ano", "co_escola"]
    coords = {
        "x": parse_finite_double("nu_longitude"),
        "y": parse_finite_double("nu_latitude"),
    }
    schools = stage(
        school_table.withColumns(coords).select(
            *school_keys, _REGION_KEY, *coords, score_col
        )
    )
    edges = stage(polygon_edges(municipalities, cells_per_degree))
    placed = stage(points_inside(schools.drop(score_col), edges, cells_per_degree))
    assigned_cells = nearest_sites(
        stage(cells_inside(edges, cells_per_degree)),
        placed,
        "co_escola",
        ["ano"],
        cells_per_degree,
    )
    return (
        schools.join(
            placed.select(*school_keys, F.lit(True).alias("placed")),
            school_keys,
            "left",
        )
        .join(
            cells_to_multipolygon(assigned_cells, school_keys, cells_per_degree),
            school_keys,
            "left",
        )
        .fillna({"placed": False, "n_cells": 0})
        .select(
            *school_keys,
            "placed",
            "n_cells",
            score_col,
            feature(F.col("geometry"), ["co_escola", score_col]).alias("feature"),
        )
    )


def _tile_centre(level: int, cells_per_degree: int) -> dict[str, Column]:
    return {
        axis: (F.col(index) + 0.5) * 2**level / cells_per_degree
        for axis, index in (("x", "col"), ("y", "row"))
    }


def _pair_sites_with_tiles(
    sites: DataFrame,
    tiles: DataFrame,
    keys: Sequence[str],
    level: int,
    cells_per_degree: int,
) -> DataFrame:
    """Join each site to the child ``tiles`` of its parent tile and add its ``distance`` to their centres."""
    child_tiles = tiles.selectExpr(
        "*", f"row >> {_TILE_BITS} AS outer_row", f"col >> {_TILE_BITS} AS outer_col"
    )
    pairs = lookup_join(sites, child_tiles, keys, "inner").withColumns(
        _tile_centre(level, cells_per_degree)
    )
    return pairs.withColumn(
        "distance",
        F.expr("sqrt((x - site_x) * (x - site_x) + (y - site_y) * (y - site_y))"),
    )


def _is_dominated(span: float) -> Column:
    """Check whether the tile's best site is closer than this site for every cell in the tile.

    The difference of two squared distances is linear, so its minimum over a tile is at a corner cell.
    ``span`` is the distance between the centres of the first and the last cell along a side.
    """
    diff_at_centre = F.expr("distance * distance - best_distance * best_distance")
    slope = F.expr("abs(site_x - best_x) + abs(site_y - best_y)")
    return diff_at_centre - span * slope > 2 * _PRUNING_TOLERANCE * (
        F.col("distance") + span
    )
