"""School area tests, checked against ray casting and a brute-force nearest-neighbour search."""

import json
import random
from collections import defaultdict
from functools import partial
from itertools import product

import numpy as np
import pytest

from boletim.operators.areas import nearest_sites, school_areas
from boletim.operators.skew import BROADCAST_BYTES, lookup_join
from boletim.queries import dashboard
from boletim.sources.inputs import Inputs
from boletim.workspace import stage
from tests import plain_files
from tests.support import (
    get_data_dir,
    capture_executed_plans,
    create_df,
    collect_records,
    collect_sorted_tuples,
)

SCHOOLS_DDL = """
    ano int, co_escola string, codigo_municipio string, nu_longitude string, nu_latitude string, nota_media double
"""
CELLS_DDL = "codigo_municipio string, row bigint, col bigint"
SITES_DDL = "ano int, codigo_municipio string, name string, x double, y double"


def parse_rings(geojson: str | None) -> list:
    try:
        shape = json.loads(geojson)
        polygons = {
            "Polygon": [shape["coordinates"]],
            "MultiPolygon": shape["coordinates"],
        }[shape["type"]]
        return [
            [(point[0], point[1]) for point in ring]
            for polygon in polygons
            for ring in polygon
        ]
    except (TypeError, ValueError, LookupError):
        return []


def is_inside(rings: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    odd_crossings, on_boundary = np.zeros((2, len(x)), bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if y1 != y2:
                odd_crossings ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
            is_between = (x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0
            on_boundary |= is_between & ((x - x1) * (y2 - y1) == (y - y1) * (x2 - x1))
    return odd_crossings | on_boundary


def reference_areas(
    schools: list[dict], shapes: dict[str, str | None], cells_per_degree: int
) -> dict[tuple, list[tuple]]:
    """Return the grid cells assigned to each school located within its municipality."""
    sites = defaultdict(lambda: defaultdict(list))
    areas = {}
    for school in sorted(schools, key=lambda school: school["co_escola"]):
        x, y = (
            plain_files.number(school[name]) for name in ("nu_longitude", "nu_latitude")
        )
        rings = parse_rings(shapes.get(school["codigo_municipio"]))
        if None not in (x, y) and is_inside(rings, np.array([x]), np.array([y]))[0]:
            sites[school["codigo_municipio"]][school["ano"]].append(
                (school["co_escola"], x, y)
            )
    for municipality, by_year in sites.items():
        rings = parse_rings(shapes[municipality])
        vertices = np.floor(np.concatenate(rings) * cells_per_degree).astype(int)
        grid = np.array(
            list(product(*map(range, vertices.min(axis=0), vertices.max(axis=0) + 1)))
        )
        cells = grid[is_inside(rings, *((grid + 0.5) / cells_per_degree).T)]
        for year, year_sites in by_year.items():
            distances = np.array(
                [
                    np.hypot(*((cells + 0.5) / cells_per_degree - (x, y)).T)
                    for _, x, y in year_sites
                ]
            )
            nearest = (distances <= distances.min(axis=0) + 1e-12).argmax(axis=0)
            areas |= {
                (year, site[0]): sorted(map(tuple, cells[nearest == n].tolist()))
                for n, site in enumerate(year_sites)
            }
    return areas


def assert_areas(
    result, schools: list[dict], shapes: dict, cells_per_degree: int = 64
) -> dict:
    expected = reference_areas(schools, shapes, cells_per_degree)
    rows = collect_records(result)
    assert sorted((row["ano"], row["co_escola"]) for row in rows) == sorted(
        (s["ano"], s["co_escola"]) for s in schools
    )
    for row in rows:
        feature, cells = json.loads(row["feature"]), expected.get(
            (row["ano"], row["co_escola"])
        )
        grid_rings = [
            (np.array(ring) * cells_per_degree).astype(int)
            for ring in parse_rings(json.dumps(feature["geometry"]))
        ]
        covered = [
            cell
            for ring in grid_rings
            for cell in product(*map(range, ring.min(axis=0), ring.max(axis=0)))
        ]
        assert (row["placed"], row["n_cells"], sorted(covered)) == (
            cells is not None,
            len(cells or []),
            cells or [],
        )
        assert (feature["geometry"] is None) == (not cells)
        assert feature["properties"] == {
            name: row[name] for name in ("co_escola", "nota_media")
        }
    return expected


def test_school_areas_handle_holes_multipolygons_boundaries_clusters_and_ties(spark):
    def box(west: float, south: float, east: float, north: float) -> list:
        return [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]

    polygons = [[box(10, 0, 12, 2)], [box(11, 1, 13, 3)], [box(40, 9, 41, 10)]]
    geometries = {
        "holed": {
            "type": "Polygon",
            "coordinates": [box(-5, -5, 5, 5), box(-1.125, -1.125, 1.125, 1.125)],
        },
        "isles": {"coordinates": polygons, "type": "MultiPolygon"},
        "slanted": {
            "type": "Polygon",
            "coordinates": [[[0.125, 0.125, 7], [3.125, 3.125, 7], [6.125, 0.125, 7]]],
        },
        "tiny": {"type": "Polygon", "coordinates": [box(0, 0, 0.1, 0.1)]},
        "line": {"type": "MultiLineString", "coordinates": [box(-5, -5, 5, 5)]},
        "broken": {"type": "Polygon", "coordinates": [[[-5, -5], [5], [0, 5]]]},
    }
    shapes = {name: json.dumps(geometry) for name, geometry in geometries.items()}
    shapes |= {"cut": shapes["holed"][:-2], "null": None}
    rng = random.Random(0)
    locations = [
        ("holed", rng.randrange(-12, 13) / 2, rng.randrange(-12, 13) / 2)
        for _ in range(120)
    ]
    locations += [
        ("holed", 3 + rng.random() / 100, 3 + rng.random() / 100) for _ in range(100)
    ]
    locations += [
        ("isles", x, y)
        for x, y in ((10, 0), (11.5, 1.5), (12.5, 2.5), (13, 3), (20, 5))
    ]
    locations += [
        ("slanted", x, y)
        for x, y in ((1, 1), (3, 0.125), (0, 0.125), (2, 3.125), (3.125, 3.125))
    ]
    locations += [
        (name, 0.05, 0.05)
        for name in ("tiny", "line", "broken", "cut", "null", "unknown", None)
    ]
    locations += [("holed", x, 3) for x in ("3,0", "NaN", "1e30", " 4 ")]
    rows = [
        (2023 + n % 2, f"E{n * 37 % 251}", municipality, str(x), str(y), n or None)
        for n, (municipality, x, y) in enumerate(locations)
    ]

    schools_df = create_df(spark, SCHOOLS_DDL, rows)
    municipalities_df = create_df(
        spark, "co_municipio string, geometria string", shapes.items()
    )
    areas = assert_areas(
        school_areas(schools_df, municipalities_df, cells_per_degree=4),
        collect_records(schools_df),
        shapes,
        4,
    )
    assert [] in areas.values() and sum(map(len, areas.values())) > 3000
    assert_areas(
        school_areas(schools_df, municipalities_df.limit(0)),
        collect_records(schools_df),
        {},
    )


def test_school_choropleth_matches_reference_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    shapes = {
        row["co_municipio"]: row["geometria"]
        for row in plain_files.load(data_dir, "municipalities")
    }
    assert assert_areas(
        dashboard.school_choropleth(spark, data_dir),
        collect_records(Inputs(spark, data_dir).schools),
        shapes,
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_site_cell_pairs_are_not_materialized_or_sorted(
    spark, monkeypatch, broadcast_bytes
):
    rng = random.Random(0)
    grid = list(product(range(-8, 9), repeat=2))
    # Grid-aligned sites produce exact ties; small offsets test both sides of the tie tolerance.
    offsets = (0, 0, 3e-13, 1e-10)
    locations = {
        f"E{n}": (
            rng.randrange(-16, 19) / 2 + rng.choice(offsets),
            rng.randrange(-16, 19) / 2,
        )
        for n in range(400)
    }
    cells_df = create_df(spark, CELLS_DDL, [("01", *cell) for cell in grid])
    rows = [(2024, "01", name, *location) for name, location in locations.items()]
    sites_df = create_df(spark, SITES_DDL, rows)

    def reference_nearest_site(row: int, col: int) -> str:
        distances = {
            name: np.hypot(col + 0.5 - x, row + 0.5 - y)
            for name, (x, y) in locations.items()
        }
        min_distance = min(distances.values())
        return min(
            name
            for name, distance in distances.items()
            if distance - min_distance <= 1e-12
        )

    def assert_nearest_sites() -> None:
        assigned_df = nearest_sites(
            cells_df, sites_df, "name", ["ano"], cells_per_degree=1
        )
        assert collect_sorted_tuples(assigned_df, "row", "col", "name") == [
            (*cell, reference_nearest_site(*cell)) for cell in grid
        ]

    staged_dfs = []
    monkeypatch.setattr(
        "boletim.operators.areas.stage",
        lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1],
    )
    monkeypatch.setattr(
        "boletim.operators.areas.lookup_join",
        partial(lookup_join, max_bytes=broadcast_bytes),
    )
    plans = capture_executed_plans(spark, assert_nearest_sites)
    assert max(df.count() for df in staged_dfs) < 4 * (len(locations) + len(grid))
    assert not any("min(struct(" in plan for plan in plans)


def test_nearest_sites_handles_duplicates_null_keys_and_empty_input(spark):
    grid = [(region, 0, col) for region in ("01", None) for col in range(8)]
    cells_df = create_df(spark, CELLS_DDL, grid)
    rows = [
        *[(2024, "01", "thrice", x, 0.5) for x in (1.0, 1.0, 7.0)],
        (2024, "01", None, 4.0, 0.5),
        (2024, None, "nowhere", 1.0, 0.5),
        (None, "01", "timeless", 1.0, 0.5),
    ]
    sites_df = create_df(spark, SITES_DDL, rows)
    find_nearest = partial(nearest_sites, name="name", by=["ano"], cells_per_degree=1)
    assert collect_sorted_tuples(find_nearest(cells_df, sites_df)) == [
        (2024, "01", 0, n, None if n in (3, 4) else "thrice") for n in range(8)
    ]
    assert find_nearest(cells_df, sites_df.limit(0)).isEmpty()
