"""Tests for edge rasterization and the choropleth map against hand-computed results."""

import json

from pyspark.sql import functions as F

from placeweave.jobs import maps
from placeweave.operators.raster import rasterize_regions
from placeweave.plans.maps import crawl_to_region_map
from placeweave.sources.tables import SCHEMAS
from tests.helpers import assert_rows, frame
from tests.made_up import record


def test_rasterized_lines_round_half_up_and_count_once_per_pixel(spark, tmp_path):
    edges_path = tmp_path / "edges.csv"
    places_path = tmp_path / "places.csv"
    edges_path.write_text('a,b,9\nb,a,2\n"c\nd",b,3\na,"c\nd",5\na,off,7\n')
    places_path.write_text('A,0.1,0.1\nB,-0.5,-1.0\n"C\nD",0.2,0.3\nOff,91,0\n')
    pixels = maps.run_raster_job(
        spark, str(edges_path), str(places_path), str(tmp_path / "out"), 2
    )
    assert_rows(pixels, [(0, 0, 3, 10, 5), (-1, 0, 2, 5, 3), (-2, -1, 2, 5, 3)])


def square(low: float, high: float) -> list:
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


def test_regions_count_each_page_once_and_are_written_as_features(spark, tmp_path):
    geometries = [
        {"type": "Point", "coordinates": [1, 1]},
        {"type": "Polygon", "coordinates": [square(0, 10), square(4, 6)]},
        {"type": "MultiPolygon", "coordinates": [[square(0, 1.5)], [square(4, 6)]]},
        {"type": "Polygon", "coordinates": [square(20, 30)]},
    ]
    features = [
        {"type": "Feature", "properties": {"NAME": "x"}, "geometry": g}
        for g in geometries
    ]
    text = json.dumps({"type": "FeatureCollection", "features": features})
    files = frame(
        spark, SCHEMAS["boundary_files"], [("a.json", text), ("cut.json", text[:-9])]
    )
    locations = enumerate(
        [("Alder", 1.0), ("Birch", 2.0), ("Cedar", 5.0), ("Elm", 25.0)]
    )
    cities = frame(
        spark,
        SCHEMAS["cities"],
        [(i, city, coord, coord, *[None] * 6) for i, (city, coord) in locations],
    )
    # Synthetic test pages.
    pages = [
        record("http://a.example.au/", body)
        for body in ("Alder Birch", "Cedar", "Cedar")
    ]
    records = frame(spark, "content string", zip(pages))

    expected = [("a.json", 1, 2, 1), ("a.json", 2, 2, 2), ("a.json", 3, 0, 0)]
    assert_rows(
        maps.run_region_map_job(records, cities, files, str(tmp_path)), expected
    )
    lines = "".join(
        part.read_text() for part in tmp_path.glob("regions/part-*")
    ).splitlines()
    written = {
        tuple(f["properties"].values()): f["geometry"] for f in map(json.loads, lines)
    }
    assert written == {("x", *row): geometries[row[1]] for row in expected}
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), [("cut.json", "malformed")]
    )

    backdrop = maps.run_backdrop_job(
        spark, f"{tmp_path}/regions", f"{tmp_path}/picture", 2
    )
    areas = backdrop.groupBy("file_path", "feature_no").agg(
        F.expr("sum(x_to - x_from + 1) AS area")
    )
    assert_rows(areas.select("area"), [(400 - 16,), (9 + 16,), (400,)])


def test_pixel_runs_merge_adjacent_polygons_and_exclude_overlapping_holes(spark):
    polygon_with_holes = [square(-3, 3)[::-1], square(-2, 0), square(-1, 4)[:-1]]
    geometries = [
        [polygon_with_holes, [square(-4, -2)]],
        [[square(0.1, 0.4)]],
        None,
        [[], [[]]],
    ]
    regions = frame(
        spark,
        "id int, polygons array<array<array<array<double>>>>",
        enumerate(geometries),
    )
    runs = [(-4, -4, -3), (-3, -4, 2), (-2, -3, -3), (-2, 0, 2), (-1, -3, -3)]
    runs += [(y, -3, -2) for y in range(3)]
    assert_rows(
        rasterize_regions(regions, ["id"], pixels_per_degree=1),
        [(0, *run) for run in runs],
    )


def test_empty_tables_have_no_regions(spark, empty):
    assert_rows(crawl_to_region_map(spark, empty.path), [])
