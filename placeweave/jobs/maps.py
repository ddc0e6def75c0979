"""Build map layers and plot statistics from an edge file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placeweave.functions.columns import decode_file_path
from placeweave.jobs import EDGES, QUARANTINE
from placeweave.jobs.graph_export import read_exported_edges
from placeweave.operators.cooccurrence import build_cooccurrence_edges
from placeweave.operators.dictionary import Dictionary, normalize_gazetteer_names
from placeweave.operators.distribution import compute_box_plot_stats, strength_histogram
from placeweave.operators.edges import compute_degrees, get_latest_edges
from placeweave.operators.gazetteer import build_gazetteer_lookup, join_node_attributes
from placeweave.operators.geography import count_region_mentions
from placeweave.operators.layers import edge_layer, with_edge_strength, node_layer
from placeweave.operators.mentions import extract_page_entities
from placeweave.operators.pages import DEFAULT_NEEDLE, filter_and_key_pages
from placeweave.operators.raster import (
    PIXELS_PER_DEGREE,
    rasterize_edges,
    rasterize_regions,
)
from placeweave.sources.boundaries import (
    parse_boundaries,
    read_boundaries,
    read_boundary_files,
    find_unparsable_boundaries,
    write_features,
)
from placeweave.sources.gazetteers import read_gazetteer
from placeweave.sources.graph_files import read_edges, write_edges
from placeweave.sources.publication import VersionedOutput
from placeweave.workspace import write_table


class MapLayers(NamedTuple):
    """The ``node_layer``, ``edge_layer`` and ``boundary_layer`` tables of an output folder."""

    nodes: DataFrame
    edges: DataFrame
    boundaries: DataFrame


def run_map_job(
    spark: SparkSession,
    edges_path: str,
    gazetteer_path: str,
    boundaries_path: str,
    out_dir: str,
) -> MapLayers:
    """Build map layers from an edge file. Both CSV inputs are deduplicated, keeping the last line."""
    edges = _edges(spark, edges_path)
    places = _load_places(spark, gazetteer_path)
    return write_layers(edges, places, read_boundaries(spark, boundaries_path), out_dir)


def run_raster_job(
    spark: SparkSession,
    edges_path: str,
    gazetteer_path: str,
    out_dir: str,
    pixels_per_degree: int = PIXELS_PER_DEGREE,
) -> DataFrame:
    """Rasterize an edge file and overwrite the ``pixels`` table in ``out_dir``."""
    edges = _edges(spark, edges_path)
    places = _load_places(spark, gazetteer_path)
    return write_table(
        rasterize_edges(edges, places, pixels_per_degree), f"{out_dir}/pixels"
    ).frame


def run_backdrop_job(
    spark: SparkSession,
    boundaries_path: str,
    out_dir: str,
    pixels_per_degree: int = PIXELS_PER_DEGREE,
) -> DataFrame:
    """Rasterize boundary polygons to pixel runs and overwrite the ``backdrop`` table in ``out_dir``.

    Uses the same pixel grid as :func:`run_raster_job`. Unreadable files are listed in quarantine.
    """
    boundary_frames = read_boundary_files(spark, boundaries_path)
    features, rejected = (
        df.withColumn("file_path", decode_file_path("file_path"))
        for df in boundary_frames
    )
    pixel_runs = rasterize_regions(
        features, ["file_path", "feature_no"], pixels_per_degree
    )
    write_table(rejected, f"{out_dir}/{QUARANTINE}")
    return write_table(pixel_runs, f"{out_dir}/backdrop").frame


def run_region_map_job(
    records: DataFrame,
    gazetteer: DataFrame,
    boundary_files: DataFrame,
    out_dir: str,
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """Count the pages mentioning each region and overwrite the ``regions`` GeoJSON in ``out_dir``.

    Unparsable boundary files ``(file_name, geojson)`` are listed in quarantine.
    """
    write_table(find_unparsable_boundaries(boundary_files), f"{out_dir}/{QUARANTINE}")
    page_entities = extract_page_entities(
        filter_and_key_pages(records, needle),
        Dictionary(normalize_gazetteer_names(gazetteer)),
    )
    regions = count_region_mentions(
        page_entities,
        build_gazetteer_lookup(gazetteer),
        parse_boundaries(boundary_files),
    )
    regions = write_table(regions).frame
    property_columns = ("file_name", "feature_no", "n_cities", "n_pages")
    write_features(regions, f"{out_dir}/regions", *property_columns)
    return regions.select(*property_columns)


def run_crawl_map_job(
    records: DataFrame,
    gazetteer: DataFrame,
    boundaries: DataFrame,
    out_dir: str,
    needle: str = DEFAULT_NEEDLE,
    crawl_fingerprint: str | None = None,
) -> MapLayers:
    """Publish a crawl's edge file and build the map layers from it.

    ``crawl_fingerprint`` is the ``fingerprint`` of the source files of ``records``. If it is given,
    the scan is skipped when the edge file in ``out_dir`` was built from the same files, names and
    host filter.
    """
    spark = records.sparkSession
    dictionary = Dictionary(normalize_gazetteer_names(gazetteer))
    lineage = {"crawl": crawl_fingerprint, "names": dictionary.digest, "needle": needle}
    output = VersionedOutput(spark, out_dir)
    if not (crawl_fingerprint and output.current(**lineage)):
        with output.publishing(**lineage) as version:
            page_entities = extract_page_entities(
                filter_and_key_pages(records, needle), dictionary
            )
            write_edges(
                build_cooccurrence_edges(page_entities), f"{version.folder}/{EDGES}"
            )
    edges = read_exported_edges(spark, output.folder())
    return write_layers(edges, build_gazetteer_lookup(gazetteer), boundaries, out_dir)


def write_layers(
    edges: DataFrame, places: DataFrame, boundaries: DataFrame, out_dir: str
) -> MapLayers:
    """Compute edge strengths, geocode the vertices and overwrite the three layers in ``out_dir``."""
    scored_edges = with_edge_strength(edges)
    markers = node_layer(
        join_node_attributes(compute_degrees(scored_edges), places)
    ).select("node", "degree", "lng", "lat", "population", "size", "labelled")
    nodes = write_table(markers, f"{out_dir}/node_layer").frame
    return MapLayers(
        nodes,
        write_table(edge_layer(scored_edges, nodes), f"{out_dir}/edge_layer").frame,
        write_table(boundaries, f"{out_dir}/boundary_layer").frame,
    )


def run_summary_job(spark: SparkSession, edges_path: str) -> DataFrame:
    """Return box plot statistics for the strengths and weights in an edge file."""
    return compute_box_plot_stats(
        with_edge_strength(_edges(spark, edges_path)), ["strength", "weight"]
    )


def run_histogram_job(
    spark: SparkSession, edges_path: str, bins: int | None = None
) -> DataFrame:
    """Return a histogram of the strengths in an edge file."""
    return strength_histogram(with_edge_strength(_edges(spark, edges_path)), bins)


def _edges(spark: SparkSession, path: str) -> DataFrame:
    return get_latest_edges(read_edges(spark, path), order="line_order")


def _load_places(spark: SparkSession, path: str) -> DataFrame:
    return build_gazetteer_lookup(read_gazetteer(spark, path), "line_order")
