"""Queries that score the graph and build map layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.jobs.maps import run_crawl_map_job, run_region_map_job
from placeweave.operators import distribution, edges, gazetteer, geography, layers
from placeweave.plans import inputs
from placeweave.sources.folders import fingerprint
from placeweave.sources.tables import read_table
from placeweave.workspace import new_scratch_path, write_table

WEIGHT_PERMILLES = (250, 500, 750, 900, 950, 990, 999)


def crawl_to_map(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Build the map's city markers from the crawl via an intermediate edge file.

    A rerun with the same ``out_dir`` reads the crawl only if it or the city names have changed.
    """
    return run_crawl_map_job(
        read_table(spark, tables, "wet_records"),
        read_table(spark, tables, "cities"),
        inputs.states(spark, tables),
        out_dir or new_scratch_path(spark, "map"),
        crawl_fingerprint=out_dir
        and fingerprint(spark, f"{tables}/wet_records.parquet"),
    ).nodes


def crawl_to_region_map(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Compute page counts per state and shire for a choropleth map."""
    return run_region_map_job(
        read_table(spark, tables, "wet_records"),
        read_table(spark, tables, "cities"),
        read_table(spark, tables, "boundary_files"),
        out_dir or new_scratch_path(spark, "region-map"),
    )


def node_layer(spark: SparkSession, tables: str) -> DataFrame:
    """Return the marker coordinates, size and label flag for each place graph vertex."""
    vertices_df = edges.extract_vertices(inputs.place_graph(spark, tables))
    markers = layers.node_layer(
        gazetteer.join_node_attributes(vertices_df, inputs.places(spark, tables))
    )
    return markers.select("node", "lng", "lat", "population", "size", "labelled")


def edge_strength(
    spark: SparkSession, tables: str, threshold: float = layers.STRENGTH_THRESHOLD
) -> DataFrame:
    """Compute each edge's normalized weight and display strength for the histogram's rug plot."""
    return layers.with_edge_strength(inputs.place_graph(spark, tables), threshold)


def strength_histogram(
    spark: SparkSession, tables: str, bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram of edge strength for the distribution plot."""
    return distribution.strength_histogram(edge_strength(spark, tables), bins)


def approx_weight_quantiles(
    spark: SparkSession, tables: str, permilles: Sequence[int] = WEIGHT_PERMILLES
) -> DataFrame:
    """Compute approximate edge weight quantiles, for choosing a display threshold."""
    graph = inputs.place_graph(spark, tables)
    quantiles = distribution.approx_quantiles(graph, "weight", permilles)
    return quantiles.toDF("permille", "est_weight", "n_edges")


def major_subgraph(
    spark: SparkSession,
    tables: str,
    min_population: int = gazetteer.MAJOR_POPULATION,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the edges between places whose population is unknown or at least ``min_population``.

    All qualifying places are also written to a vertex table.
    """
    vertices_df, edges_df = edges.build_undirected_graph(
        read_table(spark, tables, "edge_rows")
    )
    enriched_df = gazetteer.join_node_attributes(
        vertices_df, inputs.places(spark, tables)
    )
    major_vertices, major_edges = gazetteer.extract_major_subgraph(
        enriched_df, edges_df, min_population
    )
    write_table(
        major_vertices, f"{out_dir or new_scratch_path(spark, 'major-places')}/vertices"
    )
    return major_edges


def state_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate co-occurrence weights by state pair."""
    return geography.aggregate_state_flows(
        inputs.place_graph(spark, tables), inputs.places(spark, tables)
    )


def edge_distance_decay(
    spark: SparkSession, tables: str, band_km: int = 100
) -> DataFrame:
    """Aggregate co-occurrence weights by distance band to measure distance decay."""
    graph = inputs.place_graph(spark, tables)
    return geography.compute_distance_decay(
        graph, inputs.places(spark, tables), band_km
    )


def map_grid_flows(
    spark: SparkSession, tables: str, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate a graph too large to render into grid cell flows at several zoom levels."""
    graph = inputs.place_graph(spark, tables)
    return geography.aggregate_grid_flows(
        graph, inputs.places(spark, tables), cell_sizes
    )


def locate_unplaced_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Return vertices without valid coordinates, with positions imputed from their neighbors."""
    graph = inputs.place_graph(spark, tables)
    return geography.impute_missing_coordinates(graph, inputs.places(spark, tables))


def places_in_boundaries(spark: SparkSession, tables: str) -> DataFrame:
    """Find the state polygon containing each gazetteer row and compare it with the listed state."""
    state_name = F.try_element_at("properties", F.lit("STATE_NAME"))
    places = read_table(spark, tables, "places")
    places_with_state = geography.join_enclosing_feature(
        places, "line_no", inputs.states(spark, tables), state_name
    )
    return places_with_state.selectExpr(
        "line_no",
        "city",
        "admin",
        "label AS state_name",
        "(label = admin) IS TRUE AS agrees",
    )
