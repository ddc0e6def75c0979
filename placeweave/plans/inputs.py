"""Shared query inputs, loaded from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.operators.adjacency import parse_adjacency
from placeweave.operators.cooccurrence import build_cooccurrence_edges
from placeweave.operators.dictionary import Dictionary, normalize_gazetteer_names
from placeweave.operators.edges import get_latest_edges
from placeweave.operators.gazetteer import build_gazetteer_lookup
from placeweave.operators.mentions import extract_page_entities
from placeweave.operators.pages import (
    DEFAULT_NEEDLE,
    filter_pages_with_uri,
    filter_and_key_pages,
)
from placeweave.sources.boundaries import parse_boundaries
from placeweave.sources.tables import read_table

STATES_FILE = "states.json"


def pages(spark: SparkSession, tables: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Load the crawl records that pass the host filter."""
    return filter_and_key_pages(read_table(spark, tables, "wet_records"), needle)


def dictionary(
    spark: SparkSession, tables: str, city_list: str = "cities"
) -> Dictionary:
    """Build a dictionary of normalized names from the ``cities`` or ``places`` table."""
    return Dictionary(normalize_gazetteer_names(read_table(spark, tables, city_list)))


def load_city_sets(spark: SparkSession, tables: str, **options) -> DataFrame:
    """Return the cities on each filtered page, passing ``options`` to ``extract_page_entities``."""
    return extract_page_entities(
        pages(spark, tables), dictionary(spark, tables), **options
    )


def load_place_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the places on each page, using the full gazetteer and no host filter."""
    all_pages = filter_pages_with_uri(read_table(spark, tables, "wet_records"))
    return extract_page_entities(all_pages, dictionary(spark, tables, "places"))


def city_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Build weighted edges between cities that co-occur on a filtered page."""
    return build_cooccurrence_edges(load_city_sets(spark, tables))


def place_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Load the edge exports as a simple graph, keeping the latest weight for each pair."""
    return get_latest_edges(read_table(spark, tables, "edge_rows"))


def places(spark: SparkSession, tables: str) -> DataFrame:
    """Load the full gazetteer, deduplicated by name."""
    return build_gazetteer_lookup(read_table(spark, tables, "places"))


def load_adjacency_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the stored adjacency lines into ``(node, neighbors)`` rows."""
    return parse_adjacency(read_table(spark, tables, "adjacency_lines"), "line_text")


def states(spark: SparkSession, tables: str) -> DataFrame:
    """Load the state boundaries."""
    files = read_table(spark, tables, "boundary_files")
    return parse_boundaries(files.filter(files.file_name == STATES_FILE))


def requests(spark: SparkSession, tables: str) -> DataFrame:
    """Load distinct degrees-of-separation requests with lowercased ``start`` and ``target``."""
    search_requests = read_table(spark, tables, "search_requests")
    endpoint_exprs = ("lower(start_city) AS start", "lower(target_city) AS target")
    return search_requests.selectExpr("request_id", *endpoint_exprs).distinct()
