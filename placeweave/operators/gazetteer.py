"""Enrich graph vertices with coordinates, state and population from the gazetteer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.operators.joins import Lookup

# Minimum population for a place to count as major and be labelled on the map.
MAJOR_POPULATION = 500_000

ATTRIBUTES = ("lat", "lng", "admin", "population")


def build_gazetteer_lookup(
    gazetteer: DataFrame, order: str = "line_no", columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Deduplicate on lowercase ``city``, keeping the last row's values, including nulls.

    ``n_rows`` is the number of source rows for each city.
    """
    return (
        gazetteer.filter("city IS NOT NULL")
        .groupBy(F.lower("city").alias("city"))
        .agg(
            F.max(order).alias(order),
            *(F.max_by(name, order).alias(name) for name in columns),
            F.count("*").alias("n_rows"),
        )
    )


def join_node_attributes(vertices: DataFrame, places: DataFrame) -> DataFrame:
    """Left join vertices to the output of :func:`build_gazetteer_lookup`.

    Unmatched vertices have null attributes and ``listed`` set to false.
    """
    node_attributes = places.select(
        F.col("city").alias("node"), *ATTRIBUTES, F.lit(True).alias("listed")
    )
    return vertices.join(node_attributes, "node", "left").fillna(False, "listed")


def join_endpoint_attributes(
    edges: DataFrame, places: DataFrame, *columns: str
) -> DataFrame:
    """Add the given attributes of both endpoints to each edge, as ``src_lat``, ``dst_lat``, etc."""
    return Lookup(places.select("city", *columns), "city").join_ends(edges, "left")


def is_major(
    min_population: int = MAJOR_POPULATION, keep_unknown: bool = True
) -> Column:
    """Check whether ``population`` meets the threshold, defaulting to ``keep_unknown`` if null."""
    return F.coalesce(F.col("population") >= min_population, F.lit(keep_unknown))


def extract_major_subgraph(
    nodes: DataFrame,
    edges: DataFrame,
    min_population: int = MAJOR_POPULATION,
    keep_unknown: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the major vertices and the edges between them, with both endpoints' populations."""
    major_nodes = nodes.filter(is_major(min_population, keep_unknown))
    major_lookup = Lookup(
        major_nodes.select("node", "lng", "lat", "population"), "node"
    )
    major_edges = major_lookup.join_ends(edges).select(
        *edges.columns, "src_population", "dst_population"
    )
    return major_lookup.frame, major_edges
