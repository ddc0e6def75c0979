"""Network analysis queries on the place graph and the crawl's city graph."""

from pyspark.sql import DataFrame, SparkSession

from placeweave.graph import (
    bridges,
    centrality,
    communities,
    components,
    distances,
    structure,
)
from placeweave.graph.diameters import component_diameters
from placeweave.operators import edges
from placeweave.operators.exports import deduplicate_edges_per_export
from placeweave.plans import inputs
from placeweave.sources.tables import read_table


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count places by degree, showing the graph's hubs and long tail."""
    return edges.compute_degree_distribution(inputs.place_graph(spark, tables))


def top_neighbors(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Return each place's top ``k`` neighbors by edge weight."""
    return edges.get_top_neighbors(inputs.place_graph(spark, tables), k)


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the place graph."""
    return components.connected_components(inputs.place_graph(spark, tables))


def graph_diameters(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each component's diameter, which shows where a hop limit would miss places."""
    return component_diameters(inputs.place_graph(spark, tables))


def spanning_backbone(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the maximum spanning forest, for drawing an uncluttered map."""
    return components.spanning_forest(inputs.place_graph(spark, tables))


def critical_links(spark: SparkSession, tables: str) -> DataFrame:
    """Find bridge edges and the number of places that removing each would disconnect."""
    return bridges.find_bridges(inputs.place_graph(spark, tables))


def weighted_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each place's edge-weighted PageRank."""
    return centrality.pagerank(inputs.place_graph(spark, tables))


def triangle_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each place's triangle count and local clustering coefficient."""
    return structure.triangle_clustering(inputs.place_graph(spark, tables))


def core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each place's core number in the k-core decomposition."""
    return structure.core_numbers(inputs.place_graph(spark, tables))


def approx_reach(spark: SparkSession, tables: str, max_hops: int = 4) -> DataFrame:
    """Estimate how many places each place reaches within each hop count up to ``max_hops``."""
    return structure.estimate_reach(inputs.place_graph(spark, tables), max_hops)


def approx_betweenness(
    spark: SparkSession, tables: str, error: float = 0.2
) -> DataFrame:
    """Estimate the betweenness centrality of each ``node`` as ``est_betweenness``.

    ``error`` bounds the median relative standard error of the fifty highest estimates.
    """
    scores = centrality.betweenness(inputs.place_graph(spark, tables), error)
    return scores.withColumnRenamed("betweenness", "est_betweenness")


def place_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of places that are mentioned together."""
    return communities.detect_communities(inputs.place_graph(spark, tables))


def community_history(spark: SparkSession, tables: str) -> DataFrame:
    """Track how communities appear, continue, merge, split and vanish across dated exports."""
    return communities.community_history(
        deduplicate_edges_per_export(read_table(spark, tables, "edge_rows"))
    )


def city_closeness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each city's closeness centrality."""
    return distances.closeness(inputs.city_graph(spark, tables)).withColumnRenamed(
        "node", "city"
    )


def city_betweenness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each city's exact betweenness centrality."""
    scores = centrality.betweenness(inputs.city_graph(spark, tables))
    return scores.withColumnRenamed("node", "city")


def suggest_city_links(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Return each city's top ``k`` non-adjacent cities by number of common neighbors."""
    suggestions = structure.suggest_links(inputs.city_graph(spark, tables), k)
    return suggestions.withColumnRenamed("node", "city")
