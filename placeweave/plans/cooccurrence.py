"""Queries that build co-occurrence graphs from the crawl."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.warc import extract_target_uri
from placeweave.jobs import ADJACENCY, EDGES, graph_export
from placeweave.operators import cooccurrence
from placeweave.operators.adjacency import adjacency, merge_lines
from placeweave.operators.mentions import (
    match_entities,
    extract_page_entities,
    extract_page_phrases,
    tokenize,
)
from placeweave.operators.pages import (
    DEFAULT_NEEDLE,
    filter_and_key_pages,
    sample_pages,
)
from placeweave.plans import inputs
from placeweave.plans.crawl import COUNTRY_SUFFIX
from placeweave.sources.graph_files import read_adjacency, write_adjacency, write_edges
from placeweave.sources.tables import read_table
from placeweave.workspace import new_scratch_path

COMPARED_NEEDLES = (".au", ".gov.au", ".com", ".xb", ".xc")


def crawl_to_edge_file(
    spark: SparkSession,
    tables: str,
    needle: str = DEFAULT_NEEDLE,
    city_list: str = "cities",
    out_dir: str | None = None,
) -> DataFrame:
    """Export the weighted city graph as an edge file and read it back."""
    out_dir = out_dir or new_scratch_path(spark, "city-graph")
    dictionary = inputs.dictionary(spark, tables, city_list)
    entity_sets = extract_page_entities(inputs.pages(spark, tables, needle), dictionary)
    write_edges(
        cooccurrence.build_cooccurrence_edges(entity_sets), f"{out_dir}/{EDGES}"
    )
    return graph_export.read_exported_edges(spark, out_dir)


def crawl_to_adjacency_file(
    spark: SparkSession,
    tables: str,
    direction: str = "canonical",
    out_dir: str | None = None,
) -> DataFrame:
    """Export the city graph as an adjacency file for graph search and read it back."""
    path = f"{out_dir or new_scratch_path(spark, 'city-graph')}/{ADJACENCY}"
    write_adjacency(adjacency(inputs.city_graph(spark, tables), direction), path)
    return merge_lines(read_adjacency(spark, path)).select("node", "neighbors")


def strict_crawl_to_edges(
    spark: SparkSession, tables: str, suffix: str = COUNTRY_SUFFIX
) -> DataFrame:
    """Build the city graph from the bodies of pages whose parsed host ends with ``suffix``.

    Edge weights are page counts.
    """
    pages = filter_and_key_pages(
        read_table(spark, tables, "wet_records"), suffix, "suffix", strict=True
    )
    entity_sets = extract_page_entities(
        pages, inputs.dictionary(spark, tables), scope="body"
    )
    return cooccurrence.build_cooccurrence_edges(entity_sets, unit="documents")


def full_gazetteer_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build the co-occurrence graph of all gazetteer places, with no host filter."""
    return cooccurrence.build_cooccurrence_edges(inputs.load_place_sets(spark, tables))


def phrase_cooccurrence_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build the city graph including multi-word names, which single-token matching misses."""
    entity_sets = extract_page_phrases(
        inputs.pages(spark, tables), read_table(spark, tables, "cities")
    )
    return cooccurrence.build_cooccurrence_edges(entity_sets)


def proximity_edges(spark: SparkSession, tables: str, max_gap: int = 10) -> DataFrame:
    """Build edges between cities mentioned within ``max_gap`` tokens of each other.

    The limit prevents a long page from linking every city it mentions.
    """
    matches = match_entities(
        tokenize(inputs.pages(spark, tables)), inputs.dictionary(spark, tables)
    )
    return cooccurrence.build_proximity_edges(matches, max_gap)


def sampled_edge_weights(
    spark: SparkSession, tables: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate city graph edge weights from a page sample, scaled by ``1 / fraction``."""
    sample = sample_pages(inputs.pages(spark, tables), fraction)
    edges = cooccurrence.build_cooccurrence_edges(
        extract_page_entities(sample, inputs.dictionary(spark, tables))
    )
    estimated_weight = F.round(F.col("weight") / fraction).cast("bigint")
    return edges.select("src", "dst", estimated_weight.alias("est_weight"))


def edges_by_host_filter(
    spark: SparkSession,
    tables: str,
    needles: Sequence[str] = COMPARED_NEEDLES,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one city graph per host substring in ``needles``, for comparison across domains."""
    edges = graph_export.export_by_needle(
        read_table(spark, tables, "wet_records"),
        inputs.dictionary(spark, tables),
        needles,
        out_dir or new_scratch_path(spark, "graphs-by-needle"),
    )
    return edges.select("needle", "src", "dst", "weight")


def weekly_edge_exports(
    spark: SparkSession,
    tables: str,
    week: datetime.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one city graph per fetch week. If ``week`` is given, reprocess only that week."""
    edges = graph_export.export_by_week(
        inputs.pages(spark, tables),
        inputs.dictionary(spark, tables),
        out_dir or new_scratch_path(spark, "graphs-by-week"),
        week,
    )
    return edges.select("week", "src", "dst", "weight")


def page_city_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return edge provenance: one row per city pair and page that mentions both cities."""
    pages = inputs.pages(spark, tables).withColumn("uri", extract_target_uri("content"))
    entity_sets = extract_page_entities(
        pages,
        inputs.dictionary(spark, tables),
        ["doc_key", "uri"],
        record_no=F.min("record_no"),
    )
    pairs = cooccurrence.build_cooccurrence_pairs(entity_sets, ["record_no", "uri"])
    return pairs.select("src", "dst", "record_no", "uri")


def edge_association_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score city pairs by Jaccard similarity and lift, so frequent cities don't dominate."""
    return cooccurrence.compute_association_scores(
        inputs.load_city_sets(spark, tables, keep_empty=True)
    )


def edge_host_support(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct hosts per edge to detect weights inflated by a single host."""
    return cooccurrence.compute_host_support(
        inputs.load_city_sets(spark, tables, by=["doc_key", "host"])
    )


def frequent_city_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Find city triples that co-occur on at least three pages and at least 0.1% of all pages."""
    triples = cooccurrence.find_frequent_triples(
        inputs.load_city_sets(spark, tables, keep_empty=True)
    )
    return triples.withColumnsRenamed(
        {"first": "city_a", "second": "city_b", "third": "city_c"}
    )


def approx_heavy_pairs(
    spark: SparkSession, tables: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter place pairs in the full crawl without storing a count for every pair."""
    pairs = cooccurrence.find_heavy_hitter_pairs(
        inputs.load_place_sets(spark, tables), min_share
    )
    return pairs.withColumnRenamed("n_pages", "est_pages")
