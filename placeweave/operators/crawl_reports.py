"""Reports on crawl statistics and gazetteer match quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions import warc
from placeweave.functions.text import is_token, tokens
from placeweave.operators.cooccurrence import build_cooccurrence_pairs
from placeweave.operators.dictionary import Dictionary, normalize_gazetteer_names
from placeweave.operators.joins import Lookup
from placeweave.operators.mentions import (
    match_entities,
    extract_page_entities,
    record_count,
    tokenize,
    tokenize_by_section,
)
from placeweave.operators.ordering import with_running_totals
from placeweave.operators.pages import DEFAULT_NEEDLE, nullify_excluded_pages
from placeweave.workspace import checkpoint


def count_tokens(pages: DataFrame) -> DataFrame:
    """Count total occurrences, body occurrences and distinct pages per token.

    Every token is needed here, and a page's text is smaller than its exploded token rows. Pages are
    therefore deduplicated by shuffling the text once, and counts are partially aggregated before
    the next shuffle.
    """
    sections = (
        pages.select("content")
        .distinct()
        .select(
            tokens(warc.header("content")).alias("header"),
            tokens(warc.extract_body("content")).alias("body"),
        )
    )
    token_lists = F.array("header", "body", F.array_union("header", "body"))
    in_header, in_body, in_distinct_tokens = (
        F.col("list_no") == index for index in range(3)
    )
    return (
        sections.select(F.posexplode(token_lists).alias("list_no", "tokens"))
        .select("list_no", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.count_if(in_header | in_body).alias("n_occurrences"),
            F.count_if(in_body).alias("n_in_body"),
            F.count_if(in_distinct_tokens).alias("n_pages"),
        )
    )


def rank_entities_by_mentions(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rank all gazetteer entities by page count, with mentions and pages per 100,000 residents."""
    names = normalize_gazetteer_names(gazetteer)
    dictionary = Dictionary(names)
    counts = (
        match_entities(tokenize(pages, min_length=dictionary.shortest), dictionary)
        .groupBy("entity")
        .agg(
            F.count_distinct("doc_key").alias("n_pages"),
            F.count_distinct("doc_key", "position").alias("n_mentions"),
        )
    )
    populations = names.groupBy("entity").agg(
        F.max_by("population", "line_no").alias("population")
    )
    entity_stats = checkpoint(_with_counts(populations, counts)).frame
    cumulative_counts = with_running_totals(
        entity_stats.groupBy("n_pages").count(),
        [F.desc("n_pages")],
        through=F.col("count"),
    )
    ranks = Lookup(
        cumulative_counts.selectExpr("n_pages", "through - count + 1 AS rank"),
        "n_pages",
    )
    population = F.col("population")
    pages_per_100k = F.when(population > 0, 100_000 * F.col("n_pages") / population)
    return ranks.join(entity_stats).select(
        "entity",
        "n_pages",
        "n_mentions",
        "rank",
        pages_per_100k.alias("pages_per_100k"),
    )


def audit_dictionary(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Report whether each gazetteer entity is matchable and count likely false-positive pages.

    ``n_header_only`` counts pages that mention it only outside the body. ``n_lower_only`` counts
    pages whose body mentions are all lowercase, which suggests an ordinary word.
    """
    names = normalize_gazetteer_names(gazetteer).select("entity")
    dictionary = Dictionary(names)
    in_body = F.col("in_body")
    capitalised = F.col("capitalised")
    counts = (
        dictionary.keep(tokenize_by_section(pages, dictionary.shortest))
        .groupBy("doc_key", "entity")
        .agg(
            F.bool_or(in_body).alias("in_body"),
            F.bool_or(in_body & (F.col("written") != F.col("entity"))).alias(
                "capitalised"
            ),
        )
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(~in_body).alias("n_header_only"),
            F.count_if(in_body & ~capitalised).alias("n_lower_only"),
        )
    )
    return _with_counts(
        names.distinct().withColumn("matchable", is_token(F.col("entity"))), counts
    )


def build_host_profiles(pages: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count each host's records, pages and distinct entities, and find its top entity by pages."""
    page_entities = extract_page_entities(
        pages,
        dictionary,
        ["doc_key", "host"],
        keep_empty=True,
        n_records=record_count(),
    )
    # Append a null entity to every page so that the null group holds the host's totals.
    entities_with_null = F.array_append("entities", F.lit(None).cast("string"))
    entity_counts = (
        page_entities.select(
            "host", "n_records", F.explode(entities_with_null).alias("entity")
        )
        .groupBy("host", "entity")
        .agg(F.count("*").alias("n_pages"), F.sum("n_records").alias("n_records"))
    )
    is_entity = F.col("entity").isNotNull()
    sort_key = F.when(is_entity, F.struct(-F.col("n_pages"), "entity"))
    return entity_counts.groupBy("host").agg(
        F.max("n_records").alias("n_records"),
        F.max("n_pages").alias("n_pages"),
        F.count("entity").alias("n_cities"),
        F.min_by("entity", sort_key).alias("top_city"),
        F.max(F.when(is_entity, F.col("n_pages")).otherwise(0)).alias("top_pages"),
    )


def disambiguate_place_names(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each ambiguous place name on a page to a single gazetteer row.

    Every unambiguous name on the page votes for the rows in its own state. Ties go to the last row.
    """
    names = normalize_gazetteer_names(gazetteer)
    name_ambiguity = names.groupBy("entity").agg(
        (F.count("*") > 1).alias("shared"), F.max("admin").alias("admin")
    )
    places = names.groupBy("entity", "admin").agg(F.max("line_no").alias("line_no"))
    dictionary = Dictionary(names)
    mentions = match_entities(
        tokenize(pages, min_length=dictionary.shortest), dictionary
    )
    is_ambiguous = F.col("shared")
    page_entities = (
        Lookup(name_ambiguity, "entity")
        .join(mentions.select("doc_key", "record_no", "entity"))
        .groupBy("doc_key")
        .agg(
            F.min("record_no").alias("record_no"),
            F.collect_set(F.when(is_ambiguous, F.col("entity"))).alias("doubtful"),
            F.collect_set(F.when(~is_ambiguous, F.struct("entity", "admin"))).alias(
                "voters"
            ),
        )
    )
    candidates = Lookup(places, "entity").join(
        page_entities.select(
            "record_no", "voters", F.explode("doubtful").alias("entity")
        )
    )
    votes = F.size(
        F.filter("voters", lambda voter: voter.admin == F.col("admin"))
    ).cast("bigint")
    best_match = F.max(F.struct(votes.alias("votes"), "line_no", "admin"))
    return (
        candidates.groupBy("record_no", "entity")
        .agg(best_match.alias("winner"))
        .select("record_no", "entity", "winner.line_no", "winner.admin", "winner.votes")
    )


def compute_growth_by_segment(
    records: DataFrame, dictionary: Dictionary, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Compute cumulative record counts and graph size after each crawl segment.

    Each edge and vertex is attributed to the first segment that contains it, so the running totals
    match a rerun of the job on the segments so far. As in the job's own record count, every file
    adds one for the empty split before its first record delimiter.
    """
    group_keys = ["doc_key", "file_name"]
    page_entities = extract_page_entities(
        nullify_excluded_pages(records, needle),
        dictionary,
        group_keys,
        keep_empty=True,
        n_records=record_count(),
    )
    page_entities = checkpoint(page_entities).frame.withColumn(
        "segment", F.substring_index("file_name", "/", 1)
    )
    file_counts = page_entities.groupBy("segment", "file_name").agg(
        (F.sum("n_records") + 1).alias("n_records"),
        F.sum(F.when(F.col("doc_key").isNotNull(), F.col("n_records"))).alias("n_kept"),
    )
    first_segment = F.min("segment").alias("segment")
    edges = (
        build_cooccurrence_pairs(page_entities, ["segment"])
        .groupBy("src", "dst")
        .agg(first_segment)
    )
    endpoints = edges.select("segment", F.explode(F.array("src", "dst")).alias("node"))
    new_edges = edges.withColumn("n_edges", F.lit(1))
    new_vertices = (
        endpoints.groupBy("node").agg(first_segment).withColumn("n_vertices", F.lit(1))
    )
    increments = file_counts.unionByName(new_vertices, True).unionByName(
        new_edges, True
    )
    measures = ("n_records", "n_kept", "n_vertices", "n_edges")
    segment_totals = increments.groupBy("segment").agg(
        *(_sum_or_zero(name) for name in measures)
    )
    return with_running_totals(
        segment_totals, ["segment"], **{name: F.col(name) for name in measures}
    )


def _sum_or_zero(column: str) -> Column:
    return F.zeroifnull(F.sum(column)).alias(column)


def _with_counts(entities: DataFrame, counts: DataFrame) -> DataFrame:
    return entities.join(counts, "entity", "left").fillna(0, counts.columns)
