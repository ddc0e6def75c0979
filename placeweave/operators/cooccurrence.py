"""Build weighted co-occurrence edges from the entities on each page."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import check_choice
from placeweave.operators.joins import Lookup
from placeweave.workspace import checkpoint

# Edge weight per shared page, counted once per direction or once per document.
PAGE_WEIGHTS = {"ordered_pairs": 2, "documents": 1}

# Chunk size: each row pairs at most this many of a page's entities with the entities after them.
_NAMES_PER_ROW = 32


def build_cooccurrence_pairs(
    page_entities: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, src, dst, n_pages)``, with ``src < dst``, for entities that share a page.

    A pair may span several rows, so sum ``n_pages`` for its total. Before pairs are generated,
    pages with the same entities and ``by`` values are aggregated so that a site's boilerplate is
    exploded only once, and pages with many entities are split into chunks spread across tasks.
    """
    spark = page_entities.sparkSession
    n_entities = F.size("entities")
    # The input is small relative to the exploded pairs, so AQE would coalesce it into a single
    # partition. An explicit partition count prevents that.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(n_entities - 1, F.lit(1)), F.lit(_NAMES_PER_ROW)
    )
    suffixes = (
        page_entities.filter(n_entities > 1)
        .select(*by, "entities", F.explode(chunk_starts).alias("cut"))
        .groupBy(*by, F.slice("entities", F.col("cut"), n_entities).alias("tail"))
        .agg(F.count("*").alias("n_pages"))
        .repartition(n_partitions, F.xxhash64(*by, "tail"))
    )
    sources = suffixes.select(
        "*", F.posexplode(F.slice("tail", 1, _NAMES_PER_ROW)).alias("nth", "src")
    )
    dst_entities = F.slice("tail", F.col("nth") + 2, F.size("tail"))
    return sources.select(*by, "src", F.explode(dst_entities).alias("dst"), "n_pages")


def compute_edge_weights(
    pairs: DataFrame, unit: str = "ordered_pairs", by: Sequence[str] = ()
) -> DataFrame:
    """Compute each pair's ``weight``: its page count, doubled unless ``unit="documents"``."""
    check_choice("unit", unit, *PAGE_WEIGHTS)
    weight = F.sum("n_pages") * PAGE_WEIGHTS[unit]
    return pairs.groupBy(*by, "src", "dst").agg(weight.alias("weight"))


def build_cooccurrence_edges(
    page_entities: DataFrame, unit: str = "ordered_pairs", by: Sequence[str] = ()
) -> DataFrame:
    """Build the weighted co-occurrence graph, or one graph per ``by`` group."""
    return compute_edge_weights(build_cooccurrence_pairs(page_entities, by), unit, by)


def count_shared_pages(page_entities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the pages that mention both entities of each pair, as ``n_pages``."""
    return build_cooccurrence_edges(page_entities, "documents", by).withColumnRenamed(
        "weight", "n_pages"
    )


def count_entity_pages(page_entities: DataFrame) -> DataFrame:
    """Count the pages that mention each ``entity``, as ``n_pages``."""
    mentions = page_entities.select(F.explode("entities").alias("entity"))
    return mentions.groupBy("entity").agg(F.count("*").alias("n_pages"))


def build_proximity_edges(mentions: DataFrame, max_gap: int = 10) -> DataFrame:
    """Build edges between entities within ``max_gap`` token positions, with their minimum gap.

    Each mention is compared only with the next ``max_gap`` mentions, so cost is linear per page.
    """
    sorted_mentions = mentions.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.struct("position", "entity"))).alias("mentions")
    )
    next_mentions = F.slice("mentions", F.col("nth") + 2, max_gap)
    nearby_pairs = (
        sorted_mentions.select("*", F.posexplode("mentions").alias("nth", "first"))
        .select("doc_key", "first", F.explode(next_mentions).alias("second"))
        .select(
            "doc_key",
            F.least("first.entity", "second.entity").alias("src"),
            F.greatest("first.entity", "second.entity").alias("dst"),
            (F.col("second.position") - F.col("first.position")).alias("gap"),
        )
        .filter((F.col("gap") <= max_gap) & (F.col("src") != F.col("dst")))
    )
    page_gaps = nearby_pairs.groupBy("doc_key", "src", "dst").agg(
        F.min("gap").alias("gap")
    )
    return page_gaps.groupBy("src", "dst").agg(
        (F.count("*") * PAGE_WEIGHTS["ordered_pairs"]).alias("weight"),
        F.min("gap").alias("min_gap"),
    )


def compute_association_scores(page_entities: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and lift per pair. Input must include pages without mentions."""
    pages = checkpoint(page_entities.select("entities"))
    entity_counts = Lookup(count_entity_pages(pages.frame), "entity")
    counts = entity_counts.join_ends(count_shared_pages(pages.frame)).select(
        "src",
        "dst",
        F.col("n_pages").alias("n_both"),
        F.col("src_n_pages").alias("n_src"),
        F.col("dst_n_pages").alias("n_dst"),
    )
    n_both, n_src, n_dst = (
        F.col(name).cast("double") for name in ("n_both", "n_src", "n_dst")
    )
    return counts.withColumns(
        {
            "jaccard": n_both / (n_src + n_dst - n_both),
            "lift": n_both * pages.rows / (n_src * n_dst),
        }
    )


def compute_host_support(page_entities: DataFrame) -> DataFrame:
    """Compute each pair's page count, distinct host count and top host by page count."""
    totals = (
        count_shared_pages(page_entities, by=["host"])
        .groupBy("src", "dst")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.count("*").alias("n_hosts"),
            F.min_by("host", F.struct(-F.col("n_pages"), "host")).alias("top_host"),
            F.max("n_pages").alias("top_pages"),
        )
    )
    return totals.withColumn("top_share", F.col("top_pages") / F.col("n_pages")).drop(
        "top_pages"
    )


def find_frequent_triples(
    page_entities: DataFrame, min_pages: int = 3, min_permille: int = 1
) -> DataFrame:
    """Find triples on at least ``min_pages`` pages and ``min_permille`` thousandths of all pages.

    Uses Apriori pruning (Agrawal and Srikant, 1994): a triple is no more frequent than any of its
    pairs, so each page's candidates are built only from frequent pairs. ``page_entities`` must
    include pages without mentions.
    """
    pages = checkpoint(page_entities.select("doc_key", "entities"))
    n_pages = F.col("n_pages")
    is_frequent = (n_pages >= min_pages) & (n_pages * 1000 >= min_permille * pages.rows)
    candidate_pages = pages.frame.filter(F.size("entities") > 2)
    frequent_pairs = Lookup(
        count_shared_pages(candidate_pages).filter(is_frequent).drop("n_pages"),
        "src",
        "dst",
    )
    frequent_neighbors = (
        frequent_pairs.join(
            build_cooccurrence_pairs(candidate_pages, ["doc_key"]), how="left_semi"
        )
        .groupBy("doc_key", F.col("src").alias("first"))
        .agg(F.sort_array(F.collect_list("dst")).alias("entities"))
    )
    triples = (
        frequent_pairs.join(
            build_cooccurrence_pairs(frequent_neighbors, ["first"]), how="left_semi"
        )
        .groupBy("first", F.col("src").alias("second"), F.col("dst").alias("third"))
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    return triples.filter(is_frequent).withColumn("support", n_pages / pages.rows)


def find_heavy_hitter_pairs(
    page_entities: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find pairs that make up at least ``min_share`` of all pair occurrences, with ``n_pages``.

    Both entities of such a pair are at least as frequent as the pair, and at most ``2 / min_share``
    entities can qualify. Only their pairs are counted, so aggregation state doesn't grow with the
    dictionary and the counts are still exact.
    """
    n_entities = F.size("entities").cast("bigint")
    pages = checkpoint(
        page_entities.filter(n_entities > 1),
        ordered_pairs=F.sum(n_entities * (n_entities - 1)),
    )
    n_occurrences = (pages.metrics["ordered_pairs"] or 0) // 2
    is_frequent = F.col("n_pages") >= math.ceil(
        Fraction(str(min_share)) * n_occurrences
    )
    frequent_entities = Lookup(
        count_entity_pages(pages.frame).filter(is_frequent).select("entity"), "entity"
    )
    mentions = pages.frame.select("doc_key", F.explode("entities").alias("entity"))
    pruned_pages = (
        frequent_entities.join(mentions, how="left_semi")
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("entity")).alias("entities"))
    )
    return count_shared_pages(pruned_pages).filter(is_frequent)
