"""Fixed-size HyperLogLog sketches of each entity's pages and hosts, mergeable across crawls."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error below 1%.
SKETCH_BITS = 14


def build_audience_sketches(mentions: DataFrame) -> DataFrame:
    """Build sketches of distinct ``pages`` and ``hosts`` per ``entity``, ignoring duplicates."""
    return mentions.groupBy("entity").agg(
        F.hll_sketch_agg("doc_key", SKETCH_BITS).alias("pages"),
        F.hll_sketch_agg("host", SKETCH_BITS).alias("hosts"),
    )


def merge_sketches(*crawl_sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple crawls, counting shared pages and hosts once."""
    return (
        reduce(DataFrame.unionByName, crawl_sketches)
        .groupBy("entity")
        .agg(
            F.hll_union_agg("pages").alias("pages"),
            F.hll_union_agg("hosts").alias("hosts"),
        )
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each entity's distinct page and host counts from its sketches."""
    return sketches.select(
        "entity",
        F.hll_sketch_estimate("pages").alias("est_pages"),
        F.hll_sketch_estimate("hosts").alias("est_hosts"),
    )
