"""Compare and aggregate dated edge exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.edges import canonicalize_pairs, get_latest_edges


def deduplicate_edges_per_export(raw_edges: DataFrame) -> DataFrame:
    """Deduplicate edges within each ``export_date``, keeping the weight of each pair's last row."""
    return get_latest_edges(raw_edges, by=["export_date"])


def rollup_exports(raw_edges: DataFrame) -> DataFrame:
    """Aggregate exports into one edge per pair, with total weight, export count and date range."""
    return (
        deduplicate_edges_per_export(raw_edges)
        .groupBy("src", "dst")
        .agg(
            F.sum("weight").alias("total_weight"),
            F.count("*").alias("n_exports"),
            F.min("export_date").alias("first_export"),
            F.max("export_date").alias("last_export"),
        )
    )


def export_changes(raw_edges: DataFrame) -> DataFrame:
    """Return pairs whose weight differs between the two latest exports, with the change type."""
    pairs = canonicalize_pairs(raw_edges)
    export_date = F.col("export_date")
    latest_dates = [
        row[0]
        for row in pairs.select(export_date)
        .distinct()
        .orderBy(export_date.desc())
        .take(2)
    ]
    new_date, old_date = (*latest_dates, None, None)[:2]
    weights = (
        pairs.filter(export_date.isin(latest_dates))
        .groupBy("src", "dst")
        .agg(
            F.max_by("weight", F.when(export_date == old_date, F.col("line_no"))).alias(
                "old_weight"
            ),
            F.max_by("weight", F.when(export_date == new_date, F.col("line_no"))).alias(
                "new_weight"
            ),
        )
    )
    old_weight = F.col("old_weight")
    new_weight = F.col("new_weight")
    change_type = (
        F.when(old_weight.isNull(), "added")
        .when(new_weight.isNull(), "removed")
        .when(new_weight > old_weight, "up")
        .when(new_weight < old_weight, "down")
    )
    return weights.withColumn("change", change_type).filter("change IS NOT NULL")
