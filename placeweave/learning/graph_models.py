"""Regression models on the place graph: edge weights, populations and recurring pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.geo import edge_length_km, has_valid_coordinates
from placeweave.learning.least_squares import LinearFit, fit_least_squares
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_row_number
from placeweave.workspace import checkpoint

# Exponential decay for a pair's recent presence: an export's weight relative to the next one.
_RECENCY_DECAY = 0.7
_MAX_POPULATION = 1e10


def gravity_model(edges: DataFrame, places: DataFrame) -> tuple[DataFrame, LinearFit]:
    """Regress ``ln(weight)`` on ``ln(src_population * dst_population)`` and ``ln(1 + km)``.

    Uses only edges whose endpoints both have valid coordinates and a positive population. Returns
    those edges, with ``expected_weight`` and the observed-to-expected ``ratio``, and the model.
    """
    valid_places = places.filter(has_valid_coordinates() & (F.col("population") > 0))
    observations = checkpoint(
        Lookup(valid_places.select("city", "lat", "lng", "population"), "city")
        .join_ends(edges)
        .withColumn("km", edge_length_km())
        .selectExpr(
            "src",
            "dst",
            "weight",
            "km",
            "ln(weight) AS log_weight",
            "ln(src_population) + ln(dst_population) AS log_populations",
            "log1p(km) AS log_distance",
        )
    ).frame
    model = fit_least_squares(
        observations, "log_weight", ["log_populations", "log_distance"]
    )
    expected_weight = F.exp(model.predict())
    scored = observations.select(
        "src",
        "dst",
        "weight",
        "km",
        expected_weight.alias("expected_weight"),
        (F.col("weight") / expected_weight).alias("ratio"),
    )
    return scored, model


def impute_population(edges: DataFrame, known_populations: DataFrame) -> DataFrame:
    """Predict ``est_population`` for each ``node``, training on ``(node, population)`` rows.

    The features are a node's degree, its total edge weight, its neighbors' degrees and its
    neighbors' known populations, all on a log scale.
    """
    arcs = symmetrize_edges(checkpoint(edges).frame)
    log_population = F.col("log_population")
    nodes = Lookup(
        arcs.groupBy(F.col("src").alias("node"))
        .agg(
            F.log(F.count("*")).alias("log_degree"),
            F.log(F.sum(F.col("weight").cast("double"))).alias("log_weight"),
        )
        .join(
            known_populations.selectExpr("node", "ln(population) AS log_population"),
            "node",
            "left",
        ),
        "node",
        typical=F.avg(log_population),
    )
    deviation_sum = F.zeroifnull(
        F.sum(log_population - (nodes.metrics["typical"] or 0.0))
    )
    neighbor_features = (
        nodes.join(arcs, "dst")
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.avg("log_degree").alias("partner_degree"),
            (deviation_sum / (F.count(log_population) + 1)).alias("partner_size"),
        )
    )
    node_features = checkpoint(nodes.frame.join(neighbor_features, "node")).frame
    feature_columns = ["log_degree", "log_weight", "partner_degree", "partner_size"]
    model = fit_least_squares(
        node_features.filter(log_population.isNotNull()),
        "log_population",
        feature_columns,
        ridge=1,
    )
    clipped_prediction = F.greatest(
        F.least(model.predict(), F.lit(math.log(_MAX_POPULATION))), F.lit(0.0)
    )
    return node_features.select(
        "node", F.exp(clipped_prediction).alias("est_population")
    )


def recurrence_backtest(exports: DataFrame) -> DataFrame:
    """Backtest predictions of pair recurrence, holding out the latest export.

    Returns one row per pair seen before that export, with the predicted ``probability`` that it
    recurs and whether it actually ``recurred``. The model is trained one step earlier, with labels
    from the second-latest export and features from the exports before it.
    """
    exports = checkpoint(exports).frame
    ranked_dates = with_row_number(
        exports.select("export_date").distinct(), [F.desc("export_date")], "nth"
    )
    export_ages = Lookup(
        ranked_dates.selectExpr("export_date", "nth - 1 AS age"), "export_date"
    )
    exports_with_age = export_ages.join(exports)

    def build_dataset(target_age: int) -> DataFrame:
        history_length = max(export_ages.rows - target_age - 1, 1)
        lag = F.when(F.col("age") > target_age, F.col("age") - target_age - 1)
        total_decay_weight = (1 - _RECENCY_DECAY**history_length) / (1 - _RECENCY_DECAY)
        return (
            exports_with_age.groupBy("src", "dst")
            .agg(
                (F.count(lag) / history_length).alias("presence"),
                (F.sum(F.pow(_RECENCY_DECAY, lag)) / total_decay_weight).alias(
                    "recent_presence"
                ),
                F.avg(F.when(lag.isNotNull(), F.log("weight"))).alias("log_weight"),
                F.bool_or(F.col("age") == target_age).cast("double").alias("outcome"),
            )
            .filter("presence > 0")
        )

    feature_columns = ["presence", "recent_presence", "log_weight"]
    model = fit_least_squares(
        build_dataset(1), "outcome", feature_columns, ridge=10, default=0.5
    )
    probability = F.greatest(F.least(model.predict(), F.lit(1.0)), F.lit(0.0))
    return build_dataset(0).select(
        "src",
        "dst",
        probability.alias("probability"),
        (F.col("outcome") > 0).alias("recurred"),
    )
