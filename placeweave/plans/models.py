"""Queries that fit a model and return its scores."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeweave.learning import graph_models, word_models
from placeweave.learning.embeddings import graph_embeddings
from placeweave.operators.dictionary import normalize_gazetteer_names
from placeweave.operators.exports import deduplicate_edges_per_export
from placeweave.plans import inputs
from placeweave.sources.tables import read_table
from placeweave.workspace import checkpoint, new_scratch_path, write_table


def gravity_model(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each edge's weight with the weight predicted from population and distance.

    The fitted coefficients are also written to a table.
    """
    graph = inputs.place_graph(spark, tables)
    scored, model = graph_models.gravity_model(graph, inputs.places(spark, tables))
    coefficients = {"intercept": model.intercept, **model.slopes}
    table = pa.table(
        {"term": list(coefficients), "coefficient": list(coefficients.values())}
    )
    out_dir = out_dir or new_scratch_path(spark, "gravity-model")
    write_table(spark.createDataFrame(table), f"{out_dir}/coefficients")
    return scored


def impute_population(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a population for every vertex, so places without one still get a marker size.

    Places with a known population whose name length is a multiple of four are held out with
    ``role`` set to "test" to evaluate the estimates.
    """
    role_expr = "CASE WHEN population > 0 THEN if(length(city) % 4 = 0, 'test', 'train') END AS role"
    labels = checkpoint(
        inputs.places(spark, tables).selectExpr("city AS node", role_expr, "population")
    )
    train_df = labels.frame.filter("role = 'train'")
    estimates = graph_models.impute_population(
        inputs.place_graph(spark, tables), train_df
    )
    estimates_with_labels = estimates.join(labels.frame, "node", "left").fillna(
        "unknown", "role"
    )
    return estimates_with_labels.select("node", "role", "population", "est_population")


def edge_recurrence_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest each known pair's recurrence probability against the latest export."""
    return graph_models.recurrence_backtest(
        deduplicate_edges_per_export(read_table(spark, tables, "edge_rows"))
    )


def place_embeddings(
    spark: SparkSession, tables: str, dimensions: int = 16
) -> DataFrame:
    """Compute an embedding per place, for finding places with similar co-occurrence patterns."""
    return graph_embeddings(inputs.place_graph(spark, tables), dimensions)


def mention_sense_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each held-out mention is a place name, not a common word."""
    labels = read_table(spark, tables, "mention_labels")
    return word_models.score_senses(
        labels.filter("fold = 'train'"),
        labels.filter("fold = 'test'").select("label_id", "record_no", "city"),
        read_table(spark, tables, "wet_records"),
    )


def discover_place_names(spark: SparkSession, tables: str) -> DataFrame:
    """Score tokens as candidates for the city list; ``in_gazetteer`` does not affect the score."""
    cities = normalize_gazetteer_names(read_table(spark, tables, "cities"))
    scored = word_models.score_place_names(inputs.pages(spark, tables), cities)
    places = normalize_gazetteer_names(read_table(spark, tables, "places"))
    gazetteer_tokens = places.selectExpr(
        "entity AS token", "true AS in_gazetteer"
    ).distinct()
    return scored.join(gazetteer_tokens, "token", "left").fillna(False, "in_gazetteer")
