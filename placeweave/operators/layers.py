"""Edge scoring and the node and edge layers used to render a map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.gazetteer import MAJOR_POPULATION, is_major
from placeweave.operators.joins import Lookup
from placeweave.workspace import checkpoint

# Map styling: normalized weights at or below the threshold are set to the floor, the exponent
# compresses the range, line width is 4x the strength, and marker size is one unit per 1000 people.
STRENGTH_THRESHOLD = 0.25
STRENGTH_FLOOR = 0.001
STRENGTH_EXPONENT = 0.5
WIDTH_PER_STRENGTH = 4
POPULATION_PER_MARKER_SIZE = 1000


def normalize_weights(edges: DataFrame) -> DataFrame:
    """Add ``weight_norm``, the weight min-max scaled to [0, 1]; null if all weights are equal."""
    materialized = checkpoint(edges, least=F.min("weight"), greatest=F.max("weight"))
    min_weight = materialized.metrics["least"] or 0
    max_weight = materialized.metrics["greatest"] or 0
    scaled = F.try_divide(F.col("weight") - min_weight, F.lit(max_weight - min_weight))
    return materialized.frame.withColumn("weight_norm", scaled)


def with_edge_strength(
    edges: DataFrame,
    threshold: float = STRENGTH_THRESHOLD,
    floor: float = STRENGTH_FLOOR,
    exponent: float = STRENGTH_EXPONENT,
) -> DataFrame:
    """Add ``weight_norm`` and ``strength``; edges at or below ``threshold`` are nearly invisible."""
    weight_norm = F.col("weight_norm")
    strength = F.pow(
        F.when(weight_norm > threshold, weight_norm).otherwise(floor), exponent
    )
    return normalize_weights(edges).withColumn("strength", strength)


def node_layer(
    nodes: DataFrame,
    divisor: int = POPULATION_PER_MARKER_SIZE,
    min_population: int = MAJOR_POPULATION,
) -> DataFrame:
    """Build one marker per vertex, labelled unless known to be below ``min_population``."""
    return nodes.withColumns(
        {"size": F.col("population") / divisor, "labelled": is_major(min_population)}
    )


def edge_layer(
    scored_edges: DataFrame, nodes: DataFrame, scale: float = WIDTH_PER_STRENGTH
) -> DataFrame:
    """Build one line per edge between its endpoints. Edges with unknown coordinates are kept."""
    coordinates = Lookup(nodes.select("node", "lng", "lat"), "node")
    return coordinates.join_ends(scored_edges, "left").select(
        "src",
        "dst",
        "weight",
        "src_lng",
        "src_lat",
        "dst_lng",
        "dst_lat",
        "weight_norm",
        "strength",
        (F.col("strength") * scale).alias("width"),
    )
