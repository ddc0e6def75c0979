"""Read and write the two graph text formats. Each "file" is a folder of Spark part files.

An edge file has headerless lines ``src,dst,weight``. An adjacency file has lines
``node n1 n2 ...``. If a job has published both to ``<out>``, the readers resolve ``<out>/edges`` and
``<out>/adjacency`` to the latest version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators.adjacency import fits_a_line, parse_adjacency
from placeweave.sources.folders import safe_overwrite_writer
from placeweave.sources.lines import read_lines
from placeweave.sources.publication import resolve_published_path
from placeweave.sources.quoted_csv import CSV_DIALECT, read_csv

EDGE_FIELDS = "src string, dst string, weight bigint"


def write_edges(edges: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Overwrite the edge file at ``path``, partitioned by the ``by`` columns if given."""
    writer = safe_overwrite_writer(edges.select("src", "dst", "weight", *by), path)
    writer.partitionBy(*by).options(**CSV_DIALECT).csv(path)


def read_edges(spark: SparkSession, path: str, by: str = "") -> DataFrame:
    """Read an edge file's rows with their ``line_order``. ``by`` declares a partition column."""
    return read_csv(spark, resolve_published_path(spark, path), EDGE_FIELDS, by)


def write_adjacency(adjacency_lists: DataFrame, path: str) -> None:
    """Overwrite the adjacency file at ``path``. A name the format cannot represent fails the job."""

    def validate_name(name: Column) -> Column:
        error_message = F.format_string(
            "An adjacency line cannot carry the name '%s'", name
        )
        return F.when(fits_a_line(name), name).otherwise(F.raise_error(error_message))

    names = F.transform(F.array_prepend("neighbors", F.col("node")), validate_name)
    safe_overwrite_writer(adjacency_lists.select(F.array_join(names, " ")), path).text(
        path
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``(node, neighbors)`` row per non-blank line of an adjacency file."""
    return parse_adjacency(
        read_lines(spark, resolve_published_path(spark, path)), "line"
    )
