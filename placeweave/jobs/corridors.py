"""Find all shortest-path edges between pairs of places, using a reusable stored graph.

<out>/graph       the stored graph, republished whenever the edge files change
<out>/corridors   the results of the latest requests
"""

from pyspark.sql import DataFrame, SparkSession

from placeweave.graph.arc_store import ArcStore
from placeweave.graph.search import MAX_HOPS
from placeweave.graph.two_sided import BidirectionalSearch
from placeweave.operators.edges import canonicalize_pairs
from placeweave.sources.folders import fingerprint
from placeweave.sources.graph_files import read_edges
from placeweave.sources.publication import VersionedOutput, resolve_published_path
from placeweave.sources.tables import read_requests
from placeweave.workspace import write_table

GRAPH = "graph"
CORRIDORS = "corridors"


def run_corridor_job(
    spark: SparkSession,
    edges_path: str,
    requests_path: str,
    out_dir: str,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Refresh the stored graph from the edge files and run the requests against it."""
    store_graph(spark, edges_path, out_dir)
    return answer_with_corridors(spark, requests_path, out_dir, max_hops)


def store_graph(spark: SparkSession, edges_path: str, out_dir: str) -> None:
    """Build and store a graph from the valid rows of the edge files, unless it is up to date."""
    edges_path = resolve_published_path(spark, edges_path)
    output = VersionedOutput(spark, f"{out_dir}/{GRAPH}")
    edges_fingerprint = fingerprint(spark, edges_path)
    if not output.current(edge_files=edges_fingerprint):
        with output.publishing(edge_files=edges_fingerprint) as version:
            ArcStore(spark, version.folder).add(
                canonicalize_pairs(read_edges(spark, edges_path))
            )


def answer_with_corridors(
    spark: SparkSession, requests_path: str, out_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Overwrite the ``corridors`` table with the edges on each request's shortest paths.

    This does not need the edge files, and reads only the buckets of the stored graph that the
    searches reach.
    """
    store = ArcStore(spark, VersionedOutput(spark, f"{out_dir}/{GRAPH}").folder())
    corridors = BidirectionalSearch(
        store, read_requests(spark, requests_path), max_hops
    ).corridors()
    corridors = corridors.withColumnsRenamed(
        {"start": "start_city", "target": "target_city"}
    )
    return write_table(corridors, f"{out_dir}/{CORRIDORS}").frame
