"""Command-line entry points for file-based jobs and predefined queries."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from placeweave.graph.search import MAX_HOPS
from placeweave.jobs import graph_export, maps, page_search
from placeweave.jobs.corridors import run_corridor_job
from placeweave.jobs.extract import run_extract_job
from placeweave.jobs.ingest import ArchiveStore
from placeweave.jobs.releases import run_release_job
from placeweave.operators.dictionary import Dictionary
from placeweave.operators.pages import DEFAULT_NEEDLE
from placeweave.operators.raster import PIXELS_PER_DEGREE
from placeweave.session import cluster_session, local_session
from placeweave.sources.archives import read_deliveries
from placeweave.sources.gazetteers import read_entity_names
from placeweave.streaming.crawl import track_archive_folder

_MAX_DISPLAY_ROWS = 50


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"placeweave.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"placeweave.plans has no query {name!r}"
        ) from None


_ARGUMENTS = {
    "name": {"type": _ready_made, "help": "a query such as network.weighted_pagerank"},
    "tables": {"help": "folder of Parquet tables"},
    "--save": {"help": "write the whole result to this new Parquet folder"},
    "cities": {"help": "headerless CSV file whose first field is a city's name"},
    "crawl": {"help": "a WET file, plain or gzip, or a folder or glob of them"},
    "adjacency": {"help": "file or folder of lines 'node n1 n2 ...'"},
    "edges": {"help": "file or folder of lines 'src,dst,weight'"},
    "boundaries": {"help": "GeoJSON file or folder"},
    "requests": {"help": "Parquet table with the columns start_city and target_city"},
    "index": {"help": "folder of a page index"},
    "date": {
        "type": datetime.date.fromisoformat,
        "help": "the release's date, as in 2024-01-08",
    },
    "start": {"help": "the city to search from, in any case"},
    "target": {"help": "the city to search for, in any case"},
    "out": {"help": "folder for the job's output"},
    "--needle": {
        "default": DEFAULT_NEEDLE,
        "help": "text that a page's host must contain",
    },
    "--direction": {
        "choices": ["canonical", "both"],
        "default": "canonical",
        "help": "walk edges only towards larger names, or either way",
    },
    "--merge": {
        "choices": ["standard", "parity"],
        "default": "standard",
        "help": "'parity' stalls at vertices that an even number of parents reach",
    },
    "--max-hops": {
        "type": int,
        "default": MAX_HOPS,
        "help": "give up beyond this distance",
    },
    "--state-dir": {
        "help": "keep each iteration here, so that a stopped search can go on"
    },
    "--store-dir": {
        "help": "keep the graph in buckets here, so that later searches read little"
    },
    "--bins": {"type": int, "help": "number of bins; chosen from the data by default"},
    "--pixels-per-degree": {
        "type": int,
        "default": PIXELS_PER_DEGREE,
        "help": "the resolution",
    },
    "--every": {"help": "keep running, with a batch every interval such as '1 minute'"},
    "--mode": {
        "choices": ["local", "cluster"],
        "default": "cluster",
        "help": "run on this machine's cores, or wherever spark-submit says",
    },
}


def separation(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a crawl's city graph and find the degrees of separation of two cities."""
    return graph_export.run_separation_job(
        spark,
        args.cities,
        args.crawl,
        args.start,
        args.target,
        args.out,
        args.needle,
        args.direction,
        **_get_search_options(args),
    )


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the degrees of separation of two places in an adjacency file."""
    options = _get_search_options(args)
    return graph_export.run_search_job(
        spark, args.adjacency, args.start, args.target, **options
    )


def archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the city graph from the readable archives and show the top edges by weight."""
    names = read_entity_names(spark, args.cities)
    edges = graph_export.run_archive_job(names, args.crawl, args.out, args.needle)
    return edges.orderBy(edges.weight.desc(), "src", "dst")


def release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a dated release of the city graph, reading only new and changed archives."""
    release_dir = run_release_job(
        spark, args.cities, args.crawl, args.out, args.date, args.needle
    )
    edges = graph_export.read_exported_edges(spark, release_dir)
    return edges.orderBy(edges.weight.desc(), "src", "dst")


def corridors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the edges on all shortest paths for each request, storing the graph if it is new."""
    path_edges = run_corridor_job(
        spark, args.edges, args.requests, args.out, args.max_hops
    )
    return path_edges.orderBy(
        "start_city", "target_city", "step", "from_node", "to_node"
    )


def layers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the node, edge and boundary layers of a map and show its labelled places."""
    paths = (args.edges, args.cities, args.boundaries, args.out)
    nodes = maps.run_map_job(spark, *paths).nodes
    return nodes.filter("labelled").orderBy(nodes.degree.desc(), "node")


def raster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rasterize an edge file, write the result and show the top pixels by weight."""
    paths = (args.edges, args.cities, args.out)
    pixels = maps.run_raster_job(spark, *paths, args.pixels_per_degree)
    return pixels.orderBy(pixels.total_weight.desc(), "x", "y")


def backdrop(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rasterize GeoJSON boundaries, write the filled pixel runs and show the first rows."""
    runs = maps.run_backdrop_job(
        spark, args.boundaries, args.out, args.pixels_per_degree
    )
    return runs.orderBy("file_path", "feature_no", "y", "x_from")


def index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Index the filtered pages by token and show the page count per host."""
    indexed_pages = page_search.run_index_job(
        spark, args.crawl, args.index, args.needle
    )
    return (
        indexed_pages.groupBy("host")
        .count()
        .orderBy("count", "host", ascending=[False, True])
    )


def pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """For each requested city pair, fetch the indexed page that mentions them closest together."""
    matches = _write_and_reload(
        page_search.run_page_search_job(spark, args.requests, args.index), args.save
    )
    return matches.orderBy(matches.n_pages.desc(), "src", "dst")


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the filtered pages into indexed archives and show the page count per archive."""
    archive_index = run_extract_job(spark, args.crawl, args.out, args.needle)
    return archive_index.groupBy("archive_name").count().orderBy("archive_name")


def summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show box-plot statistics for the node strengths and edge weights in an edge file."""
    return maps.run_summary_job(spark, args.edges).orderBy("measure")


def histogram(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a histogram of the node strengths in an edge file."""
    return maps.run_histogram_job(spark, args.edges, args.bins).orderBy("bin")


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new and changed archives into a record table and show ingestion totals by status."""
    store = ArchiveStore(spark, args.out, args.needle)
    store.ingest(read_deliveries(spark, args.crawl))
    return (
        store.ledger()
        .groupBy("status")
        .agg({"*": "count", "n_records": "sum", "n_kept": "sum"})
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update each city's page count as new archives arrive in a directory."""
    dictionary = Dictionary(read_entity_names(spark, args.cities))
    job = track_archive_folder(
        spark, args.crawl, dictionary, args.out, args.needle, args.every
    )
    return job.finish().orderBy("n_pages", ascending=False)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    return _write_and_reload(args.name(spark, args.tables), args.save)


_SEARCH_OPTIONS = "--merge --max-hops --state-dir --store-dir"
_COMMANDS = {
    separation: f"cities crawl start target out --needle --direction {_SEARCH_OPTIONS}",
    search: f"adjacency start target {_SEARCH_OPTIONS}",
    archives: "cities crawl out --needle",
    release: "cities crawl out date --needle",
    corridors: "edges requests out --max-hops",
    layers: "edges cities boundaries out",
    raster: "edges cities out --pixels-per-degree",
    backdrop: "boundaries out --pixels-per-degree",
    index: "crawl index --needle",
    pages: "requests index --save",
    extract: "crawl out --needle",
    summary: "edges",
    histogram: "edges --bins",
    ingest: "crawl out --needle",
    watch: "cities crawl out --needle --every",
    query: "name tables --save",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("placeweave").setLevel(logging.INFO)
    builder = local_session() if args.mode == "local" else cluster_session()
    args.run(builder.getOrCreate(), args).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("placeweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in [*arg_names.split(), "--mode"]:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _write_and_reload(df: DataFrame, path: str | None) -> DataFrame:
    if not path:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _get_search_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("merge", "max_hops", "state_dir", "store_dir")
    }
