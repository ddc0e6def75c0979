"""Build an inverted index of a crawl's filtered pages and search it for pairs of names.

An index consists of an extract of the filtered pages and a ``postings`` table, which maps each token
to the pages containing it (by location in the extract) and its positions within them. Both are
published as one version, so a search never resolves stale postings against newer archives.
"""

from pyspark.sql import DataFrame, SparkSession

from placeweave.jobs.extract import read_extract, run_extract_job
from placeweave.operators.edges import extract_vertices
from placeweave.operators.joins import Lookup
from placeweave.operators.pages import DEFAULT_NEEDLE
from placeweave.operators.postings import find_closest_pages, build_postings
from placeweave.sources.buckets import BucketedLookup
from placeweave.sources.keyed_table import KeyedTable
from placeweave.sources.publication import VersionedOutput
from placeweave.sources.tables import read_requests
from placeweave.workspace import checkpoint

_LOCATION_COLUMNS = ["archive_name", "byte_offset", "byte_length"]
_POSTINGS_SCHEMA = "token string, archive_name string, byte_offset bigint, byte_length bigint, positions array<int>"


def run_index_job(
    spark: SparkSession, crawl_path: str, index_dir: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Publish a new index of the archives under ``crawl_path`` and return one row per indexed page."""
    with VersionedOutput(spark, index_dir).publishing(needle=needle) as version:
        pages = run_extract_job(spark, crawl_path, version.folder, needle)
        texts = read_extract(pages.select(_LOCATION_COLUMNS), version.folder)
        _get_postings_table(spark, version.folder).commit(build_postings(texts))
    return pages


def run_page_search_job(
    spark: SparkSession, requests_path: str, index_dir: str
) -> DataFrame:
    """Run :func:`search_pages` on a requests table, skipping rows whose two names are equal."""
    requests = read_requests(spark, requests_path).filter("start != target")
    pairs = requests.selectExpr(
        "least(start, target) AS src", "greatest(start, target) AS dst"
    )
    return search_pages(pairs, index_dir)


def search_pages(pairs: DataFrame, index_dir: str) -> DataFrame:
    """For each distinct token pair ``src < dst``, find the page where the tokens are closest.

    ``n_pages`` counts the pages containing both tokens. ``gap`` is their minimum distance in tokens
    and ``content`` is that page's text; both are null if no page matches. Only the postings buckets
    for the requested tokens and the byte ranges of the returned pages are read.
    """
    spark = pairs.sparkSession
    folder = VersionedOutput(spark, index_dir).folder()
    pairs = checkpoint(pairs.select("src", "dst").distinct()).frame
    postings = _get_postings_table(spark, folder).read(
        only=BucketedLookup(extract_vertices(pairs).toDF("token"), "token")
    )
    closest_pages = Lookup(
        find_closest_pages(postings, pairs, _LOCATION_COLUMNS), *_LOCATION_COLUMNS
    )
    texts = read_extract(
        closest_pages.frame.select(_LOCATION_COLUMNS).distinct(), folder
    )
    matched = closest_pages.join(texts, skewed=False).select(
        "src", "dst", "n_pages", "gap", "content"
    )
    unmatched = pairs.join(closest_pages.frame, ["src", "dst"], "left_anti")
    return matched.union(unmatched.selectExpr("src", "dst", "0L", "NULL", "NULL"))


def _get_postings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/postings",
        _POSTINGS_SCHEMA,
        ["token", *_LOCATION_COLUMNS],
        bucket_by="token",
    )
