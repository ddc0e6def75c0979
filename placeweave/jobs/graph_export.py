"""Export edge and adjacency files from a crawl, and find the degrees of separation of two cities.

The two files are published together as one version of the output folder, so a reader never pairs
the edges of one run with the adjacency lists of another.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.columns import rows_digest
from placeweave.functions.times import utc_week
from placeweave.functions.warc import extract_fetch_time
from placeweave.graph.adjacency_store import AdjacencyStore, store_adjacency
from placeweave.graph.search import degrees_of_separation
from placeweave.jobs import ADJACENCY, EDGES, QUARANTINE
from placeweave.operators.adjacency import adjacency, fits_a_line
from placeweave.operators.cooccurrence import build_cooccurrence_edges
from placeweave.operators.dictionary import Dictionary
from placeweave.operators.mentions import extract_page_entities, record_count
from placeweave.operators.pages import (
    DEFAULT_NEEDLE,
    nullify_excluded_pages,
    with_doc_key,
    with_domain,
)
from placeweave.sources.archives import is_large_gzip, read_archives, read_wet
from placeweave.sources.folders import fingerprint, list_files
from placeweave.sources.gazetteers import read_entity_names
from placeweave.sources.graph_files import (
    EDGE_FIELDS,
    read_adjacency,
    write_adjacency,
    write_edges,
)
from placeweave.sources.publication import (
    VersionedOutput,
    PublishedVersion,
    resolve_published_path,
)
from placeweave.sources.quoted_csv import read_csv_lines
from placeweave.workspace import checkpoint, write_table

SCAN_SCHEMA = "doc_key binary, file_path string, reason string, entities array<string>"

_COUNT_COLUMNS = ("n_records", "n_kept", "n_edges")


def run_separation_job(
    spark: SparkSession,
    names_path: str,
    crawl_path: str,
    start: str,
    target: str,
    out_dir: str,
    needle: str = DEFAULT_NEEDLE,
    direction: str = "canonical",
    **search_options,
) -> DataFrame:
    """Build and export the city graph of a crawl, then search the exported adjacency file.

    Returns one row: the two names, ``n_records``, ``n_kept``, ``n_edges`` and the result of
    ``degrees_of_separation``. Later queries on the same crawl reuse the export and only run the search.
    """
    version = publish_crawl_graph(
        spark, names_path, crawl_path, out_dir, needle, direction
    )
    result = run_search_job(
        spark, f"{version.folder}/{ADJACENCY}", start, target, **search_options
    )
    return result.select(
        "start_city",
        "target_city",
        *(
            F.lit(version.facts[name]).cast("bigint").alias(name)
            for name in _COUNT_COLUMNS
        ),
        "found",
        "hops",
        "separation",
        "directions",
    )


def publish_crawl_graph(
    spark: SparkSession,
    names_path: str,
    crawl_path: str,
    out_dir: str,
    needle: str = DEFAULT_NEEDLE,
    direction: str = "canonical",
) -> PublishedVersion:
    """Count a crawl's records and replace both exports in ``out_dir``, using a single scan.

    The scan is skipped if the current exports were built from the same files, names and options.
    """
    dictionary = Dictionary(read_entity_names(spark, names_path))
    files = list_files(spark, crawl_path)
    crawl_fingerprint, n_empty, n_large = files.agg(
        rows_digest(*files.columns),
        F.expr("count_if(file_size = 0)"),
        F.count_if(is_large_gzip(spark)),
    ).first()
    lineage = {
        "crawl": crawl_fingerprint,
        "names": dictionary.digest,
        "needle": needle,
        "direction": direction,
    }
    output = VersionedOutput(spark, out_dir)
    if version := output.current(**lineage):
        return version
    pages = nullify_excluded_pages(
        read_wet(spark, crawl_path, repair=False, split_gzip=n_large > 0), needle
    )
    page_entities = checkpoint(
        extract_page_entities(
            pages, dictionary, keep_empty=True, n_records=record_count()
        ),
        n_records=F.sum("n_records"),
        n_kept=F.sum(F.when(F.col("doc_key").isNotNull(), F.col("n_records"))),
    )
    # Splitting an empty file yields one empty record, which the reader omits, so add those here.
    n_records = (page_entities.metrics["n_records"] or 0) + n_empty
    n_kept = page_entities.metrics["n_kept"] or 0
    with output.publishing(**lineage, n_records=n_records, n_kept=n_kept) as version:
        version.facts["n_edges"] = export_graph(
            build_cooccurrence_edges(page_entities.frame), version.folder, direction
        )
    return version


def run_search_job(
    spark: SparkSession,
    adjacency_path: str,
    start: str,
    target: str,
    store_dir: str | None = None,
    **search_options,
) -> DataFrame:
    """Return the degrees of separation between two places in a stored adjacency file.

    With ``store_dir``, the file is read only when it has changed, and each hop reads only the
    buckets of its frontier. This speeds up every query after the first.
    """
    if store_dir:
        adjacency_lists = load_or_build_adjacency_store(
            spark, adjacency_path, store_dir
        )
    else:
        adjacency_lists = read_adjacency(spark, adjacency_path)
    return degrees_of_separation(adjacency_lists, start, target, **search_options)


def load_or_build_adjacency_store(
    spark: SparkSession, adjacency_path: str, store_dir: str
) -> AdjacencyStore:
    """Load the bucketed store in ``store_dir``, rebuilding it if the adjacency file has changed."""
    adjacency_path = resolve_published_path(spark, adjacency_path)
    adjacency_fingerprint = fingerprint(spark, adjacency_path)
    if version := VersionedOutput(spark, store_dir).current(
        adjacency_files=adjacency_fingerprint
    ):
        return AdjacencyStore(spark, version)
    return store_adjacency(
        read_adjacency(spark, adjacency_path),
        store_dir,
        adjacency_files=adjacency_fingerprint,
    )


def run_archive_job(
    names: DataFrame, crawl_path: str, out_dir: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Export the graph of all readable archives, and quarantine unreadable ones with a reason.

    Returns the edges read back from the export. Skipped files are rows in the same DataFrame as the
    pages, so one scan of the crawl yields both.
    """
    spark = names.sparkSession
    scanned = checkpoint(
        scan_archives(spark, crawl_path, Dictionary(names), needle)
    ).frame
    with VersionedOutput(spark, out_dir).publishing(needle=needle) as version:
        version.facts["n_edges"] = export_scanned(scanned, version.folder)
    return read_exported_edges(spark, version.folder)


def scan_archives(
    spark: SparkSession,
    crawl_path: str | Sequence[str],
    dictionary: Dictionary,
    needle: str = DEFAULT_NEEDLE,
    per_file: bool = False,
) -> DataFrame:
    """Return one row of ``entities`` per matching page, and one with a ``reason`` per unreadable file.

    With ``per_file``, a page has one row for each ``file_path`` that contains it.
    """
    records = nullify_excluded_pages(
        read_archives(spark, crawl_path, exact_ends=False), needle
    )
    records = (
        records.withColumnRenamed("fault", "reason")
        if per_file
        else with_error_columns(records)
    )
    group_keys = ["doc_key", "file_path", "reason"]
    return extract_page_entities(
        records, dictionary, group_keys, keep_empty=F.isnotnull("reason")
    )


def export_scanned(scanned: DataFrame, folder: str) -> int:
    """Write the graph and quarantine table from :func:`scan_archives`, and return the edge count."""
    skipped = scanned.filter("reason IS NOT NULL").select("file_path", "reason")
    write_table(skipped, f"{folder}/{QUARANTINE}")
    return export_graph(build_cooccurrence_edges(scanned), folder)


def with_error_columns(records: DataFrame) -> DataFrame:
    """Keep ``file_path`` only for unreadable files, and rename ``fault`` to ``reason``."""
    skipped_path = F.when(F.col("fault").isNotNull(), F.col("file_path"))
    masked = records.withColumn("file_path", skipped_path)
    return masked.selectExpr("doc_key", "content", "file_path", "fault AS reason")


def export_graph(edges: DataFrame, folder: str, direction: str = "canonical") -> int:
    """Write a version's edge and adjacency files, and return the edge count."""
    checkpointed = checkpoint(edges)
    write_edges(checkpointed.frame, f"{folder}/{EDGES}")
    write_adjacency(adjacency(checkpointed.frame, direction), f"{folder}/{ADJACENCY}")
    return checkpointed.rows


def read_exported_edges(spark: SparkSession, folder: str, by: str = "") -> DataFrame:
    """Read the edge file that a job wrote to ``folder``. Its vertex names are single tokens."""
    return read_csv_lines(spark, f"{folder}/{EDGES}", EDGE_FIELDS, by).drop(
        "line_order"
    )


def export_two_way_adjacency(edges: DataFrame, out_dir: str) -> DataFrame:
    """Write symmetric adjacency lists, quarantining edges whose names the format cannot represent."""
    edges = checkpoint(edges.select("src", "dst")).frame
    is_valid = fits_a_line(F.col("src")) & fits_a_line(F.col("dst"))
    rejected = edges.filter(~is_valid).withColumn(
        "reason", F.lit("empty_or_spaced_name")
    )
    write_table(rejected, f"{out_dir}/{QUARANTINE}")
    write_adjacency(adjacency(edges.filter(is_valid), "both"), f"{out_dir}/{ADJACENCY}")
    return read_adjacency(edges.sparkSession, f"{out_dir}/{ADJACENCY}")


def export_by_needle(
    records: DataFrame, dictionary: Dictionary, needles: Sequence[str], out_dir: str
) -> DataFrame:
    """Write edges partitioned by host substring. A page is tokenised once, even if several match."""
    matching_needles = F.filter(
        F.lit(sorted(set(needles))), lambda needle: F.col("host").contains(needle)
    )
    pages = (
        with_domain(records)
        .withColumn("needles", matching_needles)
        .filter(F.size("needles") > 0)
    )
    page_entities = extract_page_entities(
        with_doc_key(pages), dictionary, ["doc_key", "needles"]
    )
    edges = build_cooccurrence_edges(
        page_entities.withColumn("needle", F.explode("needles")), by=["needle"]
    )
    write_edges(edges, f"{out_dir}/{EDGES}", by=["needle"])
    return read_exported_edges(records.sparkSession, out_dir, "needle string")


def export_by_week(
    pages: DataFrame,
    dictionary: Dictionary,
    out_dir: str,
    week: datetime.date | None = None,
) -> DataFrame:
    """Write edges partitioned by UTC fetch week, and return the edges of all stored weeks.

    Pages without a fetch time fall back to their earliest arrival time. If ``week`` (a Monday) is
    given, only that partition is overwritten, and pages fetched in other weeks are not tokenised.
    """
    if week is not None and week.weekday() != 0:
        raise ValueError(f"A week is named by its Monday; got {week:%A}, {week}")
    pages = pages.withColumn("fetched", utc_week(extract_fetch_time("content")))
    if week is not None:
        pages = pages.filter(F.coalesce("fetched", F.lit(week)) == week)
    page_entities = extract_page_entities(
        pages, dictionary, ["doc_key", "fetched"], arrived=F.min("arrived_at")
    )
    page_entities = page_entities.withColumn(
        "week", F.coalesce("fetched", utc_week("arrived"))
    )
    if week is None:
        write_edges(
            build_cooccurrence_edges(page_entities, by=["week"]),
            f"{out_dir}/{EDGES}",
            by=["week"],
        )
    else:
        edges = build_cooccurrence_edges(page_entities.filter(F.col("week") == week))
        write_edges(edges, f"{out_dir}/{EDGES}/week={week}")
    return read_exported_edges(pages.sparkSession, out_dir, "week date")
