"""Convert crawl records to pages: host extraction, filtering, content hashing and duplicate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions import warc
from placeweave.functions.columns import check_choice

DEFAULT_NEEDLE = ".au"


def with_domain(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add each record's domain name as ``host``, null if it has none.

    By default only plain hosts are recognised: a hyphen, an uppercase letter, a port or a missing
    slash yields null. ``strict`` parses the full URL instead.
    """
    extract_host = warc.parsed_host if strict else warc.plain_host
    return records.withColumn("host", extract_host("content"))


def host_matches(
    host: Column, needle: str = DEFAULT_NEEDLE, match: str = "contains"
) -> Column:
    """Check whether ``host`` contains ``needle`` or, for ``match="suffix"``, ends with it."""
    check_choice("match", match, "contains", "suffix")
    is_match = host.contains(needle) if match == "contains" else host.endswith(needle)
    return F.coalesce(is_match, F.lit(False))


def filter_domain(
    pages: DataFrame, needle: str = DEFAULT_NEEDLE, match: str = "contains"
) -> DataFrame:
    """Return the pages whose ``host`` passes the filter."""
    return pages.filter(host_matches(F.col("host"), needle, match))


def with_doc_key(pages: DataFrame) -> DataFrame:
    """Add ``doc_key``, the SHA-256 of the content, for deduplication without shuffling the text."""
    return pages.withColumn("doc_key", F.unhex(F.sha2("content", 256)))


def filter_and_key_pages(
    records: DataFrame,
    needle: str = DEFAULT_NEEDLE,
    match: str = "contains",
    strict: bool = False,
) -> DataFrame:
    """Filter records by host and add ``host`` and ``doc_key``; duplicates are kept."""
    return with_doc_key(filter_domain(with_domain(records, strict), needle, match))


def nullify_excluded_pages(
    records: DataFrame, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Like :func:`filter_and_key_pages`, but excluded records get null ``content`` and ``doc_key``.

    Keeping them lets a job count all records in the same scan that builds its graph. Invalid UTF-8
    is replaced in the retained content, so the reader need not validate the excluded records.
    """
    filtered_content = F.when(
        host_matches(F.col("host"), needle), F.make_valid_utf8("content")
    )
    return with_doc_key(with_domain(records).withColumn("content", filtered_content))


def filter_pages_with_uri(records: DataFrame) -> DataFrame:
    """Filter to records with a target URI on any host and add ``doc_key``; duplicates are kept."""
    return with_doc_key(
        records.filter(F.col("content").contains(warc.TARGET_URI_PREFIX))
    )


def count_corpus_records(
    pages: DataFrame, needle: str = DEFAULT_NEEDLE, match: str = "contains"
) -> DataFrame:
    """Count all records (``n_records``) and host filter matches (``n_kept``), including duplicates."""
    return pages.agg(
        F.count("*").alias("n_records"),
        F.count_if(host_matches(F.col("host"), needle, match)).alias("n_kept"),
    )


def count_page_copies(pages: DataFrame) -> DataFrame:
    """Return each distinct page's first ``record_no``, hex ``doc_key``, copy count and file count."""
    per_file = pages.groupBy("doc_key", "file_name").agg(
        F.min("record_no").alias("record_no"), F.count("*").alias("n_copies")
    )
    per_page = per_file.groupBy("doc_key").agg(
        F.min("record_no").alias("record_no"),
        F.sum("n_copies").alias("n_copies"),
        F.count("*").alias("n_files"),
    )
    hex_key = F.lower(F.hex("doc_key")).alias("doc_key")
    return per_page.select("record_no", hex_key, "n_copies", "n_files")


def sample_pages(pages: DataFrame, fraction: float) -> DataFrame:
    """Sample pages deterministically by content hash, so duplicates are kept or dropped together."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1; got {fraction}")
    normalized_hash = F.xxhash64("content") / 2.0**64 + 0.5
    return pages.filter(normalized_hash <= fraction)
