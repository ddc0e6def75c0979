"""Queries over crawl records, pages and mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions import warc
from placeweave.jobs.ingest import ArchiveStore, sort_out_records
from placeweave.operators import audience, crawl_reports, mentions, pages
from placeweave.plans import inputs
from placeweave.sources.tables import read_table
from placeweave.workspace import new_scratch_path, write_table

COUNTRY_SUFFIX = ".au.example"


def corpus_counts(
    spark: SparkSession, tables: str, needle: str = pages.DEFAULT_NEEDLE
) -> DataFrame:
    """Count all crawl records and those that pass the host filter."""
    return pages.count_corpus_records(
        pages.with_domain(read_table(spark, tables, "wet_records")), needle
    )


def record_hosts(
    spark: SparkSession,
    tables: str,
    needle: str = pages.DEFAULT_NEEDLE,
    suffix: str = COUNTRY_SUFFIX,
) -> DataFrame:
    """Return each record's host and filter result, by simple regex and by full URL parsing."""
    plain_host = warc.plain_host("content")
    parsed_host = warc.parsed_host("content")
    return read_table(spark, tables, "wet_records").select(
        "record_no",
        plain_host.alias("host"),
        pages.host_matches(plain_host, needle).alias("kept"),
        parsed_host.alias("parsed_host"),
        pages.host_matches(parsed_host, suffix, "suffix").alias("kept_strict"),
    )


def page_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the content hash and number of copies of each distinct filtered page."""
    return pages.count_page_copies(inputs.pages(spark, tables))


def validate_wet_records(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Split records into clean and quarantine tables and return each one's validation result."""
    records = read_table(spark, tables, "wet_records")
    validated = sort_out_records(
        records, out_dir or new_scratch_path(spark, "validated")
    )
    return validated.select("record_no", "file_name", "verdict")


def resumable_archive_ingest(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the WET archives and return the ingestion ledger. Reuse ``out_dir`` to resume."""
    store = ArchiveStore(spark, out_dir or new_scratch_path(spark, "archive-store"))
    store.ingest(read_table(spark, tables, "wet_files"))
    return store.ledger()


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count token occurrences in the filtered pages to show what a dictionary could match."""
    return crawl_reports.count_tokens(inputs.pages(spark, tables))


def city_mentions(spark: SparkSession, tables: str, radius: int = 30) -> DataFrame:
    """Return each city mention with its position and context snippet, for reviewing matches."""
    mention_index = mentions.build_mention_index(
        inputs.pages(spark, tables), inputs.dictionary(spark, tables), radius
    )
    return mention_index.withColumnRenamed("entity", "city")


def page_city_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct cities on each filtered page, omitting pages with no mentions."""
    city_sets = inputs.load_city_sets(
        spark, tables, by=["doc_key", "host"], record_no=F.min("record_no")
    )
    return city_sets.select("record_no", "host", "entities")


def city_mention_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all listed cities by page count and report pages per 100,000 inhabitants."""
    cities = read_table(spark, tables, "cities")
    ranking = crawl_reports.rank_entities_by_mentions(
        inputs.pages(spark, tables), cities
    )
    return ranking.withColumnRenamed("entity", "city")


def dictionary_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit for city names that cannot match, match only in headers, or look like common words."""
    cities = read_table(spark, tables, "cities")
    audit = crawl_reports.audit_dictionary(inputs.pages(spark, tables), cities)
    return audit.withColumnRenamed("entity", "city")


def host_city_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each filtered host's record, page and city counts, and its top city by page count."""
    return crawl_reports.build_host_profiles(
        inputs.pages(spark, tables), inputs.dictionary(spark, tables)
    )


def resolve_namesakes(spark: SparkSession, tables: str) -> DataFrame:
    """Disambiguate cities that share a name, using the states of the other cities on the page."""
    cities = read_table(spark, tables, "cities")
    resolved = crawl_reports.disambiguate_place_names(
        inputs.pages(spark, tables), cities
    )
    return resolved.withColumnRenamed("entity", "city")


def graph_growth_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cumulative record, vertex and edge counts by crawl segment."""
    records = read_table(spark, tables, "wet_records")
    return crawl_reports.compute_growth_by_segment(
        records, inputs.dictionary(spark, tables)
    )


def approx_city_audience(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct pages and hosts per city."""
    dictionary = inputs.dictionary(spark, tables)
    tokenized = mentions.tokenize(
        inputs.pages(spark, tables), min_length=dictionary.shortest
    )
    sketches = audience.build_audience_sketches(
        mentions.match_entities(tokenized, dictionary)
    )
    sketch_table = write_table(
        sketches, f"{out_dir or new_scratch_path(spark, 'audience')}/sketches"
    )
    return audience.estimate_audience(sketch_table.frame).withColumnRenamed(
        "entity", "city"
    )
