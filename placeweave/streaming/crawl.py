"""Streaming jobs over crawl records and archives.

These jobs set no watermark: files can arrive weeks late and duplicates months apart, and all must
be counted correctly. The state is one small row per distinct page that mentions a city.
It never expires, so it is stored on executor disks rather than on the heap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placeweave.functions.times import utc_date
from placeweave.functions.warc import extract_fetch_time
from placeweave.jobs.graph_export import with_error_columns
from placeweave.operators.cooccurrence import (
    PAGE_WEIGHTS,
    build_cooccurrence_pairs,
    count_entity_pages,
)
from placeweave.operators.dictionary import Dictionary
from placeweave.operators.mentions import extract_page_entities
from placeweave.operators.pages import (
    DEFAULT_NEEDLE,
    nullify_excluded_pages,
    host_matches,
    filter_and_key_pages,
    with_domain,
)
from placeweave.sources.archives import stream_archives
from placeweave.sources.folders import find_empty_files, list_files
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.sources.keyed_table import KeyedTable
from placeweave.streaming.running import RunningJob, quarantine, read_quarantine, start
from placeweave.workspace import checkpoint


def track_edge_weights(
    records: DataFrame,
    dictionary: Dictionary,
    job_dir: str,
    host_filter: str = DEFAULT_NEEDLE,
    every: str | None = None,
) -> RunningJob:
    """Maintain the city graph's edge weights and ``first_seen`` timestamps."""
    edges = KeyedTable(
        records.sparkSession,
        f"{job_dir}/edges",
        f"{EDGE_FIELDS}, first_seen timestamp",
        ["src", "dst"],
        {"weight": F.sum("weight"), "first_seen": F.min("first_seen")},
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        # A duplicate page adds no weight, but it may have an earlier arrival time.
        n_new_pages = F.sum(F.when(F.col("is_new"), F.col("n_pages")).otherwise(0))
        changes = (
            build_cooccurrence_pairs(pages, ["is_new", "arrived_at"])
            .groupBy("src", "dst")
            .agg(
                (n_new_pages * PAGE_WEIGHTS["ordered_pairs"]).alias("weight"),
                F.min("arrived_at").alias("first_seen"),
            )
        )
        edges.commit(changes, batch_id)

    page_entities = _aggregate_page_entities(
        filter_and_key_pages(records, host_filter),
        dictionary,
        arrived_at=F.min("arrived_at"),
    )
    return RunningJob(
        start(_foreach_update_batch(page_entities, process_batch), job_dir, every),
        edges.read,
    )


def track_city_trends(
    records: DataFrame,
    dictionary: Dictionary,
    job_dir: str,
    window_days: int = 7,
    host_filter: str = DEFAULT_NEEDLE,
    every: str | None = None,
) -> RunningJob:
    """Maintain page counts per city over fetch-time windows that slide daily at midnight UTC."""
    window_counts = KeyedTable(
        records.sparkSession,
        f"{job_dir}/trends",
        "window_start date, city string, n_pages bigint",
        ["window_start", "city"],
        {"n_pages": F.sum("n_pages")},
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        mentions = pages.filter("is_new").select(
            "day", F.explode("entities").alias("city")
        )
        window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
        changes = (
            mentions.groupBy("day", "city")
            .count()
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "city")
            .agg(F.sum("count").alias("n_pages"))
        )
        window_counts.commit(changes, batch_id)

    dated_pages = filter_and_key_pages(records, host_filter).withColumn(
        "day", utc_date(extract_fetch_time("content"))
    )
    page_entities = _aggregate_page_entities(
        dated_pages.filter("day IS NOT NULL"), dictionary, ["doc_key", "day"]
    )
    return RunningJob(
        start(_foreach_update_batch(page_entities, process_batch), job_dir, every),
        window_counts.read,
    )


def track_archive_folder(
    spark: SparkSession,
    folder: str,
    dictionary: Dictionary,
    job_dir: str,
    host_filter: str = DEFAULT_NEEDLE,
    every: str | None = None,
    files_per_batch: int = 1000,
    split_gzip: bool = True,
) -> RunningJob:
    """Maintain page counts per city as archives arrive in ``folder``; quarantine unreadable files.

    Large gzip files are split across tasks as in :func:`stream_archives`.
    """
    counts = KeyedTable(
        spark,
        f"{job_dir}/city_pages",
        "city string, n_pages bigint",
        ["city"],
        {"n_pages": F.sum("n_pages")},
    )
    has_error = F.col("reason").isNotNull()

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        # Empty files trigger a batch but produce no rows, so detect them from the file listing.
        empty_files = find_empty_files(list_files(spark, folder), "reason")
        if batch_id > 0:
            empty_files = empty_files.join(
                read_quarantine(spark, job_dir, batch_id), "file_path", "left_anti"
            )
        quarantine(
            pages.filter(has_error).select(empty_files.columns).union(empty_files),
            job_dir,
            batch_id,
        )
        counts.commit(
            count_entity_pages(pages.filter("is_new")).toDF("city", "n_pages"), batch_id
        )

    archives = stream_archives(spark, folder, files_per_batch, split_gzip)
    records = with_error_columns(nullify_excluded_pages(archives, host_filter))
    page_entities = _aggregate_page_entities(
        records, dictionary, ["doc_key", "file_path", "reason"], keep_empty=has_error
    )
    return RunningJob(
        start(_foreach_update_batch(page_entities, process_batch), job_dir, every),
        counts.read,
    )


def track_corpus_counts(
    records: DataFrame,
    job_dir: str,
    late_after_hours: int = 168,
    host_filter: str = DEFAULT_NEEDLE,
    every: str | None = None,
) -> RunningJob:
    """Maintain daily counts of total, kept, undated and late records.

    Records are grouped by UTC fetch date, falling back to the arrival date.
    """
    daily_counts = KeyedTable(
        records.sparkSession,
        f"{job_dir}/daily_counts",
        "day date, n_records bigint, n_kept bigint, n_undated bigint, n_late bigint",
        ["day"],
    )
    fetched_at = F.col("fetched_at")
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros(fetched_at)
    counts = (
        with_domain(records)
        .withColumn("fetched_at", extract_fetch_time("content"))
        .groupBy(utc_date(F.coalesce(fetched_at, "arrived_at")).alias("day"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(host_matches(F.col("host"), host_filter)).alias("n_kept"),
            F.count_if(fetched_at.isNull()).alias("n_undated"),
            F.count_if(delay_micros > late_after_hours * 3_600_000_000).alias("n_late"),
        )
    )
    return RunningJob(
        start(_foreach_update_batch(counts, daily_counts.commit), job_dir, every),
        daily_counts.read,
    )


def _aggregate_page_entities(
    pages: DataFrame,
    dictionary: Dictionary,
    group_cols: Sequence[str] = ("doc_key",),
    **options: Column,
) -> DataFrame:
    """Return the entity set of each page in a batch, with an ``is_new`` flag.

    Pages are deduplicated with a stateful aggregation which, unlike ``dropDuplicates``, combines
    duplicates map-side and never shuffles their text. The current timestamp is constant within a
    batch, so a page is new if its first and last seen timestamps are equal.
    """
    timestamped_pages = pages.withColumn("seen_at", F.current_timestamp())
    is_new = F.min("seen_at") == F.max("seen_at")
    return extract_page_entities(
        timestamped_pages, dictionary, group_cols, is_new=is_new, **options
    )


def _foreach_update_batch(
    updates: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each batch's updated rows to ``process_batch``.

    The batch is checkpointed first: Spark commits its state only when it is fully consumed, and
    ``process_batch`` may read it twice, or not at all on a replay.
    """
    return updates.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: process_batch(checkpoint(batch).frame, batch_id)
    )
