"""Publish versioned releases of the city graph incrementally from a changing folder of archives.

    <out>/scans/<recipe>/loads    cities per page for every scanned file version
    <out>/scans/<recipe>/ledger   mapping from each file version to its load
    <out>/versions, commits       releases: edges, adjacency, quarantine and the file manifest

A file is identified by its path, size and modification time, and is scanned once. The *recipe* is a
hash of the city list and the host filter (``needle``), so results are never reused across lists.
"""

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.jobs import EDGES
from placeweave.jobs.graph_export import SCAN_SCHEMA, export_scanned, scan_archives
from placeweave.operators.dictionary import Dictionary
from placeweave.operators.joins import Lookup
from placeweave.operators.pages import DEFAULT_NEEDLE
from placeweave.sources.archives import many_files
from placeweave.sources.folders import list_files, to_reader_path
from placeweave.sources.gazetteers import read_entity_names
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.sources.keyed_table import KeyedTable
from placeweave.sources.publication import VersionedOutput
from placeweave.sources.quoted_csv import read_csv_lines
from placeweave.workspace import checkpoint, write_table

FILES = "files"

_FILE_COLUMNS = ["file_path", "file_size", "modified_at"]
_LEDGER_SCHEMA = (
    "file_path string, file_size bigint, modified_at timestamp, load bigint"
)


class CrawlScanStore:
    """Crawl scan results for one city list, persisted so that each file is scanned only once.

    Files are processed in numbered batches (loads). A load is committed once it is recorded in the
    ledger, so an interrupted run loses at most the load in progress.
    """

    def __init__(
        self, spark: SparkSession, path: str, dictionary: Dictionary, needle: str
    ):
        self.recipe = hashlib.sha256(
            f"{dictionary.digest} {needle}".encode()
        ).hexdigest()[:32]
        self._spark = spark
        self._dictionary = dictionary
        self._needle = needle
        self._loads = f"{path}/{self.recipe}/loads"
        self._ledger = KeyedTable(
            spark, f"{path}/{self.recipe}/ledger", _LEDGER_SCHEMA, _FILE_COLUMNS
        )

    def catch_up(self, crawl_path: str, files_per_load: int = 20_000) -> Lookup:
        """Scan new or modified files and return all current files, each with its ``load`` ID."""
        with many_files(self._spark):
            files = self._with_loads(list_files(self._spark, crawl_path))
            while files.metrics["unread"]:
                pending_files = files.frame.filter(
                    "load IS NULL AND file_size > 0"
                ).select(_FILE_COLUMNS)
                self._load(checkpoint(pending_files.limit(files_per_load)).frame)
                files = self._with_loads(files.frame.select(_FILE_COLUMNS))
        return files

    def scanned(self, files: Lookup) -> DataFrame:
        """Return the stored :func:`scan_archives` results for the ``files`` from :meth:`catch_up`."""
        empty_files = files.frame.filter("file_size = 0")
        results = empty_files.selectExpr(
            "binary(NULL) doc_key", "file_path", "'empty' reason"
        )
        results = results.withColumn("entities", F.array().cast("array<string>"))
        if load_ids := files.metrics["loads"]:
            partition_paths = (f"{self._loads}/load={load_id}" for load_id in load_ids)
            reader = self._spark.read.option("basePath", self._loads)
            stored = reader.schema(f"{SCAN_SCHEMA}, load bigint").parquet(
                *partition_paths
            )
            results = results.unionByName(
                files.join(stored, how="left_semi").drop("load")
            )
        # Keep the path only on skipped rows, so that pages are deduplicated across files.
        skipped_path = F.when(F.isnotnull("reason"), F.col("file_path"))
        return results.withColumn("file_path", skipped_path).distinct()

    def _with_loads(self, files: DataFrame) -> Lookup:
        return Lookup(
            files.join(self._ledger.read(), _FILE_COLUMNS, "left"),
            "file_path",
            "load",
            save=write_table,
            unread=F.count_if(F.expr("load IS NULL AND file_size > 0")),
            loads=F.collect_set("load"),
        )

    def _load(self, files: DataFrame) -> None:
        load_id = self._ledger.next_version()
        paths = [
            to_reader_path(row.file_path) for row in files.select("file_path").collect()
        ]
        results = scan_archives(
            self._spark, paths, self._dictionary, self._needle, per_file=True
        )
        write_table(results, f"{self._loads}/load={load_id}")
        self._ledger.commit(files.withColumn("load", F.lit(load_id)), load_id)


def run_release_job(
    spark: SparkSession,
    names_path: str,
    crawl_path: str,
    out_dir: str,
    date: datetime.date,
    needle: str = DEFAULT_NEEDLE,
    files_per_load: int = 20_000,
) -> str:
    """Publish the graph of the archives currently under ``crawl_path`` as the release for ``date``.

    Returns the release folder. Rerunning a date is a no-op, even if new files have arrived since.
    Only the latest date can be republished, and only with a different city list or ``needle``.
    """
    dictionary = Dictionary(read_entity_names(spark, names_path))
    scan_store = CrawlScanStore(spark, f"{out_dir}/scans", dictionary, needle)
    releases = VersionedOutput(spark, out_dir)
    metadata = {"date": date.isoformat(), "recipe": scan_store.recipe}
    for release in releases.versions():
        if release.facts["date"] <= metadata["date"]:
            if metadata.items() <= release.facts.items():
                return release.folder
            break
    if (latest := releases.current()) and latest.facts["date"] > metadata["date"]:
        raise ValueError(
            f"The crawl has moved on to the release of {latest.facts['date']}"
        )

    files = scan_store.catch_up(crawl_path, files_per_load)
    with releases.publishing(**metadata) as release:
        release.facts["n_files"] = write_table(
            files.frame, f"{release.folder}/{FILES}"
        ).rows
        release.facts["n_edges"] = export_scanned(
            scan_store.scanned(files), release.folder
        )
    return release.folder


def list_release_folders(spark: SparkSession, out_dir: str) -> dict[datetime.date, str]:
    """Map each release date to the folder of its latest version."""
    oldest_first = reversed(list(VersionedOutput(spark, out_dir).versions()))
    return {
        datetime.date.fromisoformat(release.facts["date"]): release.folder
        for release in oldest_first
    }


def read_released_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the edge files of all releases as ``(date, src, dst, weight)`` rows."""
    folders = list_release_folders(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], f"date date, {EDGE_FIELDS}")
    edges = read_csv_lines(
        spark, [f"{folder}/{EDGES}" for folder in folders.values()], EDGE_FIELDS
    )
    folder_names = [folder.rpartition("/")[2] for folder in folders.values()]
    date_by_folder = F.map_from_arrays(F.lit(folder_names), F.lit(list(folders)))
    date = date_by_folder[F.split_part("line_order.file_path", F.lit("/"), F.lit(-3))]
    return edges.select(date.alias("date"), "src", "dst", "weight")
