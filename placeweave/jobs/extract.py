"""Extract pages matching the host filter into indexed archives, so later runs avoid a full scan.

<out>/archives/archive=N/pages.warc.wet.gz   one gzip member per page; readable as a crawl
<out>/index                                  the location of each page's gzip member
<out>/quarantine                             the files that were skipped, and why
"""

import gzip
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns, decode_file_path
from placeweave.functions.warc import RECORD_MARKER
from placeweave.jobs import QUARANTINE
from placeweave.operators.joins import Lookup
from placeweave.operators.pages import (
    DEFAULT_NEEDLE,
    host_matches,
    with_doc_key,
    with_domain,
)
from placeweave.sources.archives import read_archives
from placeweave.sources.folders import rename_part_files, safe_overwrite_writer
from placeweave.sources.ranges import with_bytes
from placeweave.workspace import (
    checkpoint,
    settings,
    limit_arrow_batch_size,
    write_table,
)

ARCHIVES = "archives"
INDEX = "index"

_ARCHIVE_FILE = "pages.warc.wet.gz"
_LAST_BYTE_EXPR = "int(conv(hex(substr(member, -1)), 16, 10))"


def run_extract_job(
    spark: SparkSession, crawl_path: str, out_dir: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """Overwrite the extract in ``out_dir`` with matching pages from the archives in ``crawl_path``."""
    records = read_archives(spark, crawl_path, exact_ends=False)
    records = records.withColumn("file_path", decode_file_path("file_path"))
    return write_extract(records, out_dir, needle)


def write_extract(
    records: DataFrame,
    out_dir: str,
    needle: str = DEFAULT_NEEDLE,
    archive_bytes: int = 32 << 20,
) -> DataFrame:
    """Deduplicate and write the matching pages from ``read_archives``, and return the index.

    The index holds each page's ``doc_key``, ``host`` and minimum ``source_path``, plus its gzip
    member's ``archive_name``, ``byte_offset`` and ``byte_length``. Pages are hash-partitioned
    into archives of about ``archive_bytes``.
    """

    @F.arrow_udf("binary")
    def compress_pages(pages: pa.Array) -> pa.Array:
        encoded = ((RECORD_MARKER + page.as_py()).encode() for page in pages)
        return pa.array(
            [gzip.compress(record, 6, mtime=0) for record in encoded], pa.binary()
        )

    limit_arrow_batch_size(records.sparkSession)
    deduplicated = checkpoint(
        with_domain(records)
        .filter(F.isnotnull("fault") | host_matches(F.col("host"), needle))
        .groupBy(
            "content",
            "host",
            "fault",
            F.expr("nvl2(fault, file_path, NULL) AS skipped"),
        )
        .agg(F.min("file_path").alias("source_path"))
    ).frame
    skipped = deduplicated.filter("fault IS NOT NULL").selectExpr(
        "skipped AS file_path", "fault AS reason"
    )
    write_table(skipped, f"{out_dir}/{QUARANTINE}")
    pages = with_doc_key(deduplicated.filter("fault IS NULL")).withColumn(
        "member", compress_pages("content")
    )
    members = checkpoint(
        pages.drop("content").withColumns(
            {
                "byte_length": F.expr("bigint(length(member))"),
                "last_byte": F.expr(_LAST_BYTE_EXPR),
            }
        ),
        bytes=F.sum("byte_length"),
    )
    n_archives = math.ceil((members.metrics["bytes"] or 1) / archive_bytes)
    archive_id = F.expr(
        f"last_byte * {n_archives}L + pmod(xxhash64(doc_key), {n_archives})"
    )
    assigned_members = members.frame.withColumn("archive", archive_id)
    _write_archives(assigned_members, f"{out_dir}/{ARCHIVES}")
    end_offset = F.sum("byte_length").over(
        Window.partitionBy("archive").orderBy("doc_key")
    )
    location_columns = alias_columns(
        archive_name=F.format_string(f"archive=%d/{_ARCHIVE_FILE}", "archive"),
        byte_offset=end_offset - F.col("byte_length"),
    )
    index = assigned_members.select(
        "doc_key", "host", "source_path", *location_columns, "byte_length"
    )
    return write_table(index, f"{out_dir}/{INDEX}").frame


def read_extract(index: DataFrame, out_dir: str) -> DataFrame:
    """Return the given index rows with the page ``content`` that each one references.

    Only the byte ranges of those gzip members are read from the archives.
    """

    @F.arrow_udf("string")
    def decompress_pages(members: pa.Array) -> pa.Array:
        records = (gzip.decompress(member.as_py()).decode() for member in members)
        return pa.array(
            [record.removeprefix(RECORD_MARKER) for record in records], pa.string()
        )

    limit_arrow_batch_size(index.sparkSession)
    members = with_bytes(index, f"{out_dir}/{ARCHIVES}", "archive_name")
    return members.select(decompress_pages("bytes").alias("content"), *index.columns)


def _write_archives(members: DataFrame, folder: str) -> None:
    """Write concatenated gzip members with Spark's text writer, which supports any file system.

    The writer appends a line separator to each row, so a member's last byte is used as the separator.
    This is the most significant byte of the page's size, which is zero for pages under 16 MB.
    """
    spark = members.sparkSession
    last_bytes = members.agg(F.collect_set("last_byte")).first()[0] or [0]
    for i, last_byte in enumerate(last_bytes):
        rows = (
            members.filter(F.col("last_byte") == last_byte)
            .repartition("archive")
            .sortWithinPartitions("archive", "doc_key")
            .selectExpr(
                "archive", "string(substr(member, 1, length(member) - 1)) AS bytes"
            )
        )
        writer = rows.write.mode("append") if i else safe_overwrite_writer(rows, folder)
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            "archive"
        )
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": 0}):
            writer.text(folder, "none", chr(last_byte))
    rename_part_files(spark, folder, _ARCHIVE_FILE)
