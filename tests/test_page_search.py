"""Tests for searching the page index and fetching individual pages, using synthetic data."""

import gzip
from pathlib import Path

import pytest

from placeweave.jobs.page_search import run_index_job, search_pages
from placeweave.sources.publication import VersionedOutput
from tests.helpers import assert_rows, frame, rows
from tests.made_up import record, wet

FAR_TERMS_RECORD = record("http://a.au/", "Elm one two three ASH ash four Elm_tree")
NEAR_TERMS_RECORD = record("http://a.au/fir", "ash one two elm three Ash")
NON_AU_RECORD = record("http://a.com/", "Ash Elm")


def test_search_reads_only_the_index_and_result_pages(spark, tmp_path):
    crawl_path = tmp_path / "crawl.wet.gz"
    index_dir = str(tmp_path / "index")
    filler_records = [record("http://a.au/", f"Oak {i}") for i in range(20)]
    crawl_path.write_bytes(
        wet(
            [
                FAR_TERMS_RECORD,
                NEAR_TERMS_RECORD,
                NEAR_TERMS_RECORD,
                NON_AU_RECORD,
                *filler_records,
            ],
            packed=True,
        )
    )
    index = rows(
        run_index_job(spark, str(crawl_path), index_dir).drop(
            "doc_key", "host", "source_path"
        )
    )
    assert len(index) == 22

    # Truncate the crawl and zero out all other pages to verify the search does not depend on them.
    crawl_path.write_bytes(b"")
    archive_dir = Path(VersionedOutput(spark, index_dir).folder(), "archives")
    for name, offset, length in index:
        data = bytearray((archive_dir / name).read_bytes())
        if (
            NEAR_TERMS_RECORD
            not in gzip.decompress(data[offset : offset + length]).decode()
        ):
            data[offset : offset + length] = bytes(length)
            (archive_dir / name).write_bytes(data)
    pairs = [
        ("ash", "elm"),
        ("ash", "elm"),
        ("au", "fir"),
        ("ash", "oak"),
        ("red gum", "x"),
    ]
    assert_rows(
        search_pages(frame(spark, "src string, dst string", pairs), index_dir),
        [
            ("ash", "elm", 2, 2, NEAR_TERMS_RECORD),
            ("ash", "oak", 0, None, None),
            ("au", "fir", 1, 1, NEAR_TERMS_RECORD),
            ("red gum", "x", 0, None, None),
        ],
    )
