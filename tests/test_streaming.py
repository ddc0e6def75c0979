"""Test streaming jobs with mid-batch failures, restarts, and late or duplicate input."""

import datetime
import glob
import os
import time
from itertools import count

import pytest

from placeweave.operators.dictionary import Dictionary
from placeweave.sources.tables import SCHEMAS, stream_table
from placeweave.streaming import crawl, graph
from placeweave.workspace import settings
from tests.helpers import frame, rows, stopped_at_commit
from tests.made_up import day, record, wet

# Synthetic test pages.
EARLY_RECORD = record("http://a.au/1", "Alder Birch", "2024-01-01T23:59:59Z")
LATER_RECORD = record("http://a.au/2", "Alder Birch Cedar", "2024-01-02T00:00:00Z")
NON_AU_RECORD = record("http://a.com/", "Alder Cedar", None)


@pytest.fixture
def dictionary(spark):
    return Dictionary(
        frame(spark, "entity string", [("alder",), ("birch",), ("cedar",)])
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Append one Parquet file to the input directory and return a new stream over it."""

    def append_batch(table, values):
        batch_df = frame(spark, SCHEMAS[table], values).coalesce(1)
        batch_df.write.parquet(f"{tmp_path}/in", mode="append")
        return stream_table(spark, f"{tmp_path}/in", table, files_per_batch=1)

    return append_batch


@pytest.fixture
def job_dir(tmp_path):
    return f"{tmp_path}/job"


def make_record_rows(day_offset, *contents):
    return [
        (index, "file", day(day_offset), content)
        for index, content in enumerate(contents)
    ]


def make_edge_lines(first_line, *edges):
    return [
        (line_no, day(0).date(), *edge)
        for line_no, edge in zip(count(first_line), edges)
    ]


@pytest.mark.parametrize("after_writing", [False, True])
def test_edge_weights_recover_from_mid_batch_failure(
    feed, dictionary, job_dir, after_writing
):
    def run(stream):
        return rows(crawl.track_edge_weights(stream, dictionary, job_dir).finish())

    assert run(
        feed("wet_records", make_record_rows(9, EARLY_RECORD, EARLY_RECORD))
    ) == [("alder", "birch", 2, day(9))]
    stream = feed(
        "wet_records",
        make_record_rows(3, EARLY_RECORD, NON_AU_RECORD)
        + make_record_rows(20, LATER_RECORD),
    )
    with stopped_at_commit(1, after_writing):
        run(stream)
    assert run(feed("wet_records", make_record_rows(30, LATER_RECORD))) == [
        ("alder", "birch", 4, day(3)),
        ("alder", "cedar", 2, day(20)),
        ("birch", "cedar", 2, day(20)),
    ]


def test_late_pages_update_earlier_windows(as_if_huge, feed, dictionary, job_dir):
    def run(values):
        job = crawl.track_city_trends(
            feed("wet_records", values), dictionary, job_dir, 2
        )
        return rows(job.finish().filter("city = 'alder'").drop("city"))

    first_day = day(0).date()
    second_day = day(1).date()
    assert run(make_record_rows(1, LATER_RECORD)) == [(first_day, 1), (second_day, 1)]
    assert run(make_record_rows(99, EARLY_RECORD, LATER_RECORD)) == [
        (day(-1).date(), 1),
        (first_day, 2),
        (second_day, 1),
    ]


def test_corpus_counts_resume_after_restart(feed, job_dir):
    crawl.track_corpus_counts(
        feed("wet_records", make_record_rows(8, LATER_RECORD, NON_AU_RECORD)), job_dir
    ).finish()
    job = crawl.track_corpus_counts(
        feed("wet_records", make_record_rows(8.001, LATER_RECORD)), job_dir
    )
    assert rows(job.finish()) == [
        (datetime.date(2024, 1, 2), 2, 2, 0, 1),
        (datetime.date(2024, 1, 9), 1, 0, 1, 0),
    ]


def test_file_with_old_timestamp_is_counted_once_across_restarts(
    feed, tmp_path, job_dir
):
    def count_records(stream):
        return sum(
            row[1] for row in rows(crawl.track_corpus_counts(stream, job_dir).finish())
        )

    assert count_records(feed("wet_records", make_record_rows(1, EARLY_RECORD))) == 1
    existing_files = set((tmp_path / "in").iterdir())
    stream = feed("wet_records", make_record_rows(1, LATER_RECORD, NON_AU_RECORD))
    for file in set((tmp_path / "in").iterdir()) - existing_files:
        os.utime(file, (time.time() - 30 * 86_400,) * 2)
    assert [count_records(stream), count_records(stream)] == [3, 3]


def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, feed, dictionary, tmp_path
):
    def uses_rocksdb(job_name):
        job = crawl.track_edge_weights(stream, dictionary, f"{tmp_path}/{job_name}")
        job.finish()
        return (
            "rocksdbSstFileSize"
            in job.query.lastProgress.stateOperators[0].customMetrics
        )

    stream = feed("wet_records", make_record_rows(1, EARLY_RECORD))
    assert uses_rocksdb("default")
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        assert not uses_rocksdb("chosen")


def test_archive_stream_ingests_each_file_once(spark, tmp_path, dictionary, job_dir):
    def write_and_ingest(files):
        for name, payload in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(payload)
        job = crawl.track_archive_folder(spark, f"{tmp_path}/in", dictionary, job_dir)
        return dict(rows(job.finish()))

    # Truncate a synthetic archive to simulate corruption.
    first_batch = {
        "a/1.wet": wet([EARLY_RECORD]),
        "a/torn.wet.gz": wet([LATER_RECORD] * 2, packed=True)[:-5],
    }
    assert write_and_ingest(first_batch) == {"alder": 1, "birch": 1}
    with stopped_at_commit(1):
        write_and_ingest({"a/empty.wet": b""})
    second_batch = {"b/2.wet.gz": wet([EARLY_RECORD, LATER_RECORD], packed=True)}
    assert write_and_ingest(second_batch) == {"alder": 2, "birch": 2, "cedar": 1}
    quarantined_rows = rows(spark.read.parquet(f"{job_dir}/quarantine"))
    assert [(path.rpartition("/")[2], *rest) for path, *rest in quarantined_rows] == [
        ("empty.wet", "empty", 1),
        ("torn.wet.gz", "damaged", 0),
    ]


def test_job_with_trigger_interval_is_readable_while_running(feed, job_dir):
    stream = feed("edge_rows", make_edge_lines(1, ("a", "b", 2)))
    job = graph.track_edge_lines(stream, job_dir, every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        assert rows(job.read()) == [("a", "b", 2, 1, 1)]
        feed("edge_rows", make_edge_lines(2, ("b", "a", 6)))
        job.query.processAllAvailable()
        assert rows(job.read()) == [("a", "b", 6, 2, 2)]
    finally:
        job.query.stop()


def test_edge_line_batch_replay_is_idempotent(spark, feed, job_dir):
    stream = feed("edge_rows", make_edge_lines(10, ("b", "a", 4), ("a", "a", 2)))
    with stopped_at_commit(1, after_writing=True):
        graph.track_edge_lines(stream, job_dir).finish()
    stream = feed("edge_rows", make_edge_lines(1, ("a", "b", 8), ("a", "c", 0)))
    assert rows(graph.track_edge_lines(stream, job_dir).finish()) == [
        ("a", "b", 4, 10, 2)
    ]
    rejected_df = spark.read.parquet(f"{job_dir}/quarantine").select(
        "line_no", "reason"
    )
    assert rows(rejected_df) == [(2, "weight_not_positive"), (11, "self_pair")]


def test_distances_update_incrementally_with_new_edges(feed, job_dir, monkeypatch):
    def run(*pairs):
        stream = feed("edge_rows", make_edge_lines(0, *((*pair, 2) for pair in pairs)))
        return dict(
            rows(graph.track_distances(stream, "a", job_dir, max_hops=3).finish())
        )

    assert run("bc", "cd", "de") == {}
    with stopped_at_commit(2):
        run("ab")
    assert run() == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert run("da") == {"a": 0, "b": 1, "c": 2, "d": 1, "e": 2}
    # A batch that shortens no path must not traverse any stored arc.
    monkeypatch.delattr(graph.ArcStore, "send")
    assert run("bd", "ce", "xy", "ab") == {"a": 0, "b": 1, "c": 2, "d": 1, "e": 2}


def test_distance_update_reads_only_affected_buckets(feed, job_dir, monkeypatch):
    def run(*pairs):
        stream = feed("edge_rows", make_edge_lines(0, *((*pair, 2) for pair in pairs)))
        return dict(rows(graph.track_distances(stream, "a", job_dir).finish()))

    def spy_on_send(store, senders):
        messages_df = original_send(store, senders)
        scanned_dirs.update(os.path.dirname(path) for path in messages_df.inputFiles())
        return messages_df

    run("ab", "bc", "cd", *((f"x{n}", f"y{n}") for n in range(40_000)))
    bucket_dirs = set(glob.glob(f"{job_dir}/arcs/changes/*/bucket=*"))
    original_send = graph.ArcStore.send
    scanned_dirs = set()
    monkeypatch.setattr(graph.ArcStore, "send", spy_on_send)
    assert run("ac") == {"a": 0, "b": 1, "c": 1, "d": 2}
    assert (
        len(bucket_dirs) == 16
        and 1 <= sum(f"file://{path}" in scanned_dirs for path in bucket_dirs) <= 2
    )


def test_retried_requests_are_deduplicated(spark, feed, job_dir):
    edges = frame(spark, "src string, dst string", [("a", "b"), ("b", "c")])
    request_1 = (1, day(5), "C", "a")
    request_2 = (2, day(0), "a", "A")
    graph.answer_requests(
        feed("search_requests", [request_1, request_1]), edges, job_dir
    ).finish()
    job = graph.answer_requests(
        feed("search_requests", [request_1, request_2]), edges, job_dir
    )
    responses = rows(job.finish())
    assert responses == [
        (1, day(5), "c", "a", True, 2),
        (2, day(0), "a", "a", False, None),
    ]
