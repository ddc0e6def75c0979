"""Tests that stored tables stay consistent under job failures, reruns and out-of-order input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from placeweave.jobs.updates import AccumulatedGraph, RecrawledGraph, StoredGazetteer
from placeweave.operators.dictionary import Dictionary
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.sources.keyed_table import KeyedTable
from placeweave.sources.tables import SCHEMAS
from tests.helpers import frame, rows, stopped_at_commit
from tests.made_up import day, record

COUNTS_SCHEMA = "key string, n bigint, note string"


def test_commits_merge_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], {"n": F.sum("n")}, "n > 0", 2
    )
    assert rows(table.read()) == []
    table.commit(frame(spark, COUNTS_SCHEMA, [("a", 1, "old"), ("b", 1, "old")]))
    table.commit(frame(spark, COUNTS_SCHEMA, [("a", 2, None), ("b", -1, "gone")]))
    assert rows(table.read()) == [("a", 3, None)]
    assert len(list((tmp_path / "snapshots").iterdir())) == 1
    table.commit(frame(spark, COUNTS_SCHEMA, [("a", 100, "replayed")]), version=1)
    table.commit(frame(spark, COUNTS_SCHEMA, [("a", 4, "new"), ("b", 1, "back")]))
    assert rows(table.read()) == [("a", 7, "new"), ("b", 1, "back")]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.commit(frame(spark, COUNTS_SCHEMA, [("a", 1, "old")]))
    failing_df = spark.range(4).selectExpr(
        "'a' AS key", "1 / (id - 3) AS n", "'new' AS note"
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df, label="second")
    assert (rows(table.read()), table.has_label("second")) == ([("a", 1, "old")], False)


def test_gazetteer_upsert_is_idempotent(spark, tmp_path):
    gazetteer = StoredGazetteer(spark, str(tmp_path))
    places = frame(
        spark,
        SCHEMAS["places"],
        [(i, city, 1.0, *[None] * 7) for i, city in enumerate("AB")],
    )
    corrections = frame(
        spark,
        "line_no long, line string",
        enumerate(["b,2,,,,,,,", "C,3,,,,,,,", "bad"]),
    )
    changes = []
    for _ in range(2):
        gazetteer.seed(places)
        changes.append([row[-1] for row in rows(gazetteer.upsert(corrections))])
        assert rows(gazetteer.read().select("city", "lat")) == [
            ("a", 1),
            ("b", 2),
            ("c", 3),
        ]
    assert changes == [
        ["kept", "replaced", "inserted"],
        ["kept", "replaced", "replaced"],
    ]
    assert set(rows(spark.read.parquet(f"{tmp_path}/quarantine").select("line"))) == {
        ("bad",)
    }


def test_each_crawl_is_merged_once(spark, tmp_path):
    def make_crawl(*doc_keys):
        return frame(
            spark,
            "doc_key binary, entities array<string>",
            [(k, ["a", "b"]) for k in doc_keys],
        )

    graph = AccumulatedGraph(spark, str(tmp_path))
    graph.seed(frame(spark, EDGE_FIELDS, [("a", "b", 5), ("b", "c", 3)]))
    crawls = [make_crawl(b"1", b"2"), make_crawl(b"3"), make_crawl(b"2", b"1")]
    assert [graph.merge(entity_sets) for entity_sets in crawls] == [True, True, False]
    assert rows(graph.read()) == [("a", "b", 5, 6, 11), ("b", "c", 3, 0, 3)]


def test_recrawls_retract_edges_from_superseded_captures(spark, tmp_path):
    def make_captures(*pages):
        data = [
            (
                record_no,
                "file",
                day(0),
                record(f"http://x.au/{path}", text, date and f"{date}T00:00:00Z"),
            )
            for record_no, path, date, text in pages
        ]
        return frame(spark, SCHEMAS["wet_records"], data)

    names = frame(spark, "entity string", [("alder",), ("birch",), ("cedar",)])
    graph = RecrawledGraph(spark, str(tmp_path), Dictionary(names))
    first_batch = make_captures(
        (1, "p", "2024-01-05", "Alder Birch"), (2, "q", None, "Alder Cedar")
    )
    second_batch = make_captures(
        (0, "p", "2024-01-06", "Birch Cedar"), (3, "q", None, "nothing now")
    )
    graph.load(first_batch)
    assert rows(graph.edges()) == [("alder", "birch", 2), ("alder", "cedar", 2)]
    with stopped_at_commit(2):
        graph.load(second_batch)
    graph.load(first_batch)
    assert rows(graph.edges()) == [("birch", "cedar", 2)]
    assert rows(graph.captures().select("record_no")) == [(0,), (3,)]
