"""Test intermediate table storage and overwrite protection."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from placeweave import workspace
from placeweave.graph.arcs import laid_out
from placeweave.graph.components import component_labels
from placeweave.graph.routes import propagate_min_labels
from tests.helpers import get_physical_plan, get_unreleased_tables, rows


def test_intermediate_tables_use_session_checkpoint_dir(spark):
    table = workspace.write_table(spark.range(5), top=F.max("id"))
    assert (table.rows, table.metrics["top"]) == (5, 4)
    checkpoint_dir = (
        spark.conf.get(workspace.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in table.frame.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    for row_count in (1, 2):
        assert (
            workspace.write_table(spark.range(row_count), str(tmp_path)).frame.count()
            == row_count
        )
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            workspace.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_only_scratch_tables_are_tracked_and_released(spark, tmp_path):
    with workspace.scratch_tables() as outer:
        first = workspace.write_table(spark.range(1))
        with workspace.scratch_tables() as inner:
            second = workspace.write_table(spark.range(2))
            persistent = workspace.write_table(spark.range(3), str(tmp_path))
    result = workspace.write_table(first.frame.union(second.frame))
    assert ([table.rows for table in outer], [table.rows for table in inner]) == (
        [1, 2],
        [2],
    )
    tables = (first, second, persistent, result)
    table_dirs = [
        Path(urlparse(table.frame.inputFiles()[0]).path).parent for table in tables
    ]
    for table in (*outer, *inner, persistent):
        table.release()
    assert [table_dir.exists() for table_dir in table_dirs] == [
        False,
        False,
        True,
        True,
    ]
    assert rows(result.frame) == [(0,), (0,), (1,)]


def test_pointer_jumping_retains_only_final_iteration(spark):
    with workspace.scratch_tables() as iteration_tables:
        labels = component_labels(
            spark.range(0, 50, 1, 2).selectExpr("id AS src", "id + 1 AS dst")
        )
    assert (
        len(iteration_tables) > 2 and len(get_unreleased_tables(iteration_tables)) == 1
    )
    assert rows(labels) == [(node, 0) for node in range(51)]


def test_label_propagation_tolerates_cache_loss_and_truncates_lineage(spark):
    chain_edges = spark.range(9).selectExpr("id AS src", "id + 1 AS dst")
    with laid_out(chain_edges) as arcs:
        seeds = (
            arcs.origin(0)
            .selectExpr("node", "0 AS hops", "true AS active")
            .checkpoint()
        )
        spark.catalog.clearCache()
        distances = propagate_min_labels(arcs, seeds, hops="hops + 1")
    assert rows(distances) == [(node, node) for node in range(10)]
    assert "Join" not in get_physical_plan(distances)
