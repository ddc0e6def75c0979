"""Tests for incremental releases of a changing crawl. Pages and corrupt input are synthetic."""

import datetime
from pathlib import Path

import pytest

from placeweave.jobs import graph_export, releases
from placeweave.sources.graph_files import read_adjacency, read_edges
from placeweave.sources.publication import VersionedOutput
from tests.helpers import rows
from tests.made_up import record, wet

FIRST = datetime.date(2024, 1, 1)
SECOND = datetime.date(2024, 1, 8)
SHARED, OWN, LATE = (
    record("http://a.au/", text) for text in ("Ash Elm", "Ash Fir", "Elm Fir")
)


@pytest.fixture
def crawl(tmp_path) -> Path:
    (tmp_path / "cities.csv").write_text("Ash,1\nElm,1\nFir,1\n")
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.wet.gz").write_bytes(wet([SHARED, OWN], packed=True))
    (tmp_path / "crawl/b [1]%.wet").write_bytes(wet([SHARED]))
    return tmp_path / "crawl"


@pytest.fixture
def release(spark, tmp_path, crawl, monkeypatch):
    """Provide a function that runs the job for a date and lists scanned files by first letter."""

    def run_release(date: datetime.date, **options) -> list[str]:
        scanned = []

        def scan_archives_spy(spark, paths, *args, **kwargs):
            scanned.extend(Path(path).name[0] for path in paths)
            return graph_export.scan_archives(spark, paths, *args, **kwargs)

        monkeypatch.setattr(releases, "scan_archives", scan_archives_spy)
        paths = f"{tmp_path}/cities.csv", str(crawl), f"{tmp_path}/out"
        releases.run_release_job(spark, *paths, date, **options)
        return sorted(scanned)

    return run_release


def test_only_changed_files_are_read_and_failed_run_publishes_nothing(
    spark, tmp_path, crawl, release
):
    output_dir = f"{tmp_path}/out"
    assert release(FIRST, files_per_load=1) == ["a", "b"]
    (crawl / "a.wet.gz").write_bytes(wet([SHARED, OWN], packed=True)[:-3])
    (crawl / "c.wet").write_bytes(wet([LATE]))
    (crawl / "d.wet").touch()
    assert release(FIRST) == []

    with pytest.MonkeyPatch.context() as patch, pytest.raises(NameError):
        patch.delattr(graph_export, "write_adjacency")
        release(SECOND)
    assert rows(read_edges(spark, f"{output_dir}/edges").select("dst")) == [
        ("elm",),
        ("fir",),
    ]
    assert rows(read_adjacency(spark, f"{output_dir}/adjacency")) == [
        ("ash", ["elm", "fir"])
    ]

    assert release(SECOND) == []
    assert rows(read_adjacency(spark, f"{output_dir}/adjacency")) == [
        ("ash", ["elm"]),
        ("elm", ["fir"]),
    ]
    quarantined = rows(
        spark.read.parquet(f"{VersionedOutput(spark, output_dir).folder()}/quarantine")
    )
    assert [(Path(path).name, reason) for path, reason in quarantined] == [
        ("a.wet.gz", "damaged"),
        ("d.wet", "empty"),
    ]

    (tmp_path / "cities.csv").write_text("Elm,1\nFir,1\n")
    assert release(SECOND) == ["a", "b", "c"]
    with pytest.raises(ValueError, match="moved on"):
        release(FIRST)
    assert rows(releases.read_released_edges(spark, output_dir)) == [
        (FIRST, "ash", "elm", 2),
        (FIRST, "ash", "fir", 2),
        (SECOND, "elm", "fir", 2),
    ]


def test_only_first_concurrent_writer_to_commit_publishes(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.publishing(writer="slow"):
        with output.publishing(writer="quick"):
            assert output.current() is None
    assert [version.facts for version in output.versions()] == [{"writer": "quick"}]
    assert output.current(writer="quick") and not output.current(writer="slow")


def test_small_files_are_packed_into_fewer_tasks(spark, tmp_path, crawl, release):
    for i in range(400):
        (crawl / f"n{i}.wet").write_bytes(wet([record(f"http://a.au/{i}", "Elm Fir")]))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        assert len(release(FIRST)) == 402
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < 400
    assert (FIRST, "elm", "fir", 800) in rows(
        releases.read_released_edges(spark, f"{tmp_path}/out")
    )
