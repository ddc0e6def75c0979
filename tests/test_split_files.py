"""Tests that split reads of large files match whole-file reads. All corrupt input is synthetic."""

import csv
import gzip
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from placeweave.jobs.graph_export import publish_crawl_graph, read_exported_edges
from placeweave.sources.boundaries import read_boundary_files
from placeweave.sources.graph_files import read_edges
from placeweave.workspace import settings
from tests import brute_force
from tests.helpers import assert_rows, rows
from tests.made_up import record, wet


@pytest.fixture(autouse=True)
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        yield


def test_quoted_multiline_fields_are_preserved_across_splits(spark, tmp_path):
    rng = random.Random(0)

    def make_random_name() -> str:
        return "n" + "".join(
            rng.choices(['"', '""', ",", "\n", "\r\n", "\n\n", "é", " "], k=3)
        )

    plain_pairs = [(f"a{i}", f"b{i}") for i in range(300)]
    # Include a field that spans several splits and whose content looks like CSV rows.
    mixed_pairs = (
        [(make_random_name(), make_random_name()) for _ in range(150)]
        + [("x,y,1\n" * 600, "z")]
        + plain_pairs
    )
    expected = []
    for stem, pairs, line_end in (
        ("a", mixed_pairs, "\n"),
        ("b", plain_pairs, "\r"),
        ("c", mixed_pairs[::-1], "\r\n"),
    ):
        file_rows = [(*pair, len(expected) + i) for i, pair in enumerate(pairs)]
        with open(tmp_path / f"{stem}.csv", "w", newline="") as stream:
            csv.writer(stream, lineterminator=line_end).writerows(file_rows)
        expected += file_rows
    actual = read_edges(spark, str(tmp_path)).orderBy("line_order").collect()
    assert [row[:3] for row in actual] == expected
    assert len({row.line_order.file_block_start for row in actual}) > 5


def test_stray_and_unclosed_quotes_do_not_corrupt_other_rows(spark, tmp_path):
    trailing_rows = [("p", "q", n) for n in range(300)]
    text = '5" nail,b,1\n\n"two\nlines",6" bolt,2\n"never closed,c,3\n'
    (tmp_path / "week=7").mkdir()
    (tmp_path / "week=7/edges.csv").write_text(
        text + "".join(f"p,q,{n}\n" for *_, n in trailing_rows)
    )
    expected = [
        ('5" nail', "b", 1),
        ("two\nlines", '6" bolt', 2),
        ("never closed,c,3", None, None),
    ]
    actual = read_edges(spark, str(tmp_path), by="week int").drop("line_order")
    assert_rows(actual, [(*row, 7) for row in expected + trailing_rows])


def write_test_archives(directory: Path, strict: bool = False) -> list[tuple]:
    """Write valid, nested and corrupt gzip archives, and return the expected rows."""
    contents = [
        record(f"http://a.au/{i}", random.Random(i).randbytes(99).hex())
        for i in range(25)
    ]
    members = wet(contents, packed=True)
    payloads = {
        "per record é%.gz": members,
        "one member.gz": gzip.compress(wet(contents[:12])),
        "members inside a member.gz": gzip.compress(members[:2500], 0) + members,
        "torn.gz": members[:2500],
        "flipped.gz": members[:1500] + bytes([members[1500] ^ 1]) + members[1501:],
        "small.gz": wet(contents[:1], packed=True),
    }
    expected = []
    for name, payload in payloads.items():
        (directory / name).write_bytes(payload)
        text = brute_force.decode_file(name, payload)
        chunks = (
            brute_force.split_warc_records(text)
            if strict
            else brute_force.split_chunks(text)
        )
        expected += (
            [(name, chunk, None) for chunk in chunks]
            if text
            else [(name, None, "damaged")]
        )
    return expected


def test_graph_job_splits_large_archive_and_rejects_truncated_archive(spark, tmp_path):
    bodies = [f"Alder {random.Random(i).randbytes(99).hex()} Elm" for i in range(12)]
    members = wet(
        [record(f"http://a.au/{i}", body) for i, body in enumerate(bodies)], packed=True
    )
    (tmp_path / "cities.csv").write_text("Alder,1\nElm,2\n")
    paths = [f"{tmp_path}/{name}" for name in ("cities.csv", "crawl.gz", "out")]
    (tmp_path / "crawl.gz").write_bytes(members)
    graph = publish_crawl_graph(spark, *paths)
    assert (graph.facts["n_records"], graph.facts["n_kept"]) == (13, 12)
    assert rows(read_exported_edges(spark, graph.folder)) == [("alder", "elm", 24)]
    (tmp_path / "crawl.gz").write_bytes(members[:-9])
    with pytest.raises(OSError, match="crawl.gz is not an intact"):
        publish_crawl_graph(spark, *paths)


def feature(number: int) -> dict:
    ring = [[number, 0.0], [number + 1, 0.5], [number, 1.0], [number, 0.0]]
    remark = '{"}} \\ {{' * (300 if number == 7 else 1)
    geometry = {"type": "Polygon", "coordinates": [ring]}
    return {
        "type": "Feature",
        "id": number,
        "properties": {"remark": remark},
        "geometry": geometry,
    }


@pytest.mark.parametrize("strict", [False, True])
def test_geojson_features_are_parsed_across_splits(spark, tmp_path, strict):
    input_features = [
        *map(feature, range(9)),
        None,
        7,
        feature(9),
        [feature(0)] * 2,
        feature(10),
        {},
    ]
    large_collection = {
        "crs": {"type": "name"},
        "features": input_features,
        "type": "FeatureCollection",
    }
    collection_json = json.dumps(
        {"type": "FeatureCollection", "features": input_features[:7]}
    )
    feature_json = json.dumps(feature(1))
    file_contents = {
        "one line": json.dumps(large_collection, separators=(",", ":")),
        "series": f"﻿ {json.dumps(large_collection, indent=1)}{feature_json}\n{collection_json}\n{json.dumps(feature(7))}",
        "single": feature_json,
        "cut": collection_json[:-2],
        "no comma": collection_json.replace("}}, {", "}} {", 1),
        "bad feature": collection_json.replace("0.5", "0.5.", 1),
        "two for one key": feature_json.replace(
            '"geometry"', '"a": {}, {}, {}, "geometry"'
        ),
        "comma": f"{collection_json}, {feature_json}",
        "preamble": f"x {collection_json}",
        "last brace": collection_json + "{",
        "other": collection_json.replace("FeatureCollection", "Topology"),
        "blank": " \n",
    }
    expected, expected_rejected = [], []
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
        features = brute_force.parse_geojson_features(text, strict)
        expected_rejected += [name] * (features is None)
        for feature_no, item in enumerate(features or []):
            item = item if isinstance(item, dict) and item else None
            expected.append(
                (
                    name,
                    feature_no,
                    item and item["id"],
                    item and [item["geometry"]["coordinates"]],
                )
            )
    files = read_boundary_files(spark, str(tmp_path), strict)
    name = F.url_decode(F.substring_index("file_path", "/", -1))
    assert_rows(files.features.select(name, "feature_no", "id", "polygons"), expected)
    assert_rows(files.rejected.select(name), zip(expected_rejected))
    assert len(expected_rejected) == 9 + 2 * strict
