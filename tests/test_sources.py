"""Edge-case tests for file readers and writers. All corrupt bytes and text are synthetic."""

import csv
import gzip
import io
import json
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from placeweave.operators.edges import get_latest_edges
from placeweave.operators.gazetteer import build_gazetteer_lookup
from placeweave.sources import boundaries, gazetteers, graph_files
from placeweave.workspace import settings
from tests.helpers import frame, rows
from tests.made_up import EDGE_CASE_NAMES, record

EMBEDDED_MARKER_RECORD = record("http://a.au/", "says WARC/1.0\r\nin passing")
CONTENTS = [record(f"http://a.au/{n}", "text é " * n) for n in range(1, 40)]


@pytest.fixture
def tiny_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        yield


def test_read_entity_names(spark, tmp_path):
    data = b' Alder\t,1\nNoComma\nName,,\nLate,,x\n ,1\nBad\xff,1\r\n"Two, Parts",1\nALDER,2'
    (tmp_path / "cities.csv").write_bytes(data)
    names = [
        name for (name,) in rows(gazetteers.read_entity_names(spark, str(tmp_path)))
    ]
    assert names == ['"two', "alder", "bad\N{REPLACEMENT CHARACTER}", "late"]


def test_deduplication_keeps_last_line_across_splits_and_files(
    spark, tmp_path, tiny_splits
):
    for name, start in (("a.csv", 0), ("b.csv", 300)):
        (tmp_path / f"places-{name}").write_text(
            "".join(f"Alder,1,2,,,,,{999 - i},\n" for i in range(start, start + 300))
        )
        (tmp_path / f"edges-{name}").write_text(
            "".join(f"b,a,{999 - i}\n" for i in range(start, start + 300))
        )
    places = build_gazetteer_lookup(
        gazetteers.read_gazetteer(spark, f"{tmp_path}/places-*"), "line_order"
    )
    assert rows(places.select("city", "population", "n_rows")) == [("alder", 400, 600)]
    edges = graph_files.read_edges(spark, f"{tmp_path}/edges-*")
    assert rows(get_latest_edges(edges, order="line_order")) == [("a", "b", 400)]


def test_gazetteer_fields_round_trip_through_csv_quoting(spark):
    texts = [
        "".join(chars) for n in range(1, 5) for chars in product('a", \\#', repeat=n)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (text, 1, 2, text, "", text, text, "", 4) for text in texts
    )
    lines = frame(
        spark, "line_no long, line string", enumerate(buffer.getvalue().splitlines())
    )
    valid_df, _ = gazetteers.parse_gazetteer(lines)
    assert rows(valid_df) == [
        (i, x, 1, 2, x, None, x, x, None, 4) for i, x in enumerate(texts)
    ]


@pytest.mark.parametrize("breaks", [[], ["two\nlines", "one\rreturn", "both\r\nkinds"]])
def test_edge_files_round_trip_arbitrary_names(spark, tmp_path, breaks):
    names = [*breaks, *EDGE_CASE_NAMES, None]
    edges = frame(
        spark,
        graph_files.EDGE_FIELDS,
        [(src, dst, 2) for src in names for dst in names],
    )
    graph_files.write_edges(edges, f"{tmp_path}/edges")
    actual = graph_files.read_edges(spark, f"{tmp_path}/edges")
    assert rows(actual.drop("line_order")) == rows(edges)


def test_write_adjacency_rejects_names_with_whitespace(spark, tmp_path):
    adjacency = frame(
        spark, "node string, neighbors array<string>", [("a", ["red gum"])]
    )
    with pytest.raises(PySparkException, match="red gum"):
        graph_files.write_adjacency(adjacency, f"{tmp_path}/lists")


def test_boundary_file_requires_single_collection_but_allows_malformed_features(
    spark, tmp_path
):
    ring = [[0.0, 0.0], [1.0, 0.5], [0.0, 0.0]]
    geometry = {"type": "Polygon", "coordinates": [ring]}
    features = [
        {"id": 1, "properties": [], "geometry": geometry},
        7,
        {"properties": {"a": 2}, "geometry": 3},
    ]
    collection = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=1
    )
    file_contents = {
        "odd": f"\ufeff\n{collection}\n",
        "array": f"[{collection}, {collection}]",
        "array-of-one": f"[{collection}]",
        "quoted": json.dumps(collection),
        "cut-sequel": f'{collection} {{"type":',
        "comma": f"{collection}, {collection}",
        "bracket": f"{collection}]",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    expected = [
        (0, 1, None, "Polygon", [[ring]]),
        (1, None, None, None, None),
        (2, None, [("a", "2")], None, None),
    ]
    assert (
        rows(boundaries.read_boundaries(spark, str(tmp_path)).drop("file_path"))
        == expected
    )
    geojson_df = frame(spark, "file_name string, geojson string", file_contents.items())
    assert rows(boundaries.parse_boundaries(geojson_df).drop("file_name")) == expected
    rejected = rows(
        boundaries.read_boundary_files(spark, str(tmp_path), strict=True).rejected
    )
    assert [Path(path).name for path, _ in rejected] == sorted(
        file_contents.keys() - {"odd"}
    )
