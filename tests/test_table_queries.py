"""Check the remaining table queries against Python reference results or stated error bounds."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

from placeweave.plans import cooccurrence, crawl, maintenance, maps
from tests import brute_force
from tests.helpers import assert_rows, rows

TABLE_SETS = ("sf0.01", "awkward")


def test_phrase_edges_use_leftmost_longest_match(spark, tables):
    names = {
        tuple(brute_force.tokens(row["city"] or "")) for row in tables["cities"]
    } - {()}
    lengths = sorted({len(name) for name in names}, reverse=True)
    counts = Counter()
    for page in tables.pages:
        tokens, i, matches = tuple(brute_force.tokens(page)), 0, set()
        while i < len(tokens):
            name = next(
                (tokens[i : i + n] for n in lengths if tokens[i : i + n] in names), ()
            )
            matches.add(" ".join(name))
            i += len(name) or 1
        counts.update(combinations(sorted(matches - {""}), 2))
    expected = [(*pair, 2 * count) for pair, count in counts.items()]
    assert_rows(cooccurrence.phrase_cooccurrence_edges(spark, tables.path), expected)


def test_sampled_weights_are_within_tolerance(spark, tables):
    sampled = {
        (a, b): w
        for a, b, w in rows(cooccurrence.sampled_edge_weights(spark, tables.path))
    }
    assert all(
        w % 20 == 0 and 0 < w <= 10 * tables.city_edges[pair]
        for pair, w in sampled.items()
    )
    within_tolerance = [
        abs(sampled.get(pair, 0) - weight) <= 24 * math.sqrt(weight / 2)
        for pair, weight in tables.city_edges.items()
        if weight >= 200
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_city_audience_estimates(spark, tables):
    names, hosts = tables.names(), defaultdict(list)
    for page in tables.pages:
        for city in names.intersection(brute_force.tokens(page)):
            hosts[city].append(brute_force.host(page))
    result = rows(crawl.approx_city_audience(spark, tables.path))
    assert [city for city, *_ in result] == sorted(hosts)
    for city, *estimates in result:
        for estimate, exact in zip(
            estimates, (len(hosts[city]), len(set(hosts[city])))
        ):
            assert estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_weight_quantiles_are_within_rank_tolerance(spark, tables):
    weights = sorted(tables.place_edges.values())
    result = rows(maps.approx_weight_quantiles(spark, tables.path))
    assert [permille for permille, *_ in result] == list(
        maps.WEIGHT_PERMILLES if weights else []
    )
    for permille, estimate, n in result:
        rank = permille / 1000 * n
        tolerance = 0.0005 * n + 1
        assert n == len(weights)
        assert (
            estimate
            in weights[max(math.ceil(rank - tolerance) - 1, 0) : int(rank + tolerance)]
        )


def test_archive_ledger(spark, tables):
    expected = []
    for path, row in tables.latest_files.items():
        text = brute_force.decode_file(path, row["payload"])
        if text is None:
            status = {None: "missing", b"": "empty"}.get(row["payload"], "damaged")
        else:
            status = "loaded" if text.startswith("WARC/1.0") else "not_wet"
        chunks = [
            chunk
            for chunk in brute_force.split_chunks(text)
            if chunk and status == "loaded"
        ]
        kept_count = sum(map(brute_force.is_kept, chunks))
        expected.append((path, row["delivered_at"], status, len(chunks), kept_count))
    assert_rows(crawl.resumable_archive_ingest(spark, tables.path), expected)


def test_gazetteer_upsert(spark, tables):
    expected = {
        name: (row["lat"], row["lng"], row["admin"], row["population"], "kept")
        for name, row in tables.places.items()
    }
    for line in tables["gazetteer_lines"]:
        row = brute_force.parse_gazetteer_line(line["line_bytes"])
        if row and row[0] is not None:
            change_type = "replaced" if row[0] in tables.places else "inserted"
            expected[row[0]] = (row[1], row[2], row[5], row[7], change_type)
    result = maintenance.gazetteer_upsert(spark, tables.path)
    assert_rows(result, [(name, *values) for name, values in expected.items()])


def test_places_in_boundaries(spark, tables):
    def ring_contains(ring, x, y):
        winding_number = 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if min(y1, y2) <= y < max(y1, y2):
                winding_number += math.copysign(
                    1, (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
                )
        return winding_number != 0

    polygons = []
    for file in tables["boundary_files"]:
        if file["file_name"] == "states.json":
            for feature in json.loads(file["geojson"])["features"]:
                geometry = feature["geometry"] or {}
                coordinates = geometry.get("coordinates")
                parts_by_type = {"Polygon": [coordinates], "MultiPolygon": coordinates}
                name = feature["properties"]["STATE_NAME"]
                polygons += [
                    (name, rings)
                    for rings in parts_by_type.get(geometry.get("type"), [])
                ]

    def find_state(x, y):
        for name, (shell, *holes) in polygons if None not in (x, y) else ():
            if ring_contains(shell, x, y) and not any(
                ring_contains(hole, x, y) for hole in holes
            ):
                return name
        return None

    expected = []
    for row in tables["places"]:
        state = find_state(row["lng"], row["lat"])
        matches_admin = state is not None and state == row["admin"]
        expected.append(
            (row["line_no"], row["city"], row["admin"], state, matches_admin)
        )
    assert_rows(maps.places_in_boundaries(spark, tables.path), expected)
