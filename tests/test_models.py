"""Test the fitted models' output rows and their accuracy on held-out data."""

import math
import random
from collections import Counter

import numpy as np

from placeweave.plans import models
from tests import brute_force
from tests.helpers import assert_rows, rows

TABLE_SETS = ("sf0.01", "awkward")


def assert_min_auc(scores_and_labels, min_auc):
    """Assert that ROC AUC is at least ``min_auc``, unless either class has under 20 samples."""
    positives = [score for score, label in scores_and_labels if label is True]
    negatives = [score for score, label in scores_and_labels if label is False]
    if min(len(positives), len(negatives)) >= 20:
        assert brute_force.area_under_curve(positives, negatives) >= min_auc


def test_gravity_model(spark, tables):
    def to_unit_vector(row):
        lat, lng = np.radians([row["lat"], row["lng"]])
        return np.array(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        )

    valid_places = {
        name: row
        for name, row in tables.places.items()
        if None not in (row["lat"], row["lng"], row["population"])
        if row["population"] > 0 and abs(row["lat"]) <= 90 and abs(row["lng"]) <= 180
    }
    edges, design_matrix = [], []
    for (src, dst), weight in tables.place_edges.items():
        if src in valid_places and dst in valid_places:
            a = to_unit_vector(valid_places[src])
            b = to_unit_vector(valid_places[dst])
            distance_km = 6371 * math.atan2(np.linalg.norm(np.cross(a, b)), a @ b)
            population_product = (
                valid_places[src]["population"] * valid_places[dst]["population"]
            )
            edges.append((src, dst, weight, distance_km))
            design_matrix.append(
                (1, math.log(population_product), math.log1p(distance_km))
            )
    design_matrix = np.reshape(design_matrix, (-1, 3))
    fitted = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log([edge[2] for edge in edges]))[0]
    )
    expected = [(*edge, value, edge[2] / value) for edge, value in zip(edges, fitted)]
    assert_rows(models.gravity_model(spark, tables.path), expected)


def test_population_imputation_outperforms_mean_baseline(spark, tables):
    result = rows(models.impute_population(spark, tables.path))
    assert [node for node, *_ in result] == sorted(tables.place_graph)
    for node, split, population, estimate in result:
        assert population == tables.places.get(node, {}).get("population")
        expected_split = "train" if len(node) % 4 else "test"
        assert split == (expected_split if (population or 0) > 0 else "unknown")
        assert 0 < estimate < math.inf
    held_out = np.log([row[2:] for row in result if row[1] == "test"])
    if len(held_out) >= 50:
        train_mean = np.mean(np.log([row[2] for row in result if row[1] == "train"]))
        actual, estimated = held_out.T
        assert np.linalg.norm(actual - estimated) <= 0.8 * np.linalg.norm(
            actual - train_mean
        )


def test_recurrence_forecast_outperforms_constant_baseline(spark, tables):
    latest_date = max((row["export_date"] for row in tables.valid_rows), default=None)
    earlier_pairs = {
        row["pair"] for row in tables.valid_rows if row["export_date"] != latest_date
    }
    latest_pairs = {
        row["pair"] for row in tables.valid_rows if row["export_date"] == latest_date
    }
    result = rows(models.edge_recurrence_forecast(spark, tables.path))
    assert [(a, b, recurred) for a, b, _, recurred in result] == sorted(
        (*p, p in latest_pairs) for p in earlier_pairs
    )
    assert all(0 <= row[2] <= 1 for row in result)
    if len(result) >= 1000:
        forecast, outcome = np.array([row[2:] for row in result]).T
        assert np.mean((forecast - outcome) ** 2) <= 0.9 * outcome.var()


def test_adjacent_places_have_similar_embeddings(spark, tables):
    graph = tables.place_graph
    vectors = {
        node: np.array(v)
        for node, v in rows(models.place_embeddings(spark, tables.path))
    }
    assert vectors.keys() == graph.keys()
    assert all(len(v) == 16 and math.isclose(v @ v, 1) for v in vectors.values())
    rng, nodes = random.Random(0), sorted(graph)
    sampled_pairs = [rng.sample(nodes, 2) for _ in range(20_000 if nodes else 0)]
    similarities = [(vectors[a] @ vectors[b], True) for a, b in tables.place_edges]
    similarities += [
        (vectors[a] @ vectors[b], False) for a, b in sampled_pairs if b not in graph[a]
    ]
    assert_min_auc(similarities, 0.9)


def test_sense_classifier(spark, tables):
    held_out = [row for row in tables["mention_labels"] if row["fold"] == "test"]
    result = rows(models.mention_sense_classifier(spark, tables.path))
    assert [row[:3] for row in result] == [tuple(row.values())[:3] for row in held_out]
    assert all(0 <= row[3] <= 1 for row in result)
    assert len({row[1:] for row in result}) == len({row[1:3] for row in result})
    assert_min_auc(
        [(row[3], label["is_place"]) for row, label in zip(result, held_out)], 0.85
    )


def test_discover_place_names(spark, tables):
    doc_frequencies = Counter(
        token for page in tables.pages for token in set(brute_force.tokens(page))
    )
    cities = tables.names()
    places = tables.names("places")
    expected = [
        (token, n, token in places)
        for token, n in sorted(doc_frequencies.items())
        if n >= 2 and token.isalpha() and token not in cities
    ]
    result = rows(models.discover_place_names(spark, tables.path))
    assert [
        (token, n, is_known_place) for token, n, _, is_known_place in result
    ] == expected
    assert all(0 <= row[2] <= 1 for row in result)
    assert_min_auc([row[2:] for row in result], 0.9)
