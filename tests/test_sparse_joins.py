"""Tests for joins where the lookup table is too large to broadcast but its Bloom filter fits."""

import pytest

from placeweave.operators.dictionary import Dictionary
from placeweave.operators.joins import Lookup
from placeweave.workspace import BROADCAST_BYTES, settings
from tests.helpers import get_physical_plan, rows


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(
        spark, {BROADCAST_BYTES: 3000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def marks(spark):
    return Lookup(
        spark.range(0, 5000, 25, 2).selectExpr("nullif(id, 50) AS key", "-id AS mark"),
        "key",
    )


@pytest.fixture
def texts(spark):
    return spark.range(0, 6000, 1, 2).selectExpr(
        "int(nullif(id % 5000, 7)) key", "string(id) text"
    )


def test_sparse_join_matches_plain_join_for_each_join_type(marks, texts):
    assert not marks.is_small
    for how in ("inner", "left_semi", "left", "left_anti"):
        assert rows(marks.join_sparse(texts, how)) == rows(
            texts.join(marks.frame, "key", how)
        )


def test_most_unmatched_rows_skip_the_shuffle(marks, texts):
    candidates, unmatched = marks.sift(texts)
    assert "hashpartitioning(key" not in get_physical_plan(unmatched)
    assert unmatched.count() == 6000 - candidates.count() > 5500


def test_bloom_filter_is_skipped_when_it_would_saturate(spark, marks, texts):
    with settings(spark, {BROADCAST_BYTES: 200}):
        assert marks.sift(texts) == (texts, None)


def test_large_dictionary_keeps_exactly_the_matching_tokens(spark):
    names, tokens = (
        spark.range(0, 900, step, 2).selectExpr("'w' || id AS entity")
        for step in (3, 1)
    )
    assert rows(Dictionary(names).keep(tokens)) == rows(names)
