"""Tests for name suggestions against a brute-force, all-pairs edit distance reference."""

import random
from collections import Counter

from placeweave.operators.spelling import suggest_names
from placeweave.plans.searches import correct_request_names
from tests.helpers import assert_rows, frame

TABLE_SETS = ("awkward", "empty")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def nearest(typed_name: str, known_names: set[str]) -> tuple:
    candidates = sorted(
        (dist, name)
        for name in known_names
        if (dist := edit_distance(typed_name, name)) <= 2
    )
    n_edits, name = candidates[0] if candidates else (None, None)
    return name, n_edits, sum(dist == n_edits for dist, _ in candidates)


def normalise_names(names) -> set[str]:
    return {(name or "").lower().strip(" \t\n\v\f\r") for name in names} - {""}


def test_correct_request_names(spark, tables):
    known_names = normalise_names(
        row["city"] for row in tables["cities"] + tables["places"]
    )
    unknown_counts = Counter(
        name
        for pair in tables.requests.values()
        for name in normalise_names(pair) - known_names
    )
    expected = [
        (name, count, *nearest(name, known_names))
        for name, count in unknown_counts.items()
    ]
    assert_rows(correct_request_names(spark, tables.path), expected)


def test_suggestions_handle_edits_at_any_position_in_short_and_long_names(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "é", "\U0001f600"]

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    known_names = {"".join(rng.choices(alphabet, k=1 + i % 24)) for i in range(60)}
    typed_names = {add_typos(name) for name in sorted(known_names) * 3}
    result = suggest_names(
        frame(spark, "typed_name string", zip(typed_names)),
        frame(spark, "name string", zip(known_names)),
    )
    assert_rows(
        result,
        [(name, *nearest(name, known_names)) for name in typed_names - known_names],
    )
