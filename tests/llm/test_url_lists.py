"""Tests for point-in-time URL filtering against a change log replay. Hosts and entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from placeweave.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.helpers import assert_rows, frame, rows
from tests.llm.corpora import with_conflicting_columns

ENTRY_SCHEMA = "pattern string, listed_at timestamp, action string, category string, expires_at timestamp"
CAPTURE_SCHEMA = "number long, url string, fetched_at timestamp"


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def replayed(
    url: str, fetched_at: datetime, entries: list[tuple]
) -> tuple[bool, str | None]:
    latest_by_pattern = {}
    for entry in sorted(
        entries, key=lambda e: (e[1], ACTIONS.index(e[2]), e[4] or day(999))
    ):
        if entry[1] <= fetched_at:
            latest_by_pattern[entry[0]] = entry
    parsed_url = urlsplit(url)
    matches = [(0, 0, False, None)]
    for pattern, _, action, _, expires_at in latest_by_pattern.values():
        host, slash, path = pattern.partition("/")
        is_match = f".{parsed_url.hostname}".endswith(f".{host}")
        is_match &= f"{parsed_url.path}/".startswith(f"{slash}{path}/")
        if (
            is_match
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            matches.append((len(host), len(path), action == "block", pattern))
    return max(matches)[2:]


def test_classification_matches_replay_of_random_log_with_host_skew(spark, as_if_huge):
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + ["a.hot.example", "b.a.hot.example", "shot.example"]
    paths = ["", "", "/x", "/xy", "/x/y"]
    entries, captures = [], []
    for _ in range(150):
        start_day = rng.randrange(60)
        expires_at = rng.choice([None, day(start_day + rng.randrange(6))])
        pattern = rng.choice(hosts) + rng.choice(paths)
        entries.append(
            (pattern, day(start_day), rng.choice(ACTIONS), "spam", expires_at)
        )
    for n in range(600):
        url = f"https://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '/', '/z?q=/x'])}"
        captures.append((n, url, day(rng.randrange(-2, 70))))
    classified_df = classify_captures(
        frame(spark, CAPTURE_SCHEMA, captures), frame(spark, ENTRY_SCHEMA, entries)
    )
    expected = [
        (n, *replayed(url, fetched_at, entries)) for n, url, fetched_at in captures
    ]
    assert_rows(classified_df.select("capture.number", "blocked", "pattern"), expected)


def test_builds_disjoint_validity_intervals(spark):
    entries = [
        ("Bad.Example", day(1), "block", "spam", None),
        ("bad.example", day(1), "block", "spam", None),
        ("bad.example.", day(5), "remove", None, None),
        ("*.bad.example", day(7), "allow", None, None),
        ("http://bad.example/", day(7), " BLOCK", "malware", day(9)),
        ("bad.example", day(12), "allow", None, None),
        (None, day(1), "block", None, None),
        ("bad.example", None, "block", None, None),
        ("bad.example", day(2), None, None, None),
        ("bad.example", day(3), "unknown", None, None),
    ]
    assert rows(build_validity_intervals(frame(spark, ENTRY_SCHEMA, entries))) == [
        ("bad.example", day(1), day(5), "block", "spam"),
        ("bad.example", day(7), day(9), "block", "malware"),
        ("bad.example", day(12), None, "allow", None),
    ]


def test_edge_case_captures(spark):
    blocked = [
        (1, "HTTP://user@WWW.Bad.Example.:8080//%61/b?x#y", day(1)),
        (2, "bad.example/a" + "/b" * 50_000, day(1)),
    ]
    allowed = [
        (None, None, None),
        (3, "", day(1)),
        (4, "http://bad.example/a", None),
        (5, "http://bad.example@good.example/a?u=bad.example/a", day(1)),
        *[(6, "http://[::1]/%zz", day(1))] * 2,
    ]
    entries_df = frame(
        spark, ENTRY_SCHEMA, [("bad.example/a", day(1), "block", None, None)]
    )
    filtered_df = drop_blocked(
        with_conflicting_columns(frame(spark, CAPTURE_SCHEMA, blocked + allowed)),
        with_conflicting_columns(entries_df),
    )
    assert rows(filtered_df) == rows(
        with_conflicting_columns(frame(spark, CAPTURE_SCHEMA, allowed))
    )


def test_empty_inputs(spark):
    captures = [(1, "http://a.example/", day(1))]
    assert (
        rows(
            drop_blocked(
                frame(spark, CAPTURE_SCHEMA, captures), frame(spark, ENTRY_SCHEMA, [])
            )
        )
        == captures
    )
    assert (
        rows(
            drop_blocked(
                frame(spark, CAPTURE_SCHEMA, []), frame(spark, ENTRY_SCHEMA, [])
            )
        )
        == []
    )
