"""Test approximate betweenness centrality on a hub-and-spoke graph."""

import pytest

from placeweave.graph import centrality
from tests.helpers import frame, rows


def test_hub_and_spoke_graph_converges_after_first_pivot_batch(spark, monkeypatch):
    original_search = centrality._search_and_credit
    pivot_counts = []
    monkeypatch.setattr(
        centrality,
        "_search_and_credit",
        lambda *args: pivot_counts.append(args[-1]) or original_search(*args),
    )
    pairs = [(f"gate{n}", "hub") for n in range(300)]
    pairs += [(f"gate{n % 300}", f"town{n}") for n in range(1500)]
    scores = dict(
        rows(centrality.betweenness(frame(spark, "src string, dst string", pairs), 0.2))
    )
    assert pivot_counts == [64]
    # Each gate node is on the shortest paths between the 10 pairs of its five leaves, and on
    # those from each leaf to the other 1,795 nodes.
    exact_score = 10 + 5 * 1795
    assert [scores[f"gate{n}"] for n in range(300)] == pytest.approx(
        [exact_score] * 300, rel=0.1
    )
    assert scores["hub"] == pytest.approx(1800 * 1794 / 2, rel=0.05)
    assert not any(scores[f"town{n}"] for n in range(1500))
