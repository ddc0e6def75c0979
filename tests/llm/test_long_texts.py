"""Test per-task memory usage for a very long text and for batches with skewed text lengths."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from placeweave.llm import simhash, substrings
from placeweave.llm.spaced_seeds import OverlapRule
from placeweave.llm.support import split_batches
from placeweave.llm.toxicity_features import TermVocabulary, term_totals
from tests.llm.corpora import random_text

LONG_TEXT = (random_text(1, 1500) + " ").encode() * 1000
N_WORDS = 1500 * 1000
BATCH = pa.record_batch({"text": [LONG_TEXT], "positive": [True]})
STEPS = {
    "term totals": lambda: sum(map(len, term_totals([BATCH]))),
    "toxicity features": lambda: TermVocabulary(random_text(1, 9).split()).entries(
        BATCH["text"]
    ),
    "fingerprint": lambda: simhash._compute_simhash(LONG_TEXT, 3),
    "benchmark words": lambda: OverlapRule().words(LONG_TEXT),
    "text without repeats": lambda: substrings._remove_duplicate_windows(
        LONG_TEXT, [], np.arange(0), 50
    ),
}
WINDOW_STEPS = {
    "anchors": lambda: list(
        substrings._find_minimizer_runs([BATCH.rename_columns(["text", "key"])], 50)
    ),
    "all windows repeated": lambda: substrings._remove_duplicate_windows(
        LONG_TEXT, [0, N_WORDS - 49], np.arange(0), 50
    ),
}


def measure_peak_memory(step) -> int:
    tracemalloc.start()
    try:
        step()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", STEPS)
def test_peak_memory_is_small_multiple_of_text_size(step):
    assert len(LONG_TEXT) > 10e6 and measure_peak_memory(STEPS[step]) < 5 * len(
        LONG_TEXT
    )


@pytest.mark.parametrize("step", WINDOW_STEPS)
def test_window_steps_use_bounded_memory_per_word(step):
    assert measure_peak_memory(WINDOW_STEPS[step]) < 72 * N_WORDS


def test_skewed_batch_is_split_by_actual_byte_size():
    batch = pa.record_batch({"text": [b"x" * 600_000] * 50 + [b"y"] * 10_000})
    slices = list(split_batches([batch]))
    assert (
        pa.Table.from_batches(slices) == pa.table(batch)
        and max(s.nbytes for s in slices) < 1.3e6
    )
