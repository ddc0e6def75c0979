"""What the toxicity classifier sees of a text: its words and their beginnings, passage by passage.

This runs inside tasks. A text's *passages* are its half-overlapping windows and, if there are
several, the whole of it. Words are held a megabyte of text at a time, so beyond its own bytes a very
long text costs only the places where it uses a listed term.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placeweave.llm.support import split_batches, chunk_text_column
from placeweave.llm.words import split_words

WINDOW_WORDS = 400

_WORD_PATTERN = re.compile(r"\w+")
_PREFIX_LENGTHS = range(4, 11)
# In a passage of this many words, a term that occurs once has the value 1.
_TYPICAL_PASSAGE_WORDS = 200


class FeatureEntries(NamedTuple):
    """The values of terms in the passages of some texts, in the order of these three."""

    row: np.ndarray
    passage: np.ndarray
    term: np.ndarray
    value: np.ndarray


class TermVocabulary:
    """Numbered terms, of which those that end in ``*`` are beginnings of words."""

    def __init__(self, terms: Sequence[str]):
        self._numbers = {term: number for number, term in enumerate(terms)}
        self._openings = {term[: _PREFIX_LENGTHS.start] for term in terms}

    def entries(self, texts: pa.Array) -> FeatureEntries:
        """The listed terms in every passage of a column of bytes."""
        n_words = np.zeros(len(texts), np.int64)
        found = [np.empty((3, 0), np.int64)]
        for piece in chunk_text_column(texts):
            words, in_slice = split_words(piece["text"])
            rows = piece["row"].to_numpy()[in_slice]
            at, terms, names = _find_term_occurrences(words, self._listed)
            numbers = np.array(
                [self._numbers[name] for name in names.to_pylist()], np.int64
            )
            found.append(np.stack([rows[at], n_words.sum() + at, numbers[terms]]))
            n_words += np.bincount(rows, minlength=len(texts))
        rows, places, terms = np.concatenate(found, axis=1)
        return _count_terms_by_passage(
            rows, places - (np.cumsum(n_words) - n_words)[rows], terms, n_words
        )

    def _listed(self, word: str) -> Sequence[str]:
        if word[: _PREFIX_LENGTHS.start] not in self._openings:
            return ()
        return [term for term in _extract_terms(word) if term in self._numbers]


def term_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term's summed values in some rows ``(text, positive)``: ``seen`` in positives, and all."""
    for batch in split_batches(batches):
        for piece in chunk_text_column(batch["text"]):
            words, rows = split_words(piece["text"])
            at, terms, names = _find_term_occurrences(words, _extract_terms)
            cells, counts = np.unique(
                terms * piece.num_rows + rows[at], return_counts=True
            )
            term, row = np.divmod(cells, piece.num_rows)
            values = _compute_tf_weight(counts, np.bincount(rows)[row])
            positive = (
                batch["positive"].take(piece["row"]).to_numpy(zero_copy_only=False)[row]
            )
            seen = np.bincount(term, values * positive).astype(float)
            total = np.bincount(term, values).astype(float)
            yield pa.record_batch({"term": names, "seen": seen, "total": total})


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "*" for length in _PREFIX_LENGTHS if length <= len(word)],
    ]


def _compute_tf_weight(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """A term's value levels off with repeats, and fades as its passage grows."""
    return 3 * count / (count + 1 + n_words / _TYPICAL_PASSAGE_WORDS)


def _find_term_occurrences(
    words: pa.Array, terms_of: Callable[[str], Sequence[str]]
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every use of a term the word and the term's number, and the terms by number.

    Case and punctuation are ignored. A word that recurs is cut into terms once.
    """
    coded = words.dictionary_encode()
    joined = b" ".join(coded.dictionary.to_numpy(zero_copy_only=False))
    distinct = joined.decode(errors="replace").casefold().split(" ")

    def terms_in(word: str) -> Sequence[str]:
        if word.isalnum():
            return terms_of(word)
        return [
            term for part in _WORD_PATTERN.finditer(word) for term in terms_of(part[0])
        ]

    listed = pa.array(
        map(terms_in, distinct), pa.list_(pa.string()), size=len(distinct)
    )
    terms = listed.flatten().dictionary_encode()
    uses = pa.ListArray.from_arrays(listed.offsets, terms.indices.cast("int64")).take(
        coded.indices
    )
    return (
        uses.value_parent_indices().to_numpy(),
        uses.flatten().to_numpy(),
        terms.dictionary,
    )


def _count_terms_by_passage(
    rows: np.ndarray, places: np.ndarray, terms: np.ndarray, n_words: np.ndarray
) -> FeatureEntries:
    """Count the uses of terms in the whole text, passage 0, and in the windows that hold them."""
    stride = WINDOW_WORDS // 2
    n_windows = np.where(n_words > WINDOW_WORDS, (n_words - 1) // stride, 0)[rows]
    cells = [np.stack([rows, np.zeros_like(rows), terms])]
    for window in (places // stride, places // stride + 1):
        cells.append(
            np.stack([rows, window, terms])[:, (0 < window) & (window <= n_windows)]
        )
    cells = np.concatenate(cells, axis=1)
    shape = cells.max(axis=1, initial=0) + 1
    cells, counts = np.unique(np.ravel_multi_index(cells, shape), return_counts=True)
    row, passage, term = np.unravel_index(cells, shape)
    return FeatureEntries(
        row,
        passage,
        term,
        _compute_tf_weight(counts, np.where(passage, WINDOW_WORDS, n_words[row])),
    )
