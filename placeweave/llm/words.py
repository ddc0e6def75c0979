"""Vectorized word operations on Arrow arrays rather than Python objects.

These run on executors. A word is a sequence of bytes delimited by ASCII whitespace.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeweave.llm.support import to_list_array, compute_word_hashes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a binary column, returning the flattened words and each word's source row index."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().to_numpy()[is_non_empty],
    )


def join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive ``words`` by ``lengths`` and join each group with single spaces."""
    return pc.binary_join(to_list_array(words, lengths), pa.scalar(b" "))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    return compute_word_hashes(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]
