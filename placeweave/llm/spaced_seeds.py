"""Tokenisation, spaced seeds and overlap criteria for matching texts against benchmark items.

This code runs on executors. Texts are tokenised in chunks and stored as one 8-byte hash per word.
"""

import re
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from placeweave.llm.support import HASH_MULTIPLIER, chunk_text, compute_word_hashes

# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
    "\U00020000-\U0003ffff]"
)
_UNSPACED_SCRIPT_LEAD_BYTES = bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])
_WORD_PATTERN = re.compile(r"\w+")
# Hash used to pad very short texts. Zero is reserved for out-of-bounds positions.
_PADDING_HASH = 1

# A seed's context is the low hash bits of 64 words, starting CONTEXT_WORDS_BEFORE words before it.
CONTEXT_HASH_BITS = 6
CONTEXT_WORDS_BEFORE = 32


@dataclass(frozen=True)
class OverlapRule:
    """A text overlaps an item if ``window`` aligned words have at most ``substitutions`` mismatches.

    Positions past the end of either count as mismatches. An item shorter than the window must match
    over its full length, with proportionally fewer substitutions, or none if it has fewer than
    ``tolerant_from`` words. An item with fewer than ``quoted_from`` words could appear in any text
    by chance, so it must match the entire text.

    The default masks detect every overlap that the default rule accepts. A more permissive rule
    needs custom masks to keep that guarantee.
    """

    window: int = 16
    substitutions: int = 3
    tolerant_from: int = 8
    quoted_from: int = 4
    masks: tuple[str, ...] = ("1101111", "10110111", "11111001", "1100010111")

    def __post_init__(self):
        if not self.masks or not all(
            re.fullmatch("1([01]*1)?", mask) for mask in self.masks
        ):
            raise ValueError("Masks are strings of 0 and 1 that start and end with 1")
        if not 0 <= self.substitutions < self.window or self.quoted_from < 1:
            raise ValueError("An overlap needs at least one equal word")

    @property
    def exact_mask(self) -> str:
        """The seed mask for items that require an exact match."""
        return "1" * self.quoted_from

    def words(self, text: bytes) -> np.ndarray:
        """Return the text's word hashes, padding very short texts so that they only match in full."""
        hashes = np.concatenate(
            [_hash_normalized_words(chunk) for chunk in chunk_text(text)]
        )
        if 0 < len(hashes) < self.quoted_from:
            return np.pad(
                hashes,
                (0, self.quoted_from - len(hashes)),
                constant_values=_PADDING_HASH,
            )
        return hashes

    def allowance(self, n_words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the window size and maximum substitutions for items of ``n_words`` words."""
        window = np.minimum(self.window, n_words)
        return window, (n_words >= self.tolerant_from) * (
            self.substitutions * window // self.window
        )

    def best_overlap(
        self, text: np.ndarray, item: np.ndarray, offsets: list[int]
    ) -> tuple:
        """Align ``item`` at each offset and return the best overlap's match count, start and end."""
        width, max_substitutions = self.allowance(len(item))
        best, kernel = (0, 0, 0), np.ones(width, int)
        for offset in offsets:
            start = max(-offset, 0)
            aligned = text[max(offset, 0) : offset + len(item)]
            is_match = np.zeros(len(item), bool)
            is_match[start : start + len(aligned)] = (
                aligned == item[start : start + len(aligned)]
            )
            accepted = (
                np.convolve(is_match, kernel, "valid") >= width - max_substitutions
            )
            matched = np.flatnonzero(is_match & (np.convolve(accepted, kernel) > 0))
            if len(matched) > best[0]:
                best = (len(matched), offset + matched[0], offset + matched[-1] + 1)
            if best[0] == len(item):
                break
        return best


def compute_seed_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words selected by the mask's 1 bits at every position where the full mask fits."""
    seeds = np.full(
        max(len(word_hashes) - len(mask) + 1, 0), int(mask, 2) % 2**64, np.uint64
    )
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += word_hashes[offset : offset + len(seeds)]
            seeds *= HASH_MULTIPLIER
    return seeds


def compute_context_bitmaps(
    word_hashes: np.ndarray, starts: np.ndarray
) -> list[np.ndarray]:
    """Pack the low hash bits of the 64 words around each start into one bitmap per bit plane."""
    contexts = sliding_window_view(
        np.pad(word_hashes.astype(np.uint8), CONTEXT_WORDS_BEFORE), 64
    )[starts]
    bit_planes = (contexts >> bit & 1 for bit in range(CONTEXT_HASH_BITS))
    return [np.packbits(plane, bitorder="little").view("<i8") for plane in bit_planes]


def _hash_normalized_words(chunk: bytes) -> np.ndarray:
    text = chunk.decode(errors="replace").casefold()
    if any(map(chunk.__contains__, _UNSPACED_SCRIPT_LEAD_BYTES)):
        text = _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
    return compute_word_hashes(" ".join(_WORD_PATTERN.findall(text)).encode().split())
