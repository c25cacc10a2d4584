"""Vectorized 64-bit hashing of words and word shingles.

Shingle sets are compared by these hashes. For two texts of a million words each, the probability
of a hash collision between their shingles is about one in ten million.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from poolgauge.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    iter_slices,
    ragged_arange,
    translate,
)
from poolgauge.llm.expressions import CONTROL_SPACES

SHINGLE_WORDS = 5

# Bytes of text hashed per slice, small enough for the working arrays to stay in the CPU cache.
SLICE_BYTES = 1 << 18

# Lookup table that marks which byte values can be part of a word.
NON_SPACE_MASK = bytes(chr(byte) not in f" {CONTROL_SPACES}" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """ASCII-lowercased words of a batch of texts. `offsets` indexes each text's first word."""

    def __init__(self, texts: pa.Array, word_byte_mask: bytes = NON_SPACE_MASK):
        text = Ragged.of_bytes(texts)
        in_word = translate(text.values, word_byte_mask, bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text.offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        padded = text.values.tobytes().lower() + bytes(8)
        self._eight_bytes_at = np.ndarray(len(in_word) + 1, "<u8", padded, strides=1)
        self.offsets = np.searchsorted(self._starts, text.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        hashes = self._limb_hashes(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        blocks = ragged_arange(
            np.ones_like(long_words), (self._lengths[long_words] - 1) >> 3
        )
        word_idx = long_words[blocks.row_numbers]
        offset = 8 * blocks.values
        tails = self._limb_hashes(
            self._starts[word_idx] + offset, self._lengths[word_idx] - offset
        )
        hashes[long_words] += np.add.reduceat(tails, blocks.offsets[:-1])
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` bytes (at most 8) of each word."""
        return self._limb_hashes(self._starts, np.minimum(self._lengths, prefix_length))

    def _limb_hashes(self, positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = (
            self._eight_bytes_at[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return mix64(mix64(blocks) + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash each text's `width`-word shingles. A shorter text has one, or none if it has no words."""
    words = Words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that its last windows do not overlap the next text.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ragged_arange(starts[:-1], word_counts).values] = words.hashes()
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(window_hashes)]
        )
    valid_starts = ragged_arange(
        starts[:-1], np.maximum(word_counts - width + 1, word_counts > 0)
    )
    return Ragged(mix64(window_hashes[valid_starts.values]), valid_starts.offsets)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[Ragged]:
    """Yield each text's sorted, distinct int64 shingle hashes, one slice of `texts` at a time."""
    for batch in iter_slices(texts, SLICE_BYTES):
        shingles = shingle_hashes(batch, width)
        yield Ragged(shingles.values.view(np.int64), shingles.offsets).as_sets()
