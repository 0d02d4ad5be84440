"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carbonloom.llm.tasks import (
    count_sorted,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
)

# Byte translation tables. Both lowercase A-Z; TERM_TABLE also maps ASCII punctuation to spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
TERM_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * 32)
)

# The constants of the SplitMix64 generator.
HASH_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit ``values`` in place."""
    values ^= values >> 30
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def text_bytes(
    texts: pa.Array, table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate and translate texts, with a space before each and eight spaces at the end.

    Returns the byte array and the offsets of each text and of the trailing padding.
    """
    prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    data, sizes = from_binary(prefixed, np.uint8)
    padded = b"".join([data.data, b" " * 8]).translate(table)
    return np.frombuffer(padded, np.uint8), sizes_to_offsets(sizes)


class WordSpans(NamedTuple):
    """The offset and length of each word in ``data``, and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            block = blocks[positions] & _BYTE_MASKS.take(bytes_left, mode="clip")
            return mix_bits(block + bytes_left.view(np.uint64) * HASH_STRIDE)

        hashes = hash_block(self.starts, self.lengths)
        long_idx = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        tail = hash_block(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_idx] = mix_bits(
            hashes[long_idx] + np.add.reduceat(tail, sizes_to_offsets(n_extra)[:-1])
        )
        return hashes


def split_words(texts: pa.Array, table: bytes | None = LOWERCASE_TABLE) -> WordSpans:
    """Translate the bytes of non-null texts with ``table``, then split on ASCII whitespace."""
    data, offsets = text_bytes(texts, table)
    is_space = (data == 32) | (data - 9 < 5)
    bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = bounds[::2] + 1
    return WordSpans(
        data,
        starts,
        bounds[1::2] - bounds[::2],
        np.diff(np.searchsorted(starts, offsets)),
    )


def count_per_text(text_idx: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count each 32-bit code per text. Return (text indices, codes, counts), sorted by text and code."""
    pairs, counts = count_sorted(np.sort(text_idx << 32 | codes.astype(np.int64)))
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
