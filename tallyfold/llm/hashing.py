"""Word tokenization and 64-bit hashing for batches of text, deterministic across executors."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.corpus import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers. The mapping is bijective."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class HashedWords(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace and stored in input order.

    Attributes:
        data: Concatenated UTF-8 bytes of the texts, each followed by a space.
        starts: Byte offset of each word in ``data``.
        lengths: Length of each word in bytes.
        hashes: Hash of each word after ASCII lowercasing.
        counts: Number of words in each text.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def split_words(
    texts: pa.Array, find_splits: Callable[[bytes], np.ndarray] | None = None
) -> HashedWords:
    """Split each full text into words and hash them. Null texts produce no words.

    Args:
        find_splits: Returns the byte offsets within words at which to split them further.
    """
    encoded = texts.fill_null("").cast(pa.large_binary())
    # Pad with trailing spaces so the last word can be read eight bytes at a time.
    joined = b" ".join([*encoded.to_pylist(), b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    if find_splits:
        boundaries = np.sort(
            np.concatenate([boundaries, np.repeat(find_splits(joined), 2)]),
            kind="stable",
        )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    counts = np.diff(np.searchsorted(starts, text_starts))
    return HashedWords(
        data,
        starts,
        lengths,
        _hash_byte_ranges(joined.lower(), starts, lengths),
        counts,
    )


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each range by summing its mixed 8-byte blocks, each salted with the remaining length."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    n_blocks = (lengths + 7) >> 3
    offsets = sizes_to_offsets(n_blocks)
    positions = np.repeat(starts - 8 * offsets[:-1], n_blocks) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(starts + lengths, n_blocks) - positions
    blocks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
