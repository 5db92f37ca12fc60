"""Split texts into passages and extract character, word and repetition features for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyfold.llm.corpus import sizes_to_offsets, positions_within_runs
from tallyfold.llm.hashing import GOLDEN_GAMMA, mix64, split_words

# The bytes in each character class. Any other byte belongs to class 0.
_CHAR_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\t",
    b"\r\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_N_SORTS = len(_CHAR_CLASSES) + 1
_N_WORD_LENGTHS = 20
_N_WORD_HASHES = 128
_N_RATES = 6
N_FEATURES = _N_SORTS + _N_WORD_LENGTHS + _N_WORD_HASHES + _N_RATES


class Bags(NamedTuple):
    """Documents as bags of passages: a row of ``features`` per passage, ``sizes`` per document."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags at the given document indices."""
        sizes = self.sizes[doc_indices]
        rows = np.repeat(
            sizes_to_offsets(self.sizes)[doc_indices], sizes
        ) + positions_within_runs(sizes)
        return Bags(self.features[rows], sizes)


def build_passage_bags(texts: pa.Array, passage_words: int) -> Bags:
    """Split each text evenly into passages of at most ``passage_words`` words and featurize them.

    A text without words has one passage, whose features are all zero.
    """
    words = split_words(texts)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    n_passages = int(bag_sizes.sum())
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    positions = positions_within_runs(words.counts)
    passage_ids = (
        sizes_to_offsets(bag_sizes)[text_ids]
        + positions * bag_sizes[text_ids] // words.counts[text_ids]
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)

    def compute_frequencies(
        row_ids: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * n_values + values, minlength=n_passages * n_values
        )
        counts = counts.reshape(n_passages, n_values).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # A word's span includes the whitespace up to the next word in the same text.
    is_last = positions + 1 == words.counts[text_ids]
    span_lengths = np.where(
        is_last, words.lengths, np.roll(words.starts, -1) - words.starts
    )
    span_bytes = words.data[
        np.repeat(words.starts, span_lengths) + positions_within_runs(span_lengths)
    ]

    prev_hashes = np.where(positions > 0, np.roll(words.hashes, 1), np.uint64(0))
    bigram_hashes = mix64(prev_hashes) + words.hashes
    repeat_masks = [
        words.hashes == prev_hashes,
        _is_repeated_in_scope(words.hashes, passage_ids),
        _is_repeated_in_scope(bigram_hashes, passage_ids),
        _is_repeated_in_scope(words.hashes, text_ids),
        _is_repeated_in_scope(bigram_hashes, text_ids),
    ]
    repeat_counts = [
        np.bincount(passage_ids[mask], minlength=n_passages) for mask in repeat_masks
    ]
    features = np.column_stack(
        [
            compute_frequencies(
                np.repeat(passage_ids, span_lengths),
                _BYTE_TO_CHAR_CLASS[span_bytes],
                _N_SORTS,
            ),
            compute_frequencies(
                passage_ids,
                np.minimum(words.lengths, _N_WORD_LENGTHS) - 1,
                _N_WORD_LENGTHS,
            ),
            compute_frequencies(
                passage_ids,
                (words.hashes % _N_WORD_HASHES).astype(np.int64),
                _N_WORD_HASHES,
            ),
            (np.column_stack(repeat_counts) / np.maximum(n_words, 1)[:, None]).astype(
                np.float32
            ),
            (n_words / passage_words).astype(np.float32),
        ]
    )
    return Bags(np.sqrt(features), bag_sizes)


def _is_repeated_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same scope."""
    # Pack the index into the low bits, so a single sort groups equal hashes in their original order.
    index_bits = np.uint64(max(len(hashes).bit_length(), 20))
    scoped_hashes = (
        mix64(hashes + scope_ids.astype(np.uint64) * GOLDEN_GAMMA)
        >> index_bits
        << index_bits
    )
    sorted_keys = np.sort(scoped_hashes | np.arange(len(hashes), dtype=np.uint64))
    repeated_keys = sorted_keys[1:][
        (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_keys - (repeated_keys >> index_bits << index_bits)] = True
    return is_repeated
