"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyfold.errors import ConfigError
from tallyfold.llm.corpus import sizes_to_offsets
from tallyfold.llm.hashing import HashedWords, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Encoding a batch of texts uses roughly 30 times its size in memory.
BATCH_BYTES = 2 << 20

# Pipeline of a tokenizer that drops whitespace, lowercases, and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words that such a tokenizer only lowercases, and the punctuation that always ends such a word.
_PLAIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_IS_PLAIN_PUNCTUATION = bytes(byte in b'!"#$%&()*+,-./:;?' for byte in range(256))
_SPECIAL_TOKEN_PATTERN = r"<\|\w+\|>"
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE_BYTES)}
_MAX_CACHED_WORDS = 1_000_000


class Encoder:
    """Encodes texts like ``Tokenizer.encode``, without special tokens, padding or truncation.

    Args:
        definition: The contents of a vocabulary file. The other arguments come from
            ``inspect_vocabulary``.
    """

    def __init__(self, definition: str, dtype: np.dtype, wordwise: bool):
        self.dtype = dtype
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = _WordIdCache(self._tokenizer, self.dtype) if wordwise else None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each full text. Null yields an empty array."""
        texts = texts.fill_null("")
        if self._words is None:
            return [self._encode_whole(text) for text in texts]
        encoded = self._words.encode(texts)
        # Only special tokens are case-sensitive, so re-encode those texts without the word cache.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _SPECIAL_TOKEN_PATTERN)
        ):
            encoded[row] = self._encode_whole(texts[row])
        return encoded

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        ids = self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
        return np.array(ids, self.dtype)


def inspect_vocabulary(definition: str) -> tuple[np.dtype, bool]:
    """Return the smallest id dtype (16 or 32 bits) and whether words encode independently."""
    max_id = max(Tokenizer.from_str(definition).get_vocab().values())
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4"), _is_wordwise(
        json.loads(definition)
    )


def distribute_encoder(
    spark: SparkSession, vocabulary: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file and return a factory that builds its encoder inside a task.

    Args:
        vocabulary: A path on the submitting machine. Defaults to ``DEFAULT_VOCABULARY`` in the
            directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("give a vocabulary file, or set TOKENIZER_DIR")
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    broadcast = spark.sparkContext.broadcast(definition)
    encoder_args = inspect_vocabulary(definition)
    return lambda: Encoder(broadcast.value, *encoder_args)


def _is_wordwise(definition: dict) -> bool:
    """Return whether a word's ids are guaranteed to be independent of the surrounding words."""
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(_SPECIAL_TOKEN_PATTERN, token, re.ASCII)
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


class _WordIdCache:
    """Cache of token ids keyed by word hash. The hit rate is about 90%."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._dtype = dtype
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._hashes) > _MAX_CACHED_WORDS:
            self._forget()
        words = split_words(texts, _find_punctuation_after_letters)
        entries = self._entries(words)
        starts = self._edges[entries]
        sizes = self._edges[entries + 1] - starts
        offsets = sizes_to_offsets(sizes)
        ids = self._ids[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        return np.split(ids, offsets[sizes_to_offsets(words.counts)[1:-1]])

    def _entries(self, words: HashedWords) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any uncached words."""
        codes, hashes = pd.factorize(words.hashes)
        entries = self._hashes.get_indexer(hashes)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._hashes) + np.arange(len(misses))
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))

        data, ids, ends = words.data.tobytes(), [], []
        starts = words.starts[word_indices[misses]]
        lengths = words.lengths[word_indices[misses]]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist()):
            ids += self._word_ids(data[start:end].decode(errors="replace"))
            ends.append(len(ids))
        self._hashes = pd.Index(np.append(self._hashes, hashes[misses]))
        self._edges = np.append(self._edges, len(self._ids) + np.array(ends, np.int64))
        self._ids = np.append(self._ids, np.array(ids, self._dtype))
        return entries[codes]

    def _word_ids(self, word: str) -> list[int]:
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        # Fast path: skip normalization and pre-tokenization, about 75% of the tokenizer's work.
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return [token.id for token in self._model.tokenize(word)]

    def _forget(self) -> None:
        self._hashes = pd.Index([], np.uint64)
        self._edges, self._ids = np.zeros(1, np.int64), np.empty(0, self._dtype)


def _find_punctuation_after_letters(text: bytes) -> np.ndarray:
    """Return the byte offsets of plain punctuation after an ASCII or two-byte Latin-1 letter."""
    data = np.frombuffer(text, np.uint8)
    positions = np.flatnonzero(
        np.frombuffer(text.translate(_IS_PLAIN_PUNCTUATION), bool)
    )
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    is_ascii_letter = (ord("a") <= prev_byte | 0x20) & (prev_byte | 0x20 <= ord("z"))
    is_accented = (lead_byte == 0xC3) & ~np.isin(
        prev_byte, ["×".encode()[1], "÷".encode()[1]]
    )
    return positions[is_ascii_letter | is_accented]
