"""Word tokenization of text batches into flat NumPy arrays, and hashing of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskwatch.llm.batches import lengths_to_offsets

# Odd multiplier for the rolling hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` are indices into the distinct words in ``vocabulary``, ``texts`` holds each word's
    text index, and ``counts`` holds each text's word count.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.counts.cumsum()[self.texts] - np.arange(len(self.codes))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` within each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        words = self.vocabulary.take(self.codes[mask])
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(self.total(mask)), words), " "
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing so that every output bit depends on all input bits."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` words at each offset in ``starts``."""
    rolling_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        rolling_hashes = rolling_hashes * HASH_MULTIPLIER + word_hashes[offset:][starts]
    return mix_hashes(rolling_hashes)


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a code after its first.

    Expects the output of ``dense_codes``, where each new code raises the running maximum.
    """
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0
