"""Shingle sets, bottom-k sketches and near-duplicate matching within a bounded tile of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskwatch.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from riskwatch.llm.words import HASH_MULTIPLIER, Words, dense_codes, mix_hashes

_SENTINEL_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``percent``.

    ``miss_probability`` bounds the sketches' false negative rate for a pair exactly at the
    threshold; the rate drops sharply for more similar pairs. ``block_shingles`` is the amount of
    text on each side of a tile, and only affects memory usage.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-7
    block_shingles: int = 250_000

    def least_overlap(self) -> int:
        """Return how many of their union's k smallest hashes a candidate pair must share.

        The shared count is hypergeometric, so the binomial tail used here is conservative.
        """
        k, p = self.sketch_size, self.percent / 100
        pmf = [math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)]
        return max(1, sum(tail <= self.miss_probability for tail in accumulate(pmf)))


class Shingles:
    """Word shingles of ASCII-lowercased texts. A text under ``size`` words is a single shingle."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        self._words = Words.of(pc.ascii_lower(texts))
        self._size = size
        remaining = self._words.remaining()
        self._starts = np.flatnonzero(
            (remaining >= size) | run_starts(self._words.texts)
        )
        self._lengths = remaining[self._starts]

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes. The first k form its sketch."""
        rolling_hash = np.zeros(len(self._starts), np.uint64)
        for hashes in self._columns(self._words.hashes()):
            rolling_hash = rolling_hash * HASH_MULTIPLIER + hashes
        return self._sets(mix_hashes(rolling_hash).view(np.int64))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free integer ids."""
        shingle_ids = np.zeros(len(self._starts), np.int64)
        base = len(self._words.vocabulary) + 1
        for codes in self._columns(self._words.codes + 1):
            shingle_ids = dense_codes(shingle_ids * base + codes)
        return self._sets(shingle_ids)

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all shingles' values for each word position, zero-padded past the text's end."""
        for offset in range(self._size):
            yield values.take(self._starts + offset, mode="clip") * (
                offset < self._lengths
            )

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        boundaries = self._starts.searchsorted(self._words.counts.cumsum()[:-1])
        return [
            group[run_starts(group)]
            for group in map(np.sort, np.split(values, boundaries))
        ]


def find_tile_edges(settings: NearDuplicateSettings, tile: pa.Table) -> pa.Table:
    """Compare each ``is_probe`` row with all rows; return edges between the labels of matches.

    Rows already in the same connected component are skipped, so there are fewer edges than rows
    even when every pair is similar.
    """
    matcher = _TileMatcher(tile["text"].combine_chunks(), settings)
    labels = tile["label"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        candidates = matcher.overlapping(probe)
        candidates = candidates[labels[candidates] != labels[probe]]
        for filter_fn in (matcher.estimated_similar, matcher.exactly_similar):
            candidates = filter_fn(probe, candidates) if len(candidates) else candidates
        matched_labels = np.unique(labels[candidates])
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"left": left, "right": right})


class _TileMatcher:
    """Matches a probe text in three stages: sketch overlap, estimated and exact similarity."""

    def __init__(self, texts: pa.Array, settings: NearDuplicateSettings) -> None:
        shingles = Shingles(texts, settings.shingle_words)
        self._settings = settings
        self._least_overlap = settings.least_overlap()
        self._sets = shingles.exact_sets()
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._sketches = np.full((len(texts), settings.sketch_size), _SENTINEL_HASH)
        for sketch, hashes in zip(self._sketches, shingles.hashed_sets(), strict=True):
            sketch[: len(hashes)] = hashes[: settings.sketch_size]
        order = self._sketches.argsort(axis=None)
        self._values = self._sketches.flat[order]
        self._holders = order // settings.sketch_size

    def overlapping(self, probe: int) -> np.ndarray:
        """Find texts that share enough sketch hashes with the probe, using the inverted index."""
        hashes = self._sketches[probe, : self._sizes[probe]]
        starts = self._values.searchsorted(hashes)
        ends = self._values.searchsorted(hashes, "right")
        overlaps = np.bincount(self._holders[concat_ranges(starts, ends - starts)])
        return np.flatnonzero(overlaps >= self._needed(self._sizes[probe]))

    def estimated_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Keep candidates that share enough of their union's k smallest hashes with the probe."""
        probe_sketch = np.broadcast_to(
            self._sketches[probe], (len(candidates), self._settings.sketch_size)
        )
        merged = np.sort(np.hstack([probe_sketch, self._sketches[candidates]]))
        is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0)))
        in_union = (merged != _SENTINEL_HASH) & (
            (~is_duplicate).cumsum(1) <= self._settings.sketch_size
        )
        return candidates[
            (in_union & is_duplicate).sum(1)
            >= self._needed((in_union & ~is_duplicate).sum(1))
        ]

    def exactly_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Keep candidates whose exact Jaccard similarity to the probe meets the threshold."""
        shingle_ids = np.concatenate(
            [self._sets[candidate] for candidate in candidates]
        )
        is_shared = np.isin(shingle_ids, self._sets[probe], kind="table")
        intersection = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes[candidates])]
        )
        union = self._sizes[probe] + self._sizes[candidates] - intersection
        return candidates[100 * intersection >= self._settings.percent * union]

    def _needed(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap. A union that fits in a sketch uses the exact threshold."""
        return np.minimum(self._least_overlap, -(-self._settings.percent * size // 100))
