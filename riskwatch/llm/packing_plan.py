"""Plan which piece lengths are packed into a sequence, using only the length histogram.

The planner enumerates all combinations of up to three lengths that fill the window, then uses
non-negative least squares (NNLS) to find the repeat counts that best match the histogram (Krell et
al., 2021). The counts are rounded and the remaining pieces are packed greedily. Time and memory
depend on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 25
_DESCENT_STEPS = 120

# The solver has converged when no combination's gain exceeds this fraction of a piece.
_TOLERANCE = 0.05


class Pattern(NamedTuple):
    """A combination of piece ``lengths`` used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return packing patterns that use each piece exactly once.

    ``histogram[n]`` is the number of pieces of length n, up to the window size.
    """
    remaining = histogram.astype(np.int64)
    patterns = [_allocate_pattern(remaining, [len(remaining) - 1])]
    combinations = find_exact_fit_combinations(remaining > 0)
    repeats = solve_repeats(combinations, remaining.astype(float))
    rounded = np.rint(repeats).astype(np.int64)
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        patterns.append(
            _allocate_pattern(
                remaining,
                [n for n in combinations[idx].tolist() if n],
                int(rounded[idx]),
            )
        )
    patterns += _greedy_patterns(remaining)
    return [pattern for pattern in patterns if pattern.repeats]


def find_exact_fit_combinations(is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of present lengths that sum to the window; 0 means no piece."""
    window = len(is_present) - 1
    is_usable = np.concatenate([[True], is_present[1:]])
    triples = [np.empty((0, 3), np.int64)]
    for first in np.flatnonzero(is_present):
        capacity = window - first
        second = np.arange((capacity + 1) // 2, min(first, capacity) + 1)
        second = second[is_usable[second] & is_usable[capacity - second]]
        triples.append(
            np.column_stack([np.full_like(second, first), second, capacity - second])
        )
    return np.concatenate(triples)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat counts to the histogram by non-negative least squares.

    Optimising all combinations at once would spread tiny counts across them, which rounding would
    discard. Instead, only a working set is fitted: each round adds the highest-gain combination for
    every length and drops those whose count fell to zero.
    """
    repeats = np.zeros(len(combinations))
    for _ in range(_PRICING_ROUNDS):
        is_active = repeats > 0
        gains = _residual(combinations[is_active], repeats[is_active], histogram)[
            combinations
        ].sum(1)
        candidates = np.flatnonzero(gains > _TOLERANCE)
        if not len(candidates):
            break
        ranked_candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        best_rank_by_length = np.full(len(histogram), len(ranked_candidates) - 1)
        for lengths in combinations[ranked_candidates].T:
            np.minimum.at(best_rank_by_length, lengths, np.arange(len(lengths)))
        is_active[ranked_candidates[best_rank_by_length]] = True
        repeats[is_active] = _projected_gradient_descent(
            combinations[is_active], repeats[is_active], histogram
        )
    return repeats


def _pieces(combinations: np.ndarray, repeats: np.ndarray, n_bins: int) -> np.ndarray:
    piece_counts = np.bincount(combinations.ravel(), repeats.repeat(3), n_bins)
    piece_counts[0] = 0
    return piece_counts


def _residual(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    return histogram - _pieces(combinations, repeats, len(histogram))


def _projected_gradient_descent(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, preconditioned by the Gram matrix row sums."""
    curvature = _pieces(combinations, np.ones(len(repeats)), len(histogram))[
        combinations
    ].sum(1)
    lookahead = repeats
    for step in range(_DESCENT_STEPS):
        gains = _residual(combinations, lookahead, histogram)[combinations.T].sum(0)
        updated = np.maximum(lookahead + gains / curvature, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _allocate_pattern(
    remaining: np.ndarray, lengths: list[int], max_repeats: float = np.inf
) -> Pattern:
    """Allocate as many repeats as possible, up to ``max_repeats``, updating ``remaining`` in place."""
    required_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *[int(remaining[length]) // count for length, count in required_counts.items()],
    )
    for length, count in required_counts.items():
        remaining[length] -= count * repeats
    return Pattern(tuple(lengths), repeats)


def _greedy_patterns(remaining: np.ndarray) -> Iterator[Pattern]:
    """Pack the longest piece that fits, unless one or two pieces exactly fill a partial sequence."""
    while remaining.any():
        available = remaining.copy()
        capacity = len(remaining) - 1
        lengths = []
        while len(candidates := np.flatnonzero(available[: capacity + 1])):
            gaps = capacity - candidates
            exact_fits = candidates[
                (gaps == 0) | (available[gaps] > (gaps == candidates))
            ]
            length = int(
                exact_fits[-1] if lengths and len(exact_fits) else candidates[-1]
            )
            lengths.append(length)
            available[length] -= 1
            capacity -= length
        yield _allocate_pattern(remaining, lengths)
