"""Quality rules that measure repetition within a document.

One rolling hash per word is extended from 2-grams to 10-grams. An n-gram can only repeat if its
first n - 1 words do, so each step prunes the unique n-grams, which keeps larger sizes cheap.
Documents are evaluated independently, so no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.batches import slice_by_bytes, map_texts
from riskwatch.llm.tables import select_id_and_text, text_or_empty
from riskwatch.llm.words import (
    HASH_MULTIPLIER,
    Words,
    coverage_mask,
    dense_codes,
    mix_hashes,
    duplicate_mask,
)

SYMBOLS = "[#*$%&|<>]"

# Maximum fraction of word characters in duplicate n-grams, keyed by n. Thresholds for n >= 5 are
# from Rae et al. (2021); long prose naturally repeats shorter n-grams.
NGRAM_LIMITS = {
    2: 0.70,
    3: 0.40,
    4: 0.25,
    5: 0.15,
    6: 0.14,
    7: 0.13,
    8: 0.12,
    9: 0.11,
    10: 0.10,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A value exactly at a threshold passes."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    max_line_share: float = 0.20
    max_symbols_per_word: float = 0.10


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute repetition metrics and a ``kept`` flag for each document.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words in windows that occur at least
    twice, including the first occurrence. ``base_failed`` flags documents with too few words or
    too many repeated words. The share columns only count characters in second and later
    occurrences, so a sentence that appears twice is penalized once.

    Null or empty texts get 0 for all metrics and are not kept. Returns one row per input row, even
    for null or duplicate ids. Other input columns are dropped.
    """
    columns = [
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
        "base_failed boolean, kept boolean, dup_line_share double",
        *[f"dup_{size}gram_share double" for size in sorted(rules.max_ngram_shares)],
    ]
    return map_texts(
        select_id_and_text(docs),
        partial(_evaluate_rules, rules=rules),
        ", ".join(columns),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that ``measure_quality`` keeps, preserving all columns unchanged."""

    @F.arrow_udf("boolean")
    def passes_rules(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _evaluate_rules(texts[batch], rules)["kept"]
                    for batch in slice_by_bytes(texts)
                ]
            )
        )

    return docs.filter(passes_rules(text_or_empty()))


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[
        words.codes
    ]
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(symbol_counts),
        **_repeated_lines(texts),
    }
    passed = metrics["dup_line_share"] <= rules.max_line_share
    passed &= metrics["n_symbols"] <= rules.max_symbols_per_word * words.counts

    sizes = {rules.repeat_window, *rules.max_ngram_shares}
    for size, starts, is_duplicate in _repeated_ngrams(words, sizes):
        if size == rules.repeat_window:
            metrics["n_repeat_words"] = words.total(
                coverage_mask(starts, starts + size, len(word_lengths))
            )
        if size in rules.max_ngram_shares:
            is_covered = coverage_mask(
                starts[is_duplicate], starts[is_duplicate] + size, len(word_lengths)
            )
            share = words.total(word_lengths * is_covered) / np.maximum(
                metrics["word_chars"], 1
            )
            metrics[f"dup_{size}gram_share"] = share
            passed &= share <= rules.max_ngram_shares[size]

    base_failed = words.counts < rules.min_words
    base_failed |= (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * words.counts
    )
    return metrics | {"base_failed": base_failed, "kept": passed & ~base_failed}


def _repeated_ngrams(
    words: Words, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size, the offsets of n-grams repeated within a text, and their duplicate mask."""
    hashes = words.hashes()
    remaining = words.remaining()
    starts = np.arange(len(hashes))
    rolling_hashes = mix_hashes(words.texts.astype(np.uint64))
    for size in range(1, max(sizes) + 1):
        in_bounds = remaining[starts] >= size
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * HASH_MULTIPLIER + hashes[starts + size - 1]
        )
        if size in sizes:
            codes = dense_codes(rolling_hashes)
            is_repeated = np.bincount(codes)[codes] > 1
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]
            yield size, starts, duplicate_mask(codes)[is_repeated]


def _repeated_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = has_word & duplicate_mask(
        dense_codes(dense_codes(lines) * len(texts) + text_indices)
    )
    line_lengths = pc.utf8_length(lines).to_numpy() * has_word
    total_chars = np.maximum(np.bincount(text_indices, line_lengths), 1)
    return {
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(texts)),
        "dup_line_share": np.bincount(text_indices, line_lengths * is_duplicate)
        / total_chars,
    }
