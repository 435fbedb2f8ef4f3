"""Logistic regression model of document quality that uses only text features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.batches import map_texts, run_starts, text_bytes
from riskwatch.llm.tables import doc_id, select_id_and_text, materialize
from riskwatch.llm.words import (
    HASH_MULTIPLIER,
    Words,
    dense_codes,
    mix_hashes,
    duplicate_mask,
)

# One feature per ASCII byte, plus one shared by all non-ASCII bytes.
_BYTE_CLASSES = 129
_WORD_BUCKETS = 128
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. At most ``sample_rows`` labelled documents are sampled by id hash."""

    sample_rows: int = 20_000
    l2_penalty: float = 10.0


class TextClassifier(NamedTuple):
    """Linear model of the log-odds of good quality. Intercept-only if ``weights`` is None."""

    weights: np.ndarray | None
    intercept: float
    good_share: float

    def log_odds(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``log_odds`` column, which is null for texts with no words."""

        def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
            features = text_features(texts)
            linear_term = (
                np.zeros(len(texts))
                if self.weights is None
                else features @ self.weights
            )
            return {
                "log_odds": pa.array(
                    linear_term + self.intercept, mask=features[:, 0] == 0
                )
            }

        return map_texts(docs, score_batch, "log_odds double")


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> TextClassifier:
    """Train on ``labels`` rows with a ``doc_id`` and a ``quality`` of 0 or 1, ignoring the rest.

    Conflicting labels are averaged. For duplicate ids, the lexicographically smallest text is used.
    If the sample lacks either class, the model is intercept-only and predicts the smoothed positive
    rate for every text.
    """
    valid_labels = labels.select(doc_id(), F.col("quality").cast("double"))
    valid_labels = valid_labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    targets = valid_labels.agg(F.avg("quality").alias("target"))
    targets = materialize(targets.join(docs.select(doc_id()).distinct(), "doc_id"))

    # Downsample first so that each task does not send a full-size sample to the global limit.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled_df = targets.filter(
        sample_key * targets.count() <= 1.1 * settings.sample_rows
    )
    sampled_targets_df = downsampled_df.orderBy(sample_key, "doc_id").limit(
        settings.sample_rows
    )
    sample_df = select_id_and_text(docs).join(F.broadcast(sampled_targets_df), "doc_id")
    train_df = map_texts(
        sample_df.groupBy("doc_id", "target").agg(F.min("text").alias("text")),
        lambda texts: {"features": list(text_features(texts))},
        "features array<float>",
    )
    table = train_df.toArrow().sort_by("doc_id")

    targets = table["target"].to_numpy()
    positive_rate = (targets.sum() + 1) / (len(targets) + 2)
    if len(set(targets)) < 2:
        return TextClassifier(
            None,
            float(np.log(positive_rate / (1 - positive_rate))),
            float(positive_rate),
        )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), -1)
    )
    return TextClassifier(
        *_fit_logistic(features, targets, settings.l2_penalty), float(positive_rate)
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Extract log word count, duplicate word and bigram rates, and byte and word histograms."""
    words, (data, offsets) = Words.of(texts), text_bytes(texts)
    hashes = words.hashes()
    counts = np.maximum(words.counts, 1)
    word_keys = hashes + mix_hashes(words.texts.astype(np.uint64))
    prev_hashes = np.roll(hashes, 1) * ~run_starts(words.texts)
    dup_masks = [
        duplicate_mask(dense_codes(keys))
        for keys in (word_keys, word_keys * HASH_MULTIPLIER + prev_hashes)
    ]

    def build_histogram(
        text_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        bin_counts = np.bincount(
            text_indices * n_bins + bins, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(
            bin_counts / np.maximum(bin_counts.sum(axis=1, keepdims=True), 1)
        )

    byte_text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    columns = [
        np.log1p(words.counts),
        *[words.total(is_duplicate) / counts for is_duplicate in dup_masks],
        build_histogram(
            byte_text_indices, np.minimum(data, _BYTE_CLASSES - 1), _BYTE_CLASSES
        ),
        build_histogram(
            words.texts,
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            _WORD_BUCKETS,
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on standardised features using Newton's method.

    A constant is added to each scale to avoid amplifying near-constant features.
    """
    means = features.mean(axis=0)
    scales = features.std(axis=0) + 0.05
    design = np.column_stack([np.ones(len(targets)), (features - means) / scales])
    penalties = np.append(1e-6, np.full(len(means), l2_penalty))
    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalties)
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - penalties * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    coefficients = weights[1:] / scales
    return coefficients, float(weights[0] - coefficients @ means)
