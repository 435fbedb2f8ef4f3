"""Document quality scoring with hierarchical empirical Bayes over hosts and paths.

The text classifier predicts each document's probability of good quality. These scores are modelled
as a global mean plus a host effect, a path effect nested within the host, and noise. The three
variance components are estimated from all documents by the method of moments (Jewell's
hierarchical credibility model). A host's posterior is shrunk toward the global mean and a path's
toward its host's, with stronger shrinkage for smaller groups.

The path posterior then replaces the training base rate as the prior for the document's score. It
is a leave-one-out estimate, so the document's own evidence is not counted twice.

Only partial aggregates per path and host are shuffled, and only totals are collected to the driver.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.tables import doc_id, lookup, materialize, text_or_empty
from riskwatch.llm.text_classifier import TextClassifier

# Clip the site prior away from 0 and 1 so that a document's text can still outweigh it.
_PRIOR_LIMIT = 0.01

# Keeps the noise variance positive when scores are constant within every path.
_MIN_NOISE_VARIANCE = 1e-6


class HierarchicalModel(NamedTuple):
    """The global ``mean`` and the between-host, between-path and within-path variances."""

    mean: float
    between_hosts: float
    between_paths: float
    noise: float

    def precision(self, count: Column) -> Column:
        """Return the precision of a ``count``-document path mean as an estimate of the host mean."""
        return count / (self.noise + count * self.between_paths)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and top-level directory, or nulls if it is not a URL."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ``text_score``, ``host_posterior``, ``path_posterior``, ``score`` and ``kept``.

    A document is kept if ``score >= threshold``. Null or blank texts score 0, have null posteriors
    and are excluded from the site statistics. Null hosts form one group, as do null paths within a
    host. Each input row is counted and yields one output row, even for null or duplicate ids. Other
    input columns are dropped.
    """
    site = F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    keyed_df = docs.select(
        doc_id(),
        F.to_json(site.dropFields("path")).alias("host"),
        F.to_json(site).alias("path"),
        text_or_empty(),
    )
    scored_df = materialize(classifier.log_odds(keyed_df)).withColumn(
        "own", _sigmoid(F.col("log_odds"))
    )
    text_score = F.col("own")
    count = F.col("count")
    total = F.col("total")
    aggs = [
        F.count(text_score).alias("count"),
        F.sum(text_score).alias("total"),
        F.var_pop(text_score).alias("spread"),
    ]
    path_stats_df = materialize(
        scored_df.filter(text_score.isNotNull()).groupBy("host", "path").agg(*aggs)
    )
    model = fit_hierarchical_model(path_stats_df)
    site_stats_df = lookup(
        path_stats_df, _host_sums(path_stats_df, model), "host"
    ).drop("host")

    loo_count = count - 1
    loo_mean = F.zeroifnull(F.try_divide(total - text_score, count - 1))
    full_precision = model.precision(count)
    loo_precision = model.precision(loo_count)
    host_posterior = _posterior_mean(
        F.lit(model.mean),
        model.between_hosts,
        F.col("weight") - full_precision + loo_precision,
        F.col("weighted") - full_precision * total / count + loo_precision * loo_mean,
    )
    path_posterior = _posterior_mean(
        host_posterior,
        model.between_paths,
        loo_count / model.noise,
        (total - text_score) / model.noise,
    )
    prior = F.least(
        F.greatest(path_posterior, F.lit(_PRIOR_LIMIT)), F.lit(1 - _PRIOR_LIMIT)
    )
    log_likelihood_ratio = F.col("log_odds") - math.log(
        classifier.good_share / (1 - classifier.good_share)
    )
    score = F.zeroifnull(_sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))))
    return lookup(scored_df, site_stats_df, "path", "left").select(
        "doc_id",
        F.zeroifnull(text_score).alias("text_score"),
        F.when(text_score.isNotNull(), host_posterior).alias("host_posterior"),
        path_posterior.alias("path_posterior"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def fit_hierarchical_model(path_stats_df: DataFrame) -> HierarchicalModel:
    """Fit moment estimates from per-path ``host``, ``count``, ``total`` and ``spread`` (variance).

    A variance component that is unidentifiable or negative is set to 0, fully pooling that level.
    """
    count, total = F.col("count"), F.col("total")
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum(count * F.col("spread")).alias("within"),
        F.sum(count - 1).alias("within_freedom"),
        (F.sum(total**2 / count) - F.sum(total) ** 2 / F.sum(count)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(count) - F.sum(count**2) / F.sum(count)).alias("size"),
    )
    sums = host_stats_df.agg(
        *[F.sum(name).alias(name) for name in host_stats_df.columns[1:]]
    ).first()
    if not sums.within_freedom:
        # No path has more than one document, so site effects cannot be separated from noise.
        return HierarchicalModel(
            path_stats_df.agg(F.avg(total)).first()[0] or 0.0, 0.0, 0.0, 1.0
        )
    noise = max(sums.within / sums.within_freedom, _MIN_NOISE_VARIANCE)
    between_paths = _variance(sums.between - sums.between_freedom * noise, sums.size)
    model = HierarchicalModel(0.0, 0.0, between_paths, noise)

    weight = F.col("weight")
    weighted_sum = F.col("weighted")
    between_sum_squares = F.sum(weighted_sum**2 / weight) - F.sum(
        weighted_sum
    ) ** 2 / F.sum(weight)
    mean, excess_sum_squares, effective_size = (
        _host_sums(path_stats_df, model)
        .agg(
            F.sum(weighted_sum) / F.sum(weight),
            between_sum_squares - (F.count("*") - 1),
            F.when(F.count("*") > 1, F.sum(weight) - F.sum(weight**2) / F.sum(weight)),
        )
        .first()
    )
    return model._replace(
        mean=mean, between_hosts=_variance(excess_sum_squares, effective_size)
    )


def _host_sums(path_stats_df: DataFrame, model: HierarchicalModel) -> DataFrame:
    precision = model.precision(F.col("count"))
    return path_stats_df.groupBy("host").agg(
        F.sum(precision).alias("weight"),
        F.sum(precision * F.col("total") / F.col("count")).alias("weighted"),
    )


def _variance(excess_sum_squares: float, effective_size: float | None) -> float:
    return max(excess_sum_squares / effective_size, 0.0) if effective_size else 0.0


def _posterior_mean(
    prior: Column, variance: float, precision: Column, weighted_sum: Column
) -> Column:
    """Compute the posterior mean from the data's total precision and precision-weighted sum."""
    return (prior + variance * weighted_sum) / (1 + variance * precision)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
