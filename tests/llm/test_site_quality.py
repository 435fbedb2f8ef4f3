"""Test the quality classifier on held-out labels and its hierarchical model against a matrix solution."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwatch.llm.queries import quality_scores
from riskwatch.llm.site_quality import (
    classify_quality,
    fit_hierarchical_model,
    host_and_path,
)
from riskwatch.llm.text_classifier import ClassifierSettings, fit_text_classifier
from tests.llm.corpus import (
    SAMPLE_TEXT,
    collect_multiset,
    edge_case_rows,
    make_dataframe,
)

SITES_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"

# Stub for a fitted model: parses each text as its probability of being high quality.
STUB_CLASSIFIER = SimpleNamespace(
    good_share=0.5,
    log_odds=lambda docs: docs.withColumn(
        "log_odds", F.expr("ln(double(text) / (1 - double(text)))")
    ).drop("text"),
)


def classify_rows(spark, rows):
    result = classify_quality(
        make_dataframe(spark, rows, SITES_SCHEMA),
        STUB_CLASSIFIER,
        F.col("host"),
        F.col("path"),
    )
    return {row.doc_id: row for row in result.collect()}


def fit_hierarchy_from_rows(spark, rows):
    scored = spark.createDataFrame(rows, SITES_SCHEMA).withColumn(
        "own", F.col("text").cast("double")
    )
    path_stats = scored.groupBy("host", "path").agg(
        F.count("*"), F.sum("own"), F.var_pop("own")
    )
    return fit_hierarchical_model(
        path_stats.toDF("host", "path", "count", "total", "spread")
    )


def random_sites(num_hosts):
    rng, rows = np.random.default_rng(3), []
    for host in range(num_hosts):
        host_mean = rng.normal(0.5, 0.08)
        for path in range(rng.integers(1, 6)):
            scores = rng.normal(rng.normal(host_mean, 0.04), 0.05, rng.integers(1, 7))
            rows += [(str(score), f"host{host}", f"path{path}") for score in scores]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_predicts_held_out_labels(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.01" / "documents.parquet"
    )
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    labels.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    scores = quality_scores(spark, tmp_path)
    confusion = collect_multiset(
        scores.join(labels.filter("doc_id % 3 = 0"), "doc_id"), "quality", "kept"
    )
    assert confusion[1, True] >= 0.98 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.8 * (confusion[0, False] + confusion[0, True]) > 0


def test_fit_recovers_variance_components(spark):
    model = fit_hierarchy_from_rows(spark, random_sites(600))
    assert tuple(model) == pytest.approx((0.5, 0.08**2, 0.04**2, 0.05**2), rel=0.15)


def test_posterior_matches_leave_one_out_best_linear_prediction(spark):
    rows = random_sites(12)
    model = fit_hierarchy_from_rows(spark, rows)
    results = classify_rows(spark, rows)
    _, doc_scores, hosts, paths = map(np.array, zip(*rows, strict=True))
    same_host = hosts[:, None] == hosts
    site_covariance = same_host * (
        model.between_hosts + model.between_paths * (paths[:, None] == paths)
    )
    covariance = site_covariance + model.noise * np.eye(len(rows))
    doc_scores = doc_scores.astype(float)
    for i in range(len(rows)):
        is_other = np.arange(len(rows)) != i
        weights = np.linalg.solve(
            covariance[is_other][:, is_other], doc_scores[is_other] - model.mean
        )
        prior = model.mean + site_covariance[i, is_other] @ weights
        odds = doc_scores[i] / (1 - doc_scores[i]) * prior / (1 - prior)
        assert results[i].path_posterior == pytest.approx(prior)
        assert results[i].score == pytest.approx(odds / (1 + odds))


def test_site_prior_decides_borderline_documents_and_is_weaker_for_sparse_sites(spark):
    sites = {"good": ["0.9", "0.6"] * 20, "sparse": ["0.75"], None: ["0.1", "0.4"] * 20}
    rows = [(-1, text, host, None) for host, texts in sites.items() for text in texts]
    rows += [(doc_id, "0.5", host, None) for doc_id, host in enumerate(sites)] + [
        (9, "0.99", None, None)
    ]
    results = classify_rows(spark, rows)
    assert 0.75 > results[0].score > results[1].score > 0.5 > results[2].score > 0.25
    assert [results[doc_id].kept for doc_id in (0, 2, 9)] == [True, False, True]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(904, 1)],
        [(904, 1), (904, 1), (909, 0), (906, 0), (906, 1), (None, 0), (901, None)],
    ],
    ids=["no labels", "one class", "odd labels"],
)
def test_edge_case_rows_get_one_score_each(spark, labels):
    docs = make_dataframe(spark, edge_case_rows())
    classifier = fit_text_classifier(docs, make_dataframe(spark, labels, LABELS_SCHEMA))
    results = classify_quality(docs, classifier, F.lit(None), F.col("doc_id")).collect()
    assert len(results) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in results
    )
    blank_doc_results = [
        tuple(row)[1:] for row in results if row.doc_id in (901, 902, 903)
    ]
    assert blank_doc_results == [(0, None, None, 0, False)] * 3


def test_fit_respects_sample_size_limit(spark):
    docs = make_dataframe(spark, [(n, SAMPLE_TEXT) for n in range(300)])
    labels = make_dataframe(spark, [(n, 1) for n in range(600)], LABELS_SCHEMA)
    good_share = fit_text_classifier(
        docs, labels, ClassifierSettings(sample_rows=50)
    ).good_share
    assert 41 / 42 <= good_share <= 51 / 52


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://Blog.Example.com/en/7?x=/y/",
        "http://example.org/page",
        "no url",
        None,
    ]
    result = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *host_and_path(F.col("url"))
    )
    expected = [
        ("blog.example.com", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
    assert list(map(tuple, result.collect())) == expected
