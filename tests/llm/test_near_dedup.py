"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from riskwatch.llm import near_dedup
from riskwatch.llm.bottom_k import NearDuplicateSettings
from riskwatch.llm.components import connected_components
from riskwatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    collect_multiset,
    id_rank,
    edge_case_rows,
    random_text,
    random_words,
    make_dataframe,
    split_words,
)


def shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(rows):
    """Return each row's shingle count and the row indices in its cluster."""
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return list(map(len, shingle_sets)), clusters


def min_doc_id(rows, cluster):
    return min((rows[member][0] for member in cluster), key=id_rank)


def expected_report(rows):
    return Counter(
        (
            doc_id,
            shingle_count,
            min_doc_id(rows, cluster),
            doc_id == min_doc_id(rows, cluster),
        )
        for (doc_id, _), shingle_count, cluster in zip(
            rows, *brute_force_clusters(rows), strict=True
        )
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def near_duplicate_rows():
    """Build groups of successively edited texts, a long chain, and pairs near the Jaccard threshold."""
    rng, texts = random.Random(5), []
    for seed, size in enumerate((20, 40, 70, 150, 400)):
        variants = [random_words(size, seed)]
        for _ in range(50):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 1 + size // 25), rng
                )
            )
        texts += variants[1:]
    chain = random_words(500, 10)
    texts += [chain[start : start + 100] for start in range(0, 400, 12)]
    for seed in range(20, 40):
        words = random_words(404, seed)
        texts += [words, words[: 304 - seed % 2]]
    texts += [["a", "b"], ["A", "B"], ["b", "a"], ["a", "b", "a"], ["é"], ["É"]]
    doc_ids = rng.sample(range(len(texts)), len(texts))
    return [*zip(doc_ids, map(" ".join, texts), strict=True), *edge_case_rows()]


@pytest.mark.parametrize("block_shingles", [250_000, 1500])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, block_shingles):
    rows = near_duplicate_rows()
    settings = NearDuplicateSettings(block_shingles=block_shingles)
    assert collect_multiset(
        find_near_duplicates(make_dataframe(spark, rows), settings)
    ) == expected_report(rows)


def test_sample_corpus_clusters_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    assert collect_multiset(find_near_duplicates(docs)) == expected_report(
        docs.select("doc_id", "text").collect()
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = near_duplicate_rows()
    docs = make_dataframe(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    clusters = set(map(frozenset, brute_force_clusters(rows)[1]))
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        (min_doc_id(rows, cluster),) for cluster in clusters
    )


@pytest.fixture
def probes(monkeypatch):
    """Record the number of probes (texts compared with an entire cell) in each round."""
    original_links, counts = near_dedup._links, []

    def links_spy(tiled, *args):
        counts.append(tiled.filter("is_probe").count())
        return original_links(tiled, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return counts


def test_large_cluster_and_shared_template_avoid_all_pairs_comparison(spark, probes):
    rng = random.Random(2)
    original = random_words(200, 1)
    template = random_text(100, 2)
    texts = [" ".join(apply_random_edits(original, 2, rng)) for _ in range(400)]
    texts += [f"{template} {random_text(22, seed, 10**9)}" for seed in range(400)]
    assert (
        find_near_duplicates(make_dataframe(spark, list(enumerate(texts))))
        .filter("kept")
        .count()
        == 401
    )
    assert sum(probes) < 200


def test_loose_cluster_is_connected_without_probing_every_document(spark, probes):
    ring = random_words(400, 1) * 2
    rows = [(start, " ".join(ring[start : start + 300])) for start in range(400)]
    result = find_near_duplicates(
        make_dataframe(spark, rows), NearDuplicateSettings(block_shingles=8000)
    )
    assert set(collect_multiset(result, "component_id")) == {(0,)} and sum(
        probes
    ) < len(rows)


def test_lower_miss_probability_reduces_min_sketch_overlap():
    overlaps = [
        NearDuplicateSettings(miss_probability=p).least_overlap()
        for p in (0.5, 1e-7, 0)
    ]
    assert overlaps == [48, 29, 1]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(900, n) for n in range(500, 600)],
        (7, 7),
    ]
    roots = connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    expected = [(n, 0) for n in range(1, 150)] + [
        (n, 500) for n in [*range(501, 600), 900]
    ]
    assert collect_multiset(roots) == Counter(expected)
