"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskwatch.llm.passages import MergeLevel, SubstringSettings, earliest_postings
from riskwatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    id_rank,
    edge_case_rows,
    random_text,
    random_words,
    make_dataframe,
    split_words,
)

TINY_SETTINGS = SubstringSettings(
    block_bytes=6000, bucket_bytes=100_000, automaton_bytes=1500, passage_windows=7
)


def brute_force_dedup(rows, window_size=13):
    def iter_windows(words):
        return enumerate(
            zip(*[words[offset:] for offset in range(window_size)], strict=False)
        )

    first_doc_by_window, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: id_rank(row[0])):
        words, removed_positions = split_words(text), set()
        for start, window in iter_windows(words):
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                removed_positions.update(range(start, start + window_size))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return results


def overlapping_text_rows():
    """Build overlapping excerpts, with a shared passage in every third text, plus repetitive texts."""
    rng = random.Random(7)
    source_words = random_words(600, 1)
    shared_passage = random_text(30, 2)
    texts = []
    for i in range(150):
        starts = [rng.randrange(560) for _ in range(3)]
        parts = [
            " ".join(source_words[start : start + rng.randint(10, 40)])
            for start in starts
        ]
        parts += [
            random_text(rng.randint(0, 20), 100 + i),
            shared_passage * (i % 3 == 0),
        ]
        texts.append(
            rng.choice([" ", "\n", " é😀 "]).join(rng.sample(parts, 5) + parts[:1])
        )
    texts += [random_text(200, seed, 2) for seed in range(20)]
    texts += ["la " * count for count in (12, 13, 14, 3000, 40)]
    return [
        *zip(rng.sample(range(500), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SubstringSettings(),
        TINY_SETTINGS,
        replace(TINY_SETTINGS, fan_in=3, bucket_bytes=40_000),
    ],
    ids=["production", "tiny shards", "several levels"],
)
def test_dedup_matches_brute_force(spark, settings):
    rows = overlapping_text_rows()
    rows += rows[:30]
    assert collect_multiset(
        remove_repeated_passages(make_dataframe(spark, rows), settings)
    ) == brute_force_dedup(rows)


def test_sample_corpus_dedup_matches_brute_force(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    assert collect_multiset(remove_repeated_passages(docs)) == brute_force_dedup(
        docs[["doc_id", "text"]].collect()
    )


def test_bucket_size_is_bounded_when_anchor_occurs_in_every_block():
    num_blocks = 20_000
    first_level, *later_levels = MergeLevel.tree(
        num_blocks, num_blocks << 21, SubstringSettings(fan_in=50)
    )
    fingerprints = np.full(num_blocks, 12345)
    postings = [
        first_level.posted(
            fingerprints.astype(np.uint64),
            fingerprint=fingerprints,
            block=np.arange(num_blocks),
        )
    ]
    for level in [*later_levels, later_levels[-1]]:
        table = pa.concat_tables(postings)
        buckets = [
            table.filter(pc.equal(table["key"], key)) for key in table["key"].unique()
        ]
        assert max(len(pc.list_flatten(bucket["block"])) for bucket in buckets) <= 100
        postings = [earliest_postings(bucket, level) for bucket in buckets]
    assert len(buckets) == 1


def test_passage_matching_respects_word_and_document_boundaries(spark):
    words = random_words(13, 1)
    passage = " ".join(words)
    head = " ".join(words[:6])
    tail = " ".join(words[6:])
    rows = [
        *enumerate(
            [passage, f"a {passage} b", f"x{passage}", f"{passage}x", head, tail]
        )
    ]
    result = remove_repeated_passages(make_dataframe(spark, rows, partitions=1))
    assert collect_multiset(result.filter("n_removed > 0")) == Counter(
        [(1, 15, 13, "a b")]
    )


def test_custom_window_size(spark):
    rows = overlapping_text_rows()[:60]
    settings = SubstringSettings(window_words=3, anchor_words=3)
    assert collect_multiset(
        remove_repeated_passages(make_dataframe(spark, rows), settings)
    ) == brute_force_dedup(rows, 3)
    with pytest.raises(ValueError, match="anchor"):
        SubstringSettings(window_words=3)
