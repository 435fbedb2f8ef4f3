"""Test exact deduplication and its trie against dict-based reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskwatch.llm.exact_dedup import (
    TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskwatch.llm.patricia import DedupTrie
from tests.llm.corpus import (
    SAMPLE_TEXT,
    collect_multiset,
    id_rank,
    edge_case_rows,
    random_text,
    make_dataframe,
)

ROWS = [
    *[
        (n, SAMPLE_TEXT if n % 3 == 0 else random_text(3, n % 40, 4))
        for n in range(1, 300)
    ],
    *[(300, "a b"), (301, "a\tb"), (302, "a \r\n b"), (303, " a b"), (304, "a\u00a0b")],
    *edge_case_rows(),
]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return ids_by_text


@given(st.lists(st.tuples(st.text("abc", max_size=6), st.none() | st.integers(-5, 5))))
def test_trie_tracks_min_doc_id_and_count_per_key(entries):
    trie, ids_by_key = DedupTrie(), defaultdict(list)
    for text, doc_id in entries:
        trie.insert(text.encode(), doc_id, 2)
        ids_by_key[text.encode()].append(doc_id)
    target_size = trie.size // 2
    spilled = list(trie.spill(target_size))
    assert trie.size <= target_size
    assert Counter([*spilled, *trie.entries()]) == Counter(
        (key, min(ids, key=id_rank), 2 * len(ids)) for key, ids in ids_by_key.items()
    )


@pytest.mark.parametrize(
    ("trie_bytes", "hashes_collide"), [(TRIE_BYTES, False), (1000, False), (1000, True)]
)
def test_duplicate_groups_are_exact_despite_spills_and_hash_collisions(
    spark, monkeypatch, trie_bytes, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda length, _: length)
    expected = Counter(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups().items()
        for keep_id in [min(ids, key=id_rank)]
        for doc_id in ids
    )
    assert (
        collect_multiset(find_exact_duplicates(make_dataframe(spark, ROWS), trie_bytes))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_dataframe(spark, ROWS * 2)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and not collect_multiset(
        deduped_df
    ) - collect_multiset(docs)
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (min(ids, key=id_rank),) for ids in groups().values()
    )


def test_treats_invalid_utf8_as_replacement_characters(spark):
    docs = spark.sql("VALUES (1, string(x'61ff')), (2, 'a\ufffd')").toDF(
        "doc_id", "text"
    )
    assert collect_multiset(
        find_exact_duplicates(docs), "doc_id", "keep_id"
    ) == Counter([(1, 1), (2, 1)])
