"""Cross-document substring deduplication with sharded Aho-Corasick automata.

The corpus is materialized as blocks of a few megabytes and processed in four stages:

1. Shuffle anchors to find all candidate duplicate windows. Identical windows share an anchor, and
   there are about a fifth as many anchors as windows.
2. Compare the candidates' 64-bit fingerprints to confirm which occur in an earlier document.
3. In the block with the earlier occurrence, merge those windows into passages and send their words.
4. In each block, compile the received passages into automata and stream all documents through
   them. Only exact word-for-word matches are removed.

The automata are sharded by the documents that need them, so each document is streamed once and the
work scales linearly with the corpus. No stage collects all occurrences of a frequent passage: each
block emits one posting for it, and postings are merged in a tree where each level forwards only the
earliest document. With the default settings, one level handles 64 GB of text and two handle 2 PB.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.passages import (
    Block,
    MergeLevel,
    SubstringSettings,
    anchor_postings,
    earliest_postings,
    passage_requests,
    recurring_anchors,
    requested_passages,
    to_blocks,
    window_postings,
    without_passages,
)
from riskwatch.llm.tables import select_id_and_text
from riskwatch.session import materialize

_POSITIONS_SCHEMA = "key long, place array<int>"
_ANCHORS_SCHEMA = f"{_POSITIONS_SCHEMA}, block array<long>, fingerprint array<int>"
_WINDOWS_SCHEMA = (
    f"{_POSITIONS_SCHEMA}, alone array<boolean>, block array<long>, doc_id array<long>, "
    "fingerprint array<long>"
)
_REQUESTS_SCHEMA = f"{_POSITIONS_SCHEMA}, alone array<boolean>, asker array<long>, asker_place array<int>"
_PASSAGES_SCHEMA = "key long, place int, passage string"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Deduplicate passages, returning ``n_words``, ``n_removed`` and ``kept_text`` per document.

    A word is removed if it is in a window that also occurs in a document with a smaller ``doc_id``.
    ``kept_text`` is the remaining words joined by spaces. Windows are matched against the original
    input, before any removal. Null or empty texts have no words. Rows with the same id are not
    deduplicated against each other, and null ids are ordered after all other ids. Returns one row
    per input row. Other input columns are dropped.
    """
    build_blocks = partial(to_blocks, settings)
    blocks_df = select_id_and_text(docs).mapInArrow(
        build_blocks, "content binary, size long"
    )
    blocks_df = materialize(
        blocks_df.withColumn("key", F.monotonically_increasing_id())
    )
    n_blocks, total_size = blocks_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    first_level, *upper_levels = MergeLevel.tree(n_blocks, total_size, settings)

    def apply_per_block(
        func: Callable[[Block, pa.Table], pa.Table], df: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = blocks_df.groupBy("key").cogroup(df.groupBy("key"))
        return cogrouped.applyInArrow(
            lambda block_row, rows: func(Block(block_row, settings), rows), schema
        )

    anchors_df = blocks_df.groupBy("key").applyInArrow(
        lambda block_row: anchor_postings(Block(block_row, settings), first_level),
        _ANCHORS_SCHEMA,
    )
    candidates_df = _apply_per_bucket(
        anchors_df, upper_levels, recurring_anchors, _POSITIONS_SCHEMA
    )
    windows_df = apply_per_block(
        partial(window_postings, level=first_level), candidates_df, _WINDOWS_SCHEMA
    )
    requests_df = _apply_per_bucket(
        windows_df, upper_levels, passage_requests, _REQUESTS_SCHEMA
    )
    passages_df = apply_per_block(requested_passages, requests_df, _PASSAGES_SCHEMA)
    return apply_per_block(without_passages, passages_df, _RESULT_SCHEMA)


def _apply_per_bucket(
    postings_df: DataFrame,
    upper_levels: list[MergeLevel],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket of postings at every merge tree level and union the results."""

    def merge_postings(df: DataFrame, level: MergeLevel) -> DataFrame:
        buckets = df.groupBy("key")
        return buckets.applyInArrow(
            lambda bucket: earliest_postings(bucket, level), df.schema
        )

    level_dfs = accumulate(upper_levels, merge_postings, initial=postings_df)
    result_dfs = [df.groupBy("key").applyInArrow(func, schema) for df in level_dfs]
    return reduce(DataFrame.union, result_dfs)
