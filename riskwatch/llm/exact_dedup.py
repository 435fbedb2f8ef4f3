"""Exact deduplication that compares the full bytes of each text using Patricia tries.

Texts are partitioned by length and content hash. Each partition inserts its texts into a compressed
radix trie whose terminal nodes hold the smallest ``doc_id``. The same trie acts as a map-side
combiner, so each task shuffles only a few rows even for a very large duplicate group.

A trie that exceeds its memory budget spills its largest subtrees downstream. Before the shuffle,
spills are partial counts, which the final aggregation sums. After it, rows are sorted by a hash of
length and content, and spills happen only between hash groups, so spilled entries are final. The
tries need no local disk.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.llm.batches import ROW_BYTES, SLICE_BYTES, split_batches
from riskwatch.llm.patricia import Entry, DedupTrie
from riskwatch.llm.tables import doc_id, select_kept_rows, lookup, text_or_empty

TRIE_BYTES = 64 << 20

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they match after collapsing each whitespace run to one space; null is
    treated as empty. ``keep_id`` is the group's smallest ``doc_id``, and is null only if all its
    ids are null. Identical rows all count towards ``group_size`` and get the same result. Other
    columns are dropped.
    """
    doc_digests = docs.select(doc_id(), F.sha2(_normalised_text(), 256).alias("digest"))
    groups = _aggregate_duplicates(docs, trie_bytes).toDF(
        "digest", "keep_id", "group_size"
    )
    return lookup(doc_digests, groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Keep exactly one row per duplicate group, with all columns, even if rows are identical."""
    return select_kept_rows(
        docs, F.sha2(_normalised_text(), 256), _aggregate_duplicates(docs, trie_bytes)
    )


def _normalised_text() -> Column:
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ").cast("binary")


def _aggregate_duplicates(docs: DataFrame, trie_bytes: int) -> DataFrame:
    """Return the ``digest``, smallest ``doc_id`` and count of ``rows`` for each distinct text."""
    text_hash = F.xxhash64(F.length("text"), "text")
    return (
        docs.select(_normalised_text().alias("text"), doc_id(), F.lit(1).alias("rows"))
        .withColumn("class", text_hash)
        .mapInArrow(
            partial(_partial_aggregate, trie_bytes),
            "text binary, doc_id long, rows long",
        )
        .withColumn("class", text_hash)
        .repartition(F.length("text"), "class")
        .sortWithinPartitions("class")
        .mapInArrow(
            partial(_final_aggregate, trie_bytes),
            "digest string, doc_id long, rows long",
        )
    )


def _partial_aggregate(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        _merge_entries(batches, trie_bytes), pa.field("text", pa.binary())
    )


def _final_aggregate(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = _merge_entries(batches, trie_bytes)
    hashed_entries = (
        (hashlib.sha256(text).hexdigest(), keep_id, count)
        for text, keep_id, count in entries
    )
    return _to_record_batches(hashed_entries, pa.field("digest", pa.string()))


def _merge_entries(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[Entry]:
    trie, previous_hash = DedupTrie(), None
    for batch in split_batches(batches):
        for text, keep_id, count, text_hash in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if trie.size > trie_bytes and text_hash != previous_hash:
                yield from trie.spill(trie_bytes // 2)
            trie.insert(text, keep_id, count)
            previous_hash = text_hash
    yield from trie.entries()


def _to_record_batches(
    entries: Iterable[tuple], key_field: pa.Field
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct([key_field, ("doc_id", pa.int64()), ("rows", pa.int64())])
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry[0]) + ROW_BYTES
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
