"""Executor-side steps for finding duplicate passages; see ``substring_dedup`` for the pipeline.

A word is addressed by its block and its position (``place``) within that block. Rows shuffled
between tasks hold a partition ``key`` and lists of numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskwatch.llm.batches import (
    MAX_ID,
    slice_by_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
)
from riskwatch.llm.words import (
    Words,
    coverage_mask,
    dense_codes,
    mix_hashes,
    duplicate_mask,
    window_hashes,
)


@dataclass(frozen=True)
class SubstringSettings:
    """``window_words`` is the minimum duplicate length. Other settings affect cost, not results.

    ``fan_in`` is the approximate maximum number of postings per anchor or window in one bucket.
    """

    window_words: int = 13
    anchor_words: int = 6
    block_bytes: int = 2 << 20
    bucket_bytes: int = 4 << 20
    automaton_bytes: int = 1 << 20
    passage_windows: int = 256
    fan_in: int = 1 << 15

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window_words:
            raise ValueError(
                "An anchor must have at least one word and fit into a window"
            )
        if self.fan_in < 2:
            raise ValueError("The fan-in must be at least 2")


class MergeLevel(NamedTuple):
    """One level of the tree aggregation that co-locates matching postings.

    Blocks are hash-partitioned into ``groups``, each with ``buckets`` buckets. The first level
    compares postings only within a group. At later levels, ``merged`` groups share their buckets.
    """

    groups: int
    buckets: int
    merged: int = 1

    @classmethod
    def tree(
        cls, n_blocks: int, total_bytes: int, settings: SubstringSettings
    ) -> list[MergeLevel]:
        """Build the levels for the given block count and text size; the last merges all groups."""
        n_groups = math.ceil(n_blocks / settings.fan_in) or 1
        levels = [
            cls(
                n_groups, math.ceil(total_bytes / n_groups / settings.bucket_bytes) or 1
            )
        ]
        while (n_merged := levels[-1].merged) < n_groups:
            levels.append(
                levels[-1]._replace(merged=min(n_merged * settings.fan_in, n_groups))
            )
        return levels

    def posted(self, hashes: np.ndarray, **postings: np.ndarray) -> pa.Table:
        """Group postings by bucket. Their keys from the previous level can be used as ``hashes``."""
        group_ids = _hash_partition(postings["block"], self.groups)
        target_groups = (
            group_ids
            - group_ids % self.merged
            + _hash_partition(postings["fingerprint"], self.merged)
        )
        return _pack_by_key(
            target_groups * self.buckets + (hashes % self.buckets).astype(np.int64),
            **postings,
        )


class Block:
    """The documents of one stored block, split into words."""

    def __init__(self, row: pa.Table, settings: SubstringSettings) -> None:
        docs = pa.ipc.open_stream(row["content"][0].as_buffer()).read_next_batch()
        self.number = row["key"][0].as_py()
        self.settings = settings
        self.doc_ids = docs["doc_id"]
        self.words = Words.of(docs["text"])

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each word position."""
        return self.doc_ids.fill_null(MAX_ID).to_numpy()[self.words.texts[positions]]

    def windows(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each window and of its anchor (minimizer, or lowest-hash n-gram)."""
        window_words = self.settings.window_words
        anchor_words = self.settings.anchor_words
        starts = np.flatnonzero(self.words.remaining() >= window_words)
        if not len(starts):
            return starts, starts
        ngram_starts = np.arange(len(word_hashes) - anchor_words + 1)
        ngram_hashes = window_hashes(word_hashes, ngram_starts, anchor_words)
        candidate_hashes = np.lib.stride_tricks.sliding_window_view(
            ngram_hashes, window_words - anchor_words + 1
        )
        return starts, starts + candidate_hashes.argmin(axis=1)[starts]


def to_blocks(
    settings: SubstringSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise whole documents into compressed blocks, each with its uncompressed ``size``."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for docs in split_batches(batches, settings.block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_batch(docs)
        yield pa.record_batch(
            {"content": [sink.getvalue().to_pybytes()], "size": [docs.nbytes]}
        )


def anchor_postings(block: Block, level: MergeLevel) -> pa.Table:
    """Return the block's anchor postings.

    Within a bucket, a 32-bit fingerprint is selective enough for candidate generation.
    """
    word_hashes = block.words.hashes()
    _, anchor_positions = block.windows(word_hashes)
    positions = anchor_positions[run_starts(anchor_positions)]
    hashes = window_hashes(word_hashes, positions, block.settings.anchor_words)
    hashes, positions, _ = _deduplicate_postings(block, mix_hashes(hashes), positions)
    return level.posted(
        hashes,
        fingerprint=(hashes >> np.uint64(32)).astype(np.int32),
        block=np.full(len(positions), block.number),
        place=positions.astype(np.int32),
    )


def earliest_postings(bucket: pa.Table, level: MergeLevel) -> pa.Table:
    """Reduce a bucket for the next ``level``: one posting per anchor, the smallest id per window."""
    column_names = [name for name in bucket.column_names if name != "key"]
    postings = dict(
        zip(column_names, _flatten_columns(bucket, *column_names), strict=True)
    )
    codes = dense_codes(postings["fingerprint"])
    ranks = postings.get("doc_id", np.arange(len(codes)))
    min_ranks = np.full(len(codes), MAX_ID)
    np.minimum.at(min_ranks, codes, ranks)
    selected = np.flatnonzero(ranks == min_ranks[codes])
    keys = np.full(len(selected), bucket["key"][0].as_py())
    return level.posted(
        keys, **{name: values[selected] for name, values in postings.items()}
    )


def recurring_anchors(bucket: pa.Table) -> pa.Table:
    """Return the positions of anchors that occur more than once in the bucket, grouped by block."""
    fingerprints, block_ids, positions = _flatten_columns(
        bucket, "fingerprint", "block", "place"
    )
    _, codes, counts = np.unique(fingerprints, return_inverse=True, return_counts=True)
    is_recurring = counts[codes] > 1
    return _pack_by_key(block_ids[is_recurring], place=positions[is_recurring])


def window_postings(block: Block, anchors: pa.Table, level: MergeLevel) -> pa.Table:
    """Return postings for windows with a recurring anchor, as only those can be duplicates."""
    word_hashes = block.words.hashes()
    starts, anchor_positions = block.windows(word_hashes)
    positions = starts[np.isin(anchor_positions, *_flatten_columns(anchors, "place"))]
    hashes = window_hashes(word_hashes, positions, block.settings.window_words)
    hashes, positions, is_standalone = _deduplicate_postings(block, hashes, positions)
    return level.posted(
        hashes,
        doc_id=block.ids_at(positions),
        alone=is_standalone,
        block=np.full(len(positions), block.number),
        place=positions.astype(np.int32),
        fingerprint=hashes.view(np.int64),
    )


def passage_requests(bucket: pa.Table) -> pa.Table:
    """For each occurrence of a window after its first document, request the previous one's text.

    Using the previous occurrence rather than the first means each is requested at most once per
    level, so a very common passage does not skew the load towards one block.
    """
    columns = _flatten_columns(
        bucket, "alone", "place", "block", "doc_id", "fingerprint"
    )
    order = np.lexsort(columns)
    is_standalone, positions, block_ids, doc_ids, fingerprints = (
        column[order] for column in columns
    )
    is_first = run_starts(fingerprints)
    duplicate_indices = np.flatnonzero(
        doc_ids > doc_ids[is_first][is_first.cumsum() - 1]
    )
    duplicate_indices = duplicate_indices[
        np.lexsort((positions[duplicate_indices], block_ids[duplicate_indices]))
    ]
    return _pack_by_key(
        block_ids[duplicate_indices - 1],
        place=positions[duplicate_indices - 1],
        asker=block_ids[duplicate_indices],
        asker_place=positions[duplicate_indices],
        alone=is_standalone[duplicate_indices],
    )


def requested_passages(block: Block, requests: pa.Table) -> pa.Table:
    """Merge windows that are consecutive in both blocks into passages, keyed by requesting block."""
    requesters, requester_positions, positions, is_standalone = _flatten_columns(
        requests, "asker", "asker_place", "place", "alone"
    )
    segment_ids = np.where(
        is_standalone, -1 - positions, positions // block.settings.passage_windows
    )
    order = np.lexsort((positions, requester_positions - positions, requesters))
    requesters = requesters[order]
    requester_positions = requester_positions[order]
    positions = positions[order]
    diagonals = requester_positions - positions
    offsets = positions - np.arange(len(positions))
    starts = np.flatnonzero(
        run_starts(requesters, diagonals, offsets, segment_ids[order])
    )
    lengths = np.diff(starts, append=len(positions)) + block.settings.window_words - 1
    words = block.words.vocabulary.take(
        block.words.codes[concat_ranges(positions[starts], lengths)]
    )
    passages = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), words), " "
    )
    return pa.table(
        {
            "key": requesters[starts],
            "place": requester_positions[starts],
            "passage": passages,
        }
    )


def without_passages(block: Block, passages: pa.Table) -> pa.Table:
    """Remove duplicate passages from the block using Aho-Corasick matching.

    A passage is a duplicate in the document that requested it, and so in all with a greater id.
    """
    words = block.words
    passages_with_ids = passages.append_column(
        "id", [block.ids_at(passages["place"].to_numpy())]
    )
    distinct_passages = passages_with_ids.group_by(
        "passage", use_threads=False
    ).aggregate([("id", "min")])
    starts, ends, passage_indices = _find_occurrences(
        block, distinct_passages["passage"].combine_chunks()
    )
    is_duplicate = (
        block.ids_at(starts) >= distinct_passages["id_min"].to_numpy()[passage_indices]
    )
    is_duplicate &= words.texts[starts] == words.texts[ends - 1]
    is_removed = coverage_mask(
        starts[is_duplicate], ends[is_duplicate], len(words.codes)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_removed": words.total(is_removed),
            "kept_text": words.joined(~is_removed),
        }
    )


def _find_occurrences(
    block: Block, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, exclusive end and passage index of every whole-word match in the block."""
    words = block.words.vocabulary.take(block.words.codes)
    block_text = f" {pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), ' ')[0].as_py()} "
    matches = [np.empty((0, 2), np.int64)]
    for shard in slice_by_bytes(passages, block.settings.automaton_bytes):
        automaton = ahocorasick.Automaton()
        for passage_idx, passage in enumerate(passages[shard].to_pylist(), shard.start):
            automaton.add_word(f" {passage} ", passage_idx)
        automaton.make_automaton()
        matches.append(np.fromiter(automaton.iter(block_text), (np.int64, 2)))
    end_offsets, passage_indices = np.concatenate(matches).T
    start_offsets = (
        end_offsets - pc.utf8_length(passages).to_numpy()[passage_indices] - 1
    )
    space_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    return (
        space_offsets.searchsorted(start_offsets),
        space_offsets.searchsorted(end_offsets),
        passage_indices,
    )


def _deduplicate_postings(
    block: Block, hashes: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Return the hashes and positions to emit, and a mask of those to request individually.

    Each hash is emitted once per block, for its earliest document. If it recurs in that document,
    the posting represents all those positions, so it must not be merged into a longer passage. When
    a hash recurs in the block, all its occurrences are also emitted under a hash salted with the
    block id. A bucket thus receives at most one posting per block for a hash, or those of one block.
    """
    order = np.argsort(block.ids_at(positions), kind="stable")
    hashes = hashes[order]
    positions = positions[order]
    codes = dense_codes(hashes)
    doc_ids = block.ids_at(positions)
    is_first = ~duplicate_mask(codes)
    is_recurring = np.bincount(codes)[codes] > 1
    is_standalone = np.bincount(codes[doc_ids == doc_ids[is_first][codes]]) > 1
    salted_hashes = mix_hashes(hashes[is_recurring] + np.uint64(block.number + 1))
    return [
        np.append(hashes[is_first], salted_hashes),
        np.append(positions[is_first], positions[is_recurring]),
        np.append(is_standalone, np.zeros(len(salted_hashes), bool)),
    ]


def _hash_partition(values: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix_hashes(values.astype(np.uint64)) % n_partitions).astype(np.int64)


def _pack_by_key(keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_starts(keys[order]))
    offsets = np.append(group_starts, len(keys))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table({"key": keys[order[group_starts]].astype(np.int64), **list_columns})


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy(False) for name in names]
