"""Pack tokenised documents into sequences that fit a fixed context window.

Documents are tokenised once and stored as pieces: full windows and a shorter tail. Only the
histogram of piece lengths is collected to the driver, where ``packing_plan`` turns it into patterns.
Each piece is then positioned by its rank among pieces of the same length. That rank is its rank
within its partition plus the counts of preceding partitions, so even heavily skewed lengths never
need a global sort or a shuffle to a single task.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwatch.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    split_batches,
)
from riskwatch.llm.chunks import ChunkEncoder, read_tokenizer
from riskwatch.llm.library_encoder import library_encoder
from riskwatch.llm.packing_plan import Pattern, plan_patterns
from riskwatch.llm.tables import select_id_and_text, lookup, materialize
from riskwatch.session import create_small_dataframe

ID_BYTES = 4

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, rank long, token_ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "abreast",
    "first_position",
    "stride",
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    ``end_id`` is the end-of-document token. Every sequence except the last has at most ``max_gap``
    unused positions.
    """

    window: int = 2048
    end_id: int = 1
    max_gap: int = 16


def pack(
    docs: DataFrame,
    tokenizer: str | Path,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    ``start`` is the piece's token offset in its document, ``doc_tokens`` is the document's token
    count, and ``token_ids`` holds the piece's ``length`` ids as little-endian uint32 values.
    Sequence ids and the positions within each sequence are contiguous from 0. A tail is split only
    if its pattern would leave more than ``max_gap`` positions unused; such patterns are
    concatenated and split at window boundaries.

    A null or empty text yields one piece containing only ``end_id``. Every input row is packed,
    including those with null or duplicate ids; other columns are dropped. Pieces of equal length
    are positioned in input order.
    """
    spark, window = docs.sparkSession, settings.window
    encoder = cache_per_worker(spark, library_encoder, read_tokenizer(tokenizer))
    raw_pieces = select_id_and_text(docs).mapInArrow(
        partial(_split_into_pieces, encoder, settings), _PIECES_SCHEMA
    )
    pieces = materialize(raw_pieces.withColumn("task", F.spark_partition_id()))
    counts = materialize(pieces.groupBy("length", "task").count())

    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    slot_records = _generate_slots(plan_patterns(histogram), settings)
    slots = create_small_dataframe(
        spark, slot_records, dict.fromkeys(_SLOT_COLUMNS, "bigint")
    )

    repeat_idx = F.expr("(rank - first_rank) div abreast")
    idx_in_repeat = F.expr("(rank - first_rank) % abreast")
    position = (
        F.col("first_position")
        + repeat_idx * F.col("stride")
        + idx_in_repeat * F.col("length")
    )
    positioned_pieces = (
        _rank_by_length(pieces, counts, window)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("position", position)
    )
    return _split_at_window_boundaries(positioned_pieces, window)


def build_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training row per ``sequence_id``: ``piece_lengths`` and concatenated ``token_ids``.

    A sequence is padded to the window size unless its length is a power of two.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("n")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_length = (
        F.when(F.bit_count("n") == 1, F.col("n")).otherwise(window).cast("int")
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        F.col("parts.length").alias("piece_lengths"),
        F.rpad(token_ids, padded_length * ID_BYTES, padding).alias("token_ids"),
    )


def _split_into_pieces(
    encoder: Callable[[], ChunkEncoder],
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition into pieces, each ranked among the partition's pieces of that length."""
    running_counts = np.zeros(settings.window + 1, np.int64)
    for batch in split_batches(batches, 2 * SLICE_BYTES):
        encoded = encoder().encode(batch["text"])
        doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_tokens - 1), settings.end_id
        )
        pieces_per_doc = -(-doc_tokens // settings.window)
        doc_indices = np.repeat(np.arange(len(batch)), pieces_per_doc)
        starts = (
            concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc)
            * settings.window
        )
        lengths = np.minimum(doc_tokens[doc_indices] - starts, settings.window)

        counts = np.bincount(lengths, minlength=len(running_counts))
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "rank": ranks,
                "token_ids": to_binary_array(
                    token_ids.astype("<u4"), lengths_to_offsets(lengths) * ID_BYTES
                ),
            }
        )


def _rank_by_length(pieces: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Convert partition-local ranks to global ranks within each piece length.

    Full windows are joined separately: one offset per partition is small enough to avoid a shuffle.
    """
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = counts.select(
        "length", "task", (cumulative_count - F.col("count")).alias("earlier")
    )
    is_full = F.col("length") == window
    join_keys = ["length", "task"]
    full_pieces = lookup(
        pieces.filter(is_full), rank_offsets.filter(is_full), join_keys
    )
    tail_pieces = pieces.filter(~is_full).join(rank_offsets, join_keys)
    return full_pieces.unionByName(tail_pieces).withColumn(
        "rank", F.col("rank") + F.col("earlier")
    )


def _generate_slots(
    patterns: Sequence[Pattern], settings: PackingSettings
) -> Iterator[dict[str, int]]:
    """Yield the rank range and global token position for each piece length in each pattern.

    ``abreast`` is the number of consecutive pieces of that length in one repeat of the pattern, and
    ``stride`` is the distance in tokens between the starts of repeats.
    """

    def get_stride(pattern: Pattern) -> int:
        total_length = sum(pattern.lengths)
        return (
            settings.window
            if settings.window - total_length <= settings.max_gap
            else total_length
        )

    position, next_rank = 0, Counter()
    for pattern in sorted(patterns, key=get_stride, reverse=True):
        stride, start = get_stride(pattern), position
        for length, pieces_per_repeat in Counter(pattern.lengths).items():
            end_rank = next_rank[length] + pieces_per_repeat * pattern.repeats
            values = (
                length,
                next_rank[length],
                end_rank,
                pieces_per_repeat,
                start,
                stride,
            )
            yield dict(zip(_SLOT_COLUMNS, values, strict=True))
            next_rank[length], start = end_rank, start + pieces_per_repeat * length
        position += stride * pattern.repeats


def _split_at_window_boundaries(positioned_pieces: DataFrame, window: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    head_length = F.least("length", window - F.col("position") % window)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), head_length.alias("size")),
        F.struct(
            head_length.alias("skip"), (F.col("length") - head_length).alias("size")
        ),
    )
    skip, size = F.col("skip"), F.col("size")
    return (
        positioned_pieces.select("*", F.inline(parts))
        .filter(size > 0)
        .select(
            "doc_id",
            (F.col("start") + skip).alias("start"),
            size.alias("length"),
            "doc_tokens",
            F.expr(f"(position + skip) div {window}").alias("sequence_id"),
            ((F.col("position") + skip) % window).alias("offset"),
            F.substr("token_ids", skip * ID_BYTES + 1, size * ID_BYTES).alias(
                "token_ids"
            ),
        )
    )
