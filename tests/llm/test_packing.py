"""Test that sequence packing is lossless and its plan meets the optimality conditions."""

import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskwatch.llm.chunks import read_tokenizer, tokenizer_file
from riskwatch.llm.library_encoder import library_encoder, build_tiktoken_encoder
from riskwatch.llm.packing import PackingSettings, pack, build_sequences
from riskwatch.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_patterns,
    solve_repeats,
)
from riskwatch.llm.queries import ENCODING_TOKENIZER, PACKING_TOKENIZER, packing_report
from tests.llm.corpus import edge_case_rows, random_text, make_dataframe


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, ENCODING_TOKENIZER])
def test_fast_path_matches_reference_tokenizer_across_code_points(name):
    tokenizer_json = read_tokenizer(tokenizer_file(name))
    texts = [
        "{0} a{0}b  {0}{0} 1{0}'s.{0}\n{0} ".format(chr(code)) for code in range(0x3100)
    ]
    texts += ["a<|endoftext|> b", "=" * 1000, " " * 1_100_000 + "a", "ab" * 150_000]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert library_encoder(tokenizer_json).encode(pa.array(texts)).to_pylist() == [
        e.ids for e in expected
    ]


def test_fast_path_requires_merges_consistent_with_vocabulary():
    definition = json.loads(read_tokenizer(tokenizer_file(PACKING_TOKENIZER)))
    assert build_tiktoken_encoder(definition)
    merges = definition["model"]["merges"]
    merges[:2] = reversed(merges[:2])
    assert build_tiktoken_encoder(definition) is None


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_uses_each_piece_once_without_exceeding_window(counts):
    used_counts = Counter()
    for lengths, repeats in plan_patterns(np.array([0, *counts])):
        assert sum(lengths) <= len(counts) and repeats > 0
        for length in lengths:
            used_counts[length] += repeats
    assert [used_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_repeat_counts_solve_nonnegative_least_squares():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 500, 32)).astype(
        float
    )
    combinations = find_exact_fit_combinations(histogram > 0)
    assert len(combinations) == len(set(map(tuple, combinations))) == round(35**2 / 12)
    matrix = np.array(
        [np.bincount(combination, minlength=33)[1:] for combination in combinations]
    ).T
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max() < 0.1
    )


@pytest.mark.parametrize("window", [2048, 64])
def test_packs_each_token_once_into_nearly_full_sequences(spark, ids_of, window):
    rows = [(n, random_text(n * 7 % 500, n)) for n in range(150)] + edge_case_rows()
    rows += [(n, " a" * (window * 5 // 9)) for n in range(200, 400)]
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    packing_settings = PackingSettings(window, max_gap=2)
    pieces = pack(
        make_dataframe(spark, rows), tokenizer_path, packing_settings
    ).collect()

    *lengths, last_length = sequence_lengths(pieces)
    assert window - 2 <= min(lengths) and max(*lengths, last_length) <= window
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for indexed_token in enumerate(token_ids)
    )


def test_sample_corpus_packs_with_few_splits_and_little_padding(
    spark, data_dir, ids_of
):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))[
        ["doc_id", "text"]
    ]
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs.collect()
    }
    pieces = packing_report(spark, data_dir / "sf0.01").collect()
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 2048 * len(lengths)
    )
    assert len(pieces) < 1.01 * sum(
        -(-len(token_ids) // 2048) for token_ids in tokens_by_doc.values()
    )
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *token_ids):
        return sequence_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()

    rows = [make_piece(0, 2, 7), make_piece(0, 0, 5, 6), make_piece(1, 0, 1, 2, 3, 4)]
    schema = "sequence_id int, offset int, length int, token_ids binary"
    pieces = spark.createDataFrame(rows, schema)
    actual = [
        (row.piece_lengths, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in sorted(build_sequences(pieces, window=8, pad_id=9).collect())
    ]
    assert actual == [([2, 1], [5, 6, 7, 9, 9, 9, 9, 9]), ([4], [1, 2, 3, 4])]
