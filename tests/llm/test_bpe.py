"""Test speculative byte-pair encoding against the ``tokenizers`` library."""

import hashlib
import json
import random
from collections import Counter
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from riskwatch.llm import bpe
from riskwatch.llm.chunks import ChunkEncoder, read_tokenizer, tokenizer_file
from riskwatch.llm.merges import MergeTable
from riskwatch.llm.queries import ENCODING_TOKENIZER, PACKING_TOKENIZER, encoding_report
from tests.llm.corpus import (
    SAMPLE_TEXT,
    collect_multiset,
    edge_case_rows,
    make_dataframe,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2028\u3000\x1c'sa1.\u0301İΣ😀",
    "<|endoftext|>",
    "</w>",
    "aaaa",
]


@cache
def both(name):
    tokenizer_json = read_tokenizer(tokenizer_file(name))
    return bpe.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", [ENCODING_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


@pytest.mark.parametrize("seed", range(8))
def test_falls_back_to_merge_only_for_incorrect_proposals(seed, monkeypatch):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(list(vocab), k=2))
        if "".join(pair) not in vocab and len("".join(pair)) < 6:
            merges.append(pair)
            vocab["".join(pair)] = len(vocab)
    reference = models.BPE(vocab, merges)
    words = [
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ]
    expected = {
        word: [token.id for token in reference.tokenize(word)] for word in words
    }

    merge_table = MergeTable(
        {"vocab": vocab, "merges": merges, "end_of_word_suffix": None}
    )
    original_merge = merge_table.merge
    merged_words = set()
    monkeypatch.setattr(
        merge_table,
        "merge",
        lambda word: merged_words.add(word) or original_merge(word),
    )
    assert merge_table.encode(words) == list(expected.values())
    assert (
        merged_words
        == {word for word in words if merge_table.propose(word) != expected[word]}
        != set()
    )


def test_cache_is_bounded_and_retains_recent_chunks():
    cache_misses = []

    def encode_as_lengths(chunks):
        cache_misses.extend(chunks)
        return [[len(chunk)] for chunk in chunks]

    definition = json.loads(read_tokenizer(tokenizer_file(PACKING_TOKENIZER)))
    encoder = ChunkEncoder(definition, encode_as_lengths, cache_bytes=12)
    for text in (" a bb a", " bb ccc", " dddd ccc", " a"):
        assert encoder.encode(pa.array([text]))[0].as_py() == [
            len(w) + 1 for w in text.split()
        ]
    assert cache_misses == [" a", " bb", " ccc", " dddd", " a"]

    metaspace_definition = definition | {"pre_tokenizer": {"type": "Metaspace"}}
    assert ChunkEncoder(metaspace_definition, encode_as_lengths).encode(
        pa.array(["a b"])
    ).to_pylist() == [[3]]


def test_encoding_report_hashes_match_reference_tokenizer(spark, tmp_path):
    reference = both(ENCODING_TOKENIZER)[1]
    make_dataframe(spark, edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def make_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    assert collect_multiset(encoding_report(spark, tmp_path)) == Counter(
        make_expected_row(*row) for row in edge_case_rows()
    )


def test_byte_level_encoding_round_trips(spark):
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(make_dataframe(spark, edge_case_rows()), tokenizer_path),
        tokenizer_path,
    )
    assert collect_multiset(decoded) == Counter(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    rows = [(1, None), (2, [64, None, 10**6, 65])]
    invalid_ids_df = make_dataframe(spark, rows, "doc_id int, token_ids array<int>")
    assert dict(bpe.decode(invalid_ids_df, tokenizer_path).collect()) == {
        1: "",
        2: "ab",
    }


def test_unsupported_tokenizer_fails_fast(spark, tmp_path):
    definition = json.loads(read_tokenizer(tokenizer_file(PACKING_TOKENIZER)))
    definition["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_dataframe(spark, [(1, SAMPLE_TEXT)]), tmp_path / "dropout.json")
