"""Test repetition metrics against a reference implementation. The low-quality texts are synthetic."""

from collections import Counter

import pytest

from riskwatch.llm.quality_rules import NGRAM_LIMITS, drop_low_quality, measure_quality
from tests.llm.corpus import (
    SAMPLE_TEXT,
    collect_multiset,
    edge_case_rows,
    random_text,
    random_words,
    make_dataframe,
    split_words,
)


def expected_quality_row(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def find_repeated_positions(size, include_first):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        starts = [i for i in starts if include_first or i > first_index[ngrams[i]]]
        return {i + offset for i in starts for offset in range(size)}

    char_count = sum(map(len, words))
    repeated_word_count = len(find_repeated_positions(5, True))
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    return (
        *(doc_id, len(words), char_count, sum(map((text or "").count, "#*$%&|<>"))),
        *(len(duplicate_lines), repeated_word_count),
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
        sum(map(len, duplicate_lines)) / max(sum(map(len, lines)), 1),
        *[
            sum(len(words[i]) for i in find_repeated_positions(n, False))
            / max(char_count, 1)
            for n in NGRAM_LIMITS
        ],
    )


def test_metrics_match_reference_implementation(spark):
    texts = [random_text(n, n, 2 + n % 4) for n in range(120)]
    texts += [text.replace("w0 ", "\n").replace("w1", "é#<") for text in texts]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert collect_multiset(
        measure_quality(make_dataframe(spark, rows)).drop("kept")
    ) == Counter(expected_quality_row(*row) for row in rows)


@pytest.mark.parametrize(
    ("text", "base_failed", "kept"),
    [
        pytest.param(SAMPLE_TEXT, False, True, id="prose"),
        pytest.param(random_text(9, 1), True, False, id="nine words"),
        pytest.param(
            f"a b c d e {random_text(40, 1)} a b c d e", False, True, id="on the limit"
        ),
        pytest.param(
            f"a b c d e {random_text(39, 1)} a b c d e", True, False, id="over it"
        ),
        pytest.param(
            " buy it now ".join(random_words(30, 1)), False, False, id="short refrain"
        ),
        pytest.param(
            "\nsubscribe\n".join(random_words(30, 1)), False, False, id="same lines"
        ),
        pytest.param(SAMPLE_TEXT.replace(" ", " | "), False, False, id="symbols"),
    ],
)
def test_quality_flags(spark, text, base_failed, kept):
    row = measure_quality(make_dataframe(spark, [(1, text)], partitions=1)).first()
    assert (row.base_failed, row.kept) == (base_failed, kept)


def test_filter_keeps_only_passing_rows_and_preserves_schema(spark):
    docs = make_dataframe(spark, edge_case_rows())
    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_multiset(filtered, "doc_id") == collect_multiset(
        measure_quality(docs).filter("kept"), "doc_id"
    )
    assert filtered.count() == 8
