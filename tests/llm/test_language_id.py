"""Test language identification, including accuracy on held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from riskwatch.llm.language_id import (
    LanguageSettings,
    fit_dictionaries,
    identify_languages,
)
from riskwatch.llm.queries import language_report
from tests.llm.corpus import (
    SAMPLE_TEXT,
    collect_multiset,
    edge_case_rows,
    make_dataframe,
)

GERMAN_TEXT = "der schnelle braune fuchs springt über einen faulen hund während sieben vögel zusehen"
LABELLED_SCHEMA = "lang string, text string"


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    report = language_report(spark, data_dir / "sf0.01")
    true_labels = dict(docs[["doc_id", "lang"]].collect())
    rows = report.collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(language_report(spark, tmp_path)) == collect_multiset(
        report
    )


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark):
    labelled = [
        ("en", SAMPLE_TEXT),
        ("de", GERMAN_TEXT),
        (None, "ignored"),
        ("none", None),
        ("none", "12 !"),
    ]
    dictionaries = fit_dictionaries(make_dataframe(spark, labelled, LABELLED_SCHEMA))
    assert list(dictionaries) == ["de", "en"]
    rows = [
        (1, GERMAN_TEXT.upper()),
        (2, "qqq jjj xxx"),
        (3, "12 + 3 = 😀"),
        *edge_case_rows(),
    ]
    results = identify_languages(make_dataframe(spark, rows), dictionaries).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows) and (by_id[1].lang, by_id[-905].lang) == (
        "de",
        "en",
    )
    assert (by_id[2].best_lang, by_id[2].score, by_id[2].lang) == ("de", 0.5, "und")
    assert {(by_id[n].best_lang, by_id[n].score) for n in (3, 901, 902, 903)} == {
        ("und", 0)
    }
    assert set(
        collect_multiset(identify_languages(make_dataframe(spark, rows), {}), "lang")
    ) == {("und",)}


def test_classifies_on_full_text_not_prefix(spark):
    dictionaries = fit_dictionaries(
        make_dataframe(
            spark, [("en", SAMPLE_TEXT), ("de", GERMAN_TEXT)], LABELLED_SCHEMA
        )
    )
    text = f"{SAMPLE_TEXT} " * 300 + f"{GERMAN_TEXT} " * 3000
    assert (
        identify_languages(make_dataframe(spark, [(1, text)]), dictionaries)
        .first()
        .lang
        == "de"
    )


def test_enforces_sample_dictionary_and_language_limits(spark):
    rows = [("en", f"the {word}") for word in SAMPLE_TEXT.split()[1:]] + [
        ("en", "the quick")
    ] * 200
    labelled = make_dataframe(spark, [*rows, ("de", "der")], LABELLED_SCHEMA)
    words = fit_dictionaries(labelled, LanguageSettings(sample_rows=5))["en"].split()
    assert len(words) == 6 and words[-1] == b"the"
    assert (
        len(fit_dictionaries(labelled, LanguageSettings(dictionary_bytes=20))["en"])
        <= 21
    )
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(labelled, LanguageSettings(max_languages=1))
