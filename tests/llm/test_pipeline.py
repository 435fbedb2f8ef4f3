"""Test the pipeline stages in order and every operator on empty input. The credential is fake."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskwatch.llm import queries
from riskwatch.llm.tables import lazy_lookup, lookup, materialize
from tests.llm.corpus import (
    collect_multiset,
    edge_case_rows,
    random_text,
    make_dataframe,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_expected_rows(spark):
    clean_text = random_text(200, 1)
    other_text = random_text(60, 2)
    texts = [
        clean_text,
        "spam " * 50,
        clean_text.replace(" ", "\n", 3),
        f"{clean_text} postscript",
    ]
    texts.append(f"{other_text} password = not-a-real-one")
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), *edge_case_rows()]
    ]
    docs = make_dataframe(spark, rows, DOCUMENTS)
    removed_ids = {
        "quality_rules": [1, 901, 902, 903, None, 906, 907, 909],
        "exact_dedup": [2, None, 904, 2**62],
        "near_dedup": [3, 904],
        "secret_scan": [],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        before = docs
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == before.dtypes
        assert collect_multiset(before, "doc_id") == collect_multiset(
            docs, "doc_id"
        ) + Counter((n,) for n in removed_ids[name])
    assert docs.filter("doc_id = 4").first().text == f"{other_text} [REDACTED]"
    first_pieces = packing_stage(spark, docs, "unused").filter("start = 0")
    assert collect_multiset(first_pieces, "doc_id") == collect_multiset(docs, "doc_id")


def test_packed_sample_corpus_excludes_low_quality_and_duplicate_documents(
    spark, small_tables
):
    packed = (
        corpus_pipeline.run(spark, small_tables).filter("start = 0").select("doc_id")
    )
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert (
        0.6 * docs.count()
        < packed.count()
        == len(collect_multiset(docs.join(packed, "doc_id"), "text"))
    )
    low_quality = queries.repetition_report(spark, small_tables).filter("NOT kept")
    assert low_quality.join(packed, "doc_id").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_report,
        queries.exact_copy_report,
        queries.repetition_report,
        queries.encoding_report,
        queries.quality_scores,
        queries.near_duplicate_report,
        queries.language_report,
        queries.repeated_passage_report,
        queries.packing_report,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    for name, schema in (
        ("documents", DOCUMENTS),
        ("labels", "doc_id long, quality int"),
    ):
        make_dataframe(spark, [], schema, partitions=1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = query(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[0] == "doc_id"


@pytest.mark.parametrize("join", [lookup, lazy_lookup])
def test_lookup_uses_skew_join_for_hot_key(spark, configure, capsys, join):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = join(df, df.groupBy("key").agg(F.min("id").alias("first")), "key")
    assert len(joined.collect()) == 30_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out
