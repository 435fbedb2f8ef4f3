"""Queries that run each operator on a full source table, reporting large outputs as digests."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.llm import bpe
from riskwatch.llm.chunks import tokenizer_file
from riskwatch.llm.exact_dedup import find_exact_duplicates
from riskwatch.llm.language_id import fit_dictionaries, identify_languages
from riskwatch.llm.near_dedup import find_near_duplicates
from riskwatch.llm.packing import pack
from riskwatch.llm.quality_rules import measure_quality
from riskwatch.llm.secret_scan import BASE_RULES, find_secrets
from riskwatch.llm.site_quality import classify_quality, host_and_path
from riskwatch.llm.substring_dedup import remove_repeated_passages
from riskwatch.llm.tables import read_corpus_table
from riskwatch.llm.text_classifier import fit_text_classifier

ENCODING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_query_sql(query_name: str) -> str:
    """Read the reference DuckDB SQL for the named query, which must have a file in ``sql/``."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the base rules, and all ``spans``."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_corpus_table(spark, source)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_corpus_table(spark, source))


def repetition_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return measure_quality(read_corpus_table(spark, source))


def encoding_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        read_corpus_table(spark, source), tokenizer_file(ENCODING_TOKENIZER)
    )
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each document's probability of good quality from ``labels`` and its site.

    If the ``source`` column is not a URL, it is used as the host and ``lang`` as the path.
    """
    docs = read_corpus_table(spark, source)
    classifier = fit_text_classifier(docs, read_corpus_table(spark, source, "labels"))
    host, path = host_and_path(F.col("source"))
    path = F.when(host.isNull(), F.col("lang")).otherwise(path)
    return classify_quality(docs, classifier, F.coalesce(host, "source"), path)


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicates(read_corpus_table(spark, source))


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` from dictionary fitting."""
    docs = read_corpus_table(spark, source)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (~F.col("rejected")).alias("kept"),
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words substring deduplication removes per document, and hash the rest."""
    return remove_repeated_passages(read_corpus_table(spark, source)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packing_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document chunk's position in a training sequence and its token id checksum."""
    return pack(
        read_corpus_table(spark, source), tokenizer_file(PACKING_TOKENIZER)
    ).select(
        *("doc_id", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )
