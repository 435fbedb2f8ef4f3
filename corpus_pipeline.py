"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
The quality rules drop null and empty texts, deduplication keeps one of each set of duplicate rows,
null ids sort last, and empty input gives empty output; see ``riskwatch.llm`` for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.llm.chunks import tokenizer_file
from riskwatch.llm.exact_dedup import drop_exact_duplicates
from riskwatch.llm.near_dedup import drop_near_duplicates
from riskwatch.llm.packing import pack
from riskwatch.llm.quality_rules import drop_low_quality
from riskwatch.llm.queries import PACKING_TOKENIZER
from riskwatch.llm.secret_scan import redact_secrets
from riskwatch.llm.tables import read_corpus_table, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and position in a sequence."""
    packed_df = pack(docs, tokenizer_file(PACKING_TOKENIZER))
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
