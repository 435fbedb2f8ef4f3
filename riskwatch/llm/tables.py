"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.sources.storage import Location, resolve_workspace


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` from the source directory."""
    return (Location(spark, str(source)) / f"{name}.parquet").read_table()


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, avoiding name collisions with an operator's columns."""
    return docs.select(doc_id(), text_or_empty())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new table in shared storage and read it back, to survive executor loss."""
    path = resolve_workspace(rows.sparkSession, None).path
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    Adaptive query execution only splits skewed partitions if both sides come directly from a
    shuffle, which an aggregate does not. Materializing the table ensures that and gives Spark
    accurate size statistics, so the table is only broadcast when it is actually small.
    """
    return rows.join(materialize(table), keys, how)


def lazy_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``lookup`` without materializing, for narrow ``rows`` that are cheap to shuffle.

    ``coalesce`` moves no data here. It only makes Spark discard the table's known partitioning.
    """
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(table.coalesce(n_partitions), key, how)


def select_kept_rows(
    docs: DataFrame, digest: Column, kept_keys_df: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` and ``digest`` in ``kept_keys_df``.

    Rows with the same id and digest are deduplicated before the shuffle, using a hash of the whole
    row as the tiebreaker.
    """
    join_key = F.concat_ws(":", "doc_id", "digest").alias("key")
    keyed_df = docs.select(doc_id(), digest.alias("digest"), F.struct("*").alias("row"))
    deduped_df = keyed_df.groupBy(join_key).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return deduped_df.join(kept_keys_df.select(join_key), "key", "left_semi").select(
        "row.*"
    )
