"""Batch and streaming readers for the input tables in a source folder."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.errors import EmptyInputError, MissingInputError
from riskwatch.schema import TABLE_SCHEMAS, to_ddl
from riskwatch.sources.csv_files import read_csv
from riskwatch.sources.growing import get_prediction_log_table
from riskwatch.sources.storage import Location, VersionedOutput


def find_source_folder(
    spark: SparkSession, source: str, entries: Sequence[str]
) -> Location:
    """Return the first folder in ``source`` that contains any of the entries.

    ``source`` is one or more comma-separated folders. A versioned output folder resolves to its
    latest finished run, so one job can read another's output.
    """
    for path in str(source).split(","):
        folder = Location(spark, path)
        latest_run = VersionedOutput(folder).newest()
        for candidate in (folder, latest_run.folder) if latest_run else (folder,):
            if any((candidate / entry).exists() for entry in entries):
                return candidate
    table_name = entries[0].partition(".")[0]
    raise MissingInputError(f"Input table '{table_name}' not found in {source}")


def locate_table(spark: SparkSession, source: str, name: str) -> Location:
    """Locate a table stored as ``NAME.parquet`` or ``NAME.csv``, either a file or a folder.

    Two tables may also be a plain folder ``NAME``: ``loan_files``, containing the raw delivered
    CSV files, and ``prediction_log``, as written by the scoring jobs.
    """
    entries = [f"{name}.parquet", f"{name}.csv"]
    if name in ("loan_files", "prediction_log"):
        entries.append(name)
    folder = find_source_folder(spark, source, entries)
    return next(folder / entry for entry in entries if (folder / entry).exists())


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its actual columns, so validation can detect missing ones."""
    location = locate_table(spark, source, name)
    if location.path.endswith(".parquet"):
        return location.read_table()
    if location.path.endswith(".csv"):
        return read_csv(location, TABLE_SCHEMAS[name])
    if name == "loan_files":
        return _read_deliveries(location)
    return get_prediction_log_table(location).read().select(*TABLE_SCHEMAS[name])


def read_non_empty_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table, raising ``EmptyInputError`` if it has no rows."""
    df = read_table(spark, source, name)
    if df.isEmpty():
        raise EmptyInputError(f"Input table '{name}' in {source} is empty")
    return df


def _read_deliveries(folder: Location) -> DataFrame:
    return _read_binary_files(folder).select(
        F.xxhash64("path").alias("file_id"),
        F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")).alias(
            "file_name"
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        F.col("content").cast("string"),
    )


def _read_binary_files(location: Location) -> DataFrame:
    return location.spark.read.load(
        location.path, "binaryFile", recursiveFileLookup=True
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files in arrival order, using the declared schema.

    The prediction log may also be the folder that the scoring jobs append to.
    """
    location = locate_table(spark, source, name)
    if location.path.endswith(".csv"):
        raise MissingInputError(f"Streams read Parquet files, but {location} is CSV")
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not location.path.endswith(".parquet"):
        return reader.option("recursiveFileLookup", True).parquet(location.path)
    # Use a glob pattern so that the file source accepts a single file as well as a folder.
    return reader.parquet(f"{location.path.removesuffix('parquet')}{{parquet}}")


def fingerprint(
    spark: SparkSession, source: str, names: Sequence[str], *settings: object
) -> str:
    """Return a hash of the settings and each input file's path, size and modification time."""
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    hashes = [
        _read_binary_files(locate_table(spark, source, name))
        .agg(metadata_hash)
        .first()[0]
        for name in names
    ]
    return hashlib.sha256(repr((hashes, settings)).encode()).hexdigest()[:32]
