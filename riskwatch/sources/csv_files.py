"""Parallel CSV reader for files of any size, with support for multiline quoted fields.

Spark's multiline CSV reader cannot split a file, so this module uses the splittable text reader. A
line with an odd number of quotes opens or closes a multiline record, so counting such lines per
split determines whether each split starts inside a record. Only splits that contain part of a
multiline record are shuffled. Quotes must follow RFC 4180: around a field, and doubled inside it.
"""

import csv

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwatch.errors import MalformedInputError
from riskwatch.functions.values import whole_number
from riskwatch.operators.joins import prepare_lookup_table
from riskwatch.session import materialize
from riskwatch.sources.storage import Location

_SPLIT_KEYS = ["file", "split"]


def read_csv(location: Location, column_types: dict[str, str]) -> DataFrame:
    """Read CSV files, matching headers to ``column_types`` case-insensitively.

    Values that cannot be cast become null. An unclosed quote or inconsistent headers raise
    ``MalformedInputError``. A record with the wrong number of fields fails the job that reads it.
    """
    odd_line_count = F.col("odd_lines")
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = materialize(
        _with_line_number(_read_lines(location))
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.sum(_has_odd_quote_count()).alias("odd_lines"),
            F.min_by("line", "line_no").alias("first_line"),
        )
        .withColumn(
            "odd_before", F.sum(odd_line_count).over(file_window) - odd_line_count
        )
        .withColumn("header", F.when(F.col("split") == 0, F.col("first_line")))
        .drop("first_line")
    )
    column_names = _column_names(location, splits_df)
    schema = ", ".join(f"_{index} string" for index in range(len(column_names)))
    fields = F.from_csv("record", schema, {"escape": '"', "mode": "FAILFAST"})

    def cast_column(index: int, name: str) -> Column:
        dtype = column_types.get(name, "string")
        value = F.col(f"_{index}")
        return (whole_number(value) if dtype == "int" else value.try_cast(dtype)).alias(
            name
        )

    # Expand the fields with a generator so each record is parsed once, even if filters use them.
    parsed_df = _read_records(location, splits_df).select(F.inline(F.array(fields)))
    return parsed_df.select(
        *[cast_column(index, name) for index, name in enumerate(column_names)]
    )


def _read_lines(location: Location) -> DataFrame:
    return location.spark.read.text(location.path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def _with_line_number(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_no", F.monotonically_increasing_id())


def _has_odd_quote_count() -> Column:
    return (F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))) % 2


def _column_names(location: Location, splits_df: DataFrame) -> list[str]:
    files_df = splits_df.groupBy("file").agg(
        F.lower(F.max("header")).alias("header"),
        (F.sum("odd_lines") % 2).alias("unclosed"),
    )
    file_summaries = files_df.select("header", "unclosed").distinct().collect()
    if any(row.unclosed for row in file_summaries):
        raise MalformedInputError(f"A quote in {location} is never closed")
    headers = {
        tuple(names) for names in csv.reader(row.header for row in file_summaries)
    }
    if len(headers) != 1 or headers == {()}:
        raise MalformedInputError(
            f"The CSV files in {location} do not start with one same header"
        )
    return list(headers.pop())


def _read_records(location: Location, splits_df: DataFrame) -> DataFrame:
    """Reassemble lines into one ``record`` per row, skipping headers and empty lines."""
    is_single_line_split = (F.col("odd_lines") == 0) & (F.col("odd_before") % 2 == 0)
    records_df = _read_lines(location).join(
        prepare_lookup_table(splits_df.filter(is_single_line_split)), _SPLIT_KEYS
    )
    records_df = records_df.select("line", "header")

    if not splits_df.filter(~is_single_line_split).isEmpty():
        # Use the scan's partition count for both shuffles to bound the data per task.
        num_partitions = _read_lines(location).rdd.getNumPartitions()
        line_window = Window.partitionBy("task", *_SPLIT_KEYS).orderBy("line_no")
        lines_df = (
            _with_line_number(_read_lines(location))
            .withColumn("task", F.spark_partition_id())
            .join(
                prepare_lookup_table(splits_df.filter(~is_single_line_split)),
                _SPLIT_KEYS,
            )
            .repartitionById(num_partitions, "task")
        )
        preceding_odd_lines = (
            F.col("odd_before")
            + F.sum(_has_odd_quote_count()).over(line_window)
            - _has_odd_quote_count()
        )
        lines_df = lines_df.withColumn("odd_before", preceding_odd_lines)
        is_fragment = (_has_odd_quote_count() == 1) | (F.col("odd_before") % 2 == 1)
        fragments = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))[
            "line"
        ]
        multiline_df = (
            lines_df.filter(is_fragment)
            .withColumn("record_no", F.expr("odd_before div 2"))
            .repartition(num_partitions, "file", "record_no")
            .groupBy("file", "record_no")
            .agg(F.array_join(fragments, "\n").alias("line"))
        )
        records_df = records_df.union(
            lines_df.filter(~is_fragment).select("line", "header")
        )
        records_df = records_df.union(multiline_df.select("line", F.lit(None)))

    data_df = records_df.filter(~F.col("line").eqNullSafe(F.col("header")))
    return data_df.select(F.rtrim("line", F.lit("\r")).alias("record")).filter(
        "record != ''"
    )
