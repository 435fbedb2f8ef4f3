"""Parse and audit delivered CSV loan files, and upsert them into the loan book."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.csv_text import (
    has_closed_quotes,
    csv_fields,
    csv_header,
    csv_lines,
    has_field_count,
)
from riskwatch.functions.values import (
    ascii_lower,
    finite_or_null,
    empty_string_array,
    plain_decimal,
    parse_date,
    parse_boolean,
    whole_number,
)
from riskwatch.operators.columns import with_converted_columns
from riskwatch.operators.joins import (
    prepare_lookup_table,
    split_by_bloom_filter,
    with_group_totals,
)
from riskwatch.schema import LOAN_COLUMNS, LOAN_DATE_COLUMNS
from riskwatch.session import materialize

_FILE_COLUMNS = ("file_id", "file_name", "delivered_at")


def cast_loan_types(loans: DataFrame) -> DataFrame:
    """Parse the dates and maturity flag; invalid, missing or non-finite values become null."""
    typed = {
        name: finite_or_null(name)
        for name, dtype in LOAN_COLUMNS.items()
        if dtype == "double"
    }
    typed |= {name: parse_date(name) for name in LOAN_DATE_COLUMNS}
    return loans.withColumns(
        typed | {"label_is_mature": parse_boolean("label_is_mature")}
    )


def _with_header_status(files: DataFrame) -> DataFrame:
    """Add each file's lower-cased ``header`` and its validation ``status``."""
    is_valid = (F.col("header") == F.lit(list(LOAN_COLUMNS))) & has_closed_quotes(
        "first_line"
    )
    status = (
        F.when(F.coalesce("content", F.lit("")) == "", "EMPTY")
        .when(is_valid, "OK")
        .otherwise("BAD_HEADER")
    )
    # The explode blocks predicate pushdown, so the first line is extracted only once.
    return (
        files.withColumn(
            "first_line", F.explode(F.array(ascii_lower(csv_header("content"))))
        )
        .withColumn(
            "header", F.coalesce(csv_fields("first_line"), empty_string_array())
        )
        .withColumn("status", status)
    )


def _data_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty data lines of each accepted file, counting the header as line 1."""
    accepted = _with_header_status(files).filter("status = 'OK'")
    lines = accepted.select(
        *_FILE_COLUMNS, F.posexplode(csv_lines("content")).alias("index", "line")
    )
    return lines.filter("index > 0 AND line != ''").withColumn(
        "line_no", F.col("index") + 1
    )


def _is_well_formed_line() -> Column:
    return has_field_count("line", F.lit(len(LOAN_COLUMNS)))


def parse_delivered_loans(files: DataFrame) -> DataFrame:
    """Parse the well-formed lines of files with a valid header into typed loan records."""
    # Parsing a line costs far more than shuffling it, so repartition to parallelise large files.
    repartitioned = _data_lines(files).repartition("file_id", "line_no")
    lines = repartitioned.filter(_is_well_formed_line()).withColumn(
        "fields", csv_fields("line")
    )
    fields = {name: F.get("fields", i) for i, name in enumerate(LOAN_COLUMNS)}
    parsers = {
        "int": whole_number,
        "double": plain_decimal,
        "string": lambda c: F.when(c != "", c),
    }
    for dtype, parse in parsers.items():
        lines = with_converted_columns(
            lines, {k: v for k, v in fields.items() if LOAN_COLUMNS[k] == dtype}, parse
        )
    return cast_loan_types(
        lines.select("file_id", "line_no", "delivered_at", *LOAN_COLUMNS)
    )


def get_rejected_files_and_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rejected files with their full content, and the malformed lines of accepted files.

    Both DataFrames include a ``reason`` column and come from a single scan.
    """
    is_accepted = F.col("status") == "OK"
    raw_records = F.when(is_accepted, csv_lines("content")).otherwise(
        F.array("content")
    )
    is_malformed = (
        (F.col("index") > 0) & (F.col("line") != "") & ~_is_well_formed_line()
    )
    rejected = materialize(
        _with_header_status(files)
        .select(
            *_FILE_COLUMNS, "status", F.posexplode(raw_records).alias("index", "line")
        )
        .filter(~is_accepted | is_malformed)
    )
    rejected_files = rejected.filter(~is_accepted).selectExpr(
        *_FILE_COLUMNS, "status AS reason", "line AS content"
    )
    reason = F.when(has_closed_quotes("line"), "WRONG_FIELD_COUNT").otherwise(
        "UNCLOSED_QUOTE"
    )
    rejected_lines = rejected.filter(is_accepted).select(
        "file_id", (F.col("index") + 1).alias("line_no"), reason.alias("reason"), "line"
    )
    return rejected_files, rejected_lines


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's header errors, line counts and whether it duplicates an earlier delivery.

    File contents are reduced to counts and a digest map-side, so they are never shuffled.
    """
    data_lines = F.filter(
        csv_lines("content"), lambda line, index: (index > 0) & (line != "")
    )
    malformed = F.filter("data", lambda line: ~has_field_count(line, F.size("header")))
    summaries = (
        _with_header_status(files)
        .withColumn("data", F.coalesce(data_lines, empty_string_array()))
        .select(
            *_FILE_COLUMNS,
            "status",
            F.array_except(F.lit(list(LOAN_COLUMNS)), "header").alias(
                "missing_columns"
            ),
            F.size("data").cast("bigint").alias("data_lines"),
            F.size(malformed).cast("bigint").alias("malformed_lines"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    sort_key = F.struct("delivered_at", "file_id")
    return (
        with_group_totals(
            summaries, ["file_name", "digest"], {"first_delivery": F.min(sort_key)}
        )
        .withColumn("is_resend", sort_key > F.col("first_delivery"))
        .drop("delivered_at", "digest", "first_delivery")
    )


def merge_deliveries(loans: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest incoming record for each account and return the typed loan book.

    An incoming record replaces all existing rows for its account. ``action`` is 'kept', 'updated'
    or 'inserted', and ``file_id`` identifies the source file. Existing rows that the Bloom filter
    rules out pass through without a shuffle.
    """
    join_key = "loan_account_no"
    latest = F.max_by(
        F.struct(*LOAN_COLUMNS, "file_id"),
        F.struct("delivered_at", "file_id", "line_no"),
    )
    latest_records = materialize(
        incoming.dropna(subset=join_key)
        .groupBy(join_key)
        .agg(latest.alias("row"))
        .select("row.*")
    )
    incoming_keys = prepare_lookup_table(latest_records.select(join_key))
    candidates, unmatched = split_by_bloom_filter(loans, incoming_keys, join_key)
    matched_keys = (
        candidates.select(join_key)
        .join(incoming_keys, join_key, "left_semi")
        .distinct()
    )
    upserts = (
        latest_records.join(
            matched_keys.withColumn("action", F.lit("updated")), join_key, "left"
        )
        .fillna("inserted", "action")
        .select(*LOAN_COLUMNS, "action", "file_id")
    )
    unchanged = cast_loan_types(
        candidates.join(incoming_keys, join_key, "left_anti").unionByName(unmatched)
    )
    return upserts.union(unchanged.select(*LOAN_COLUMNS, F.lit("kept"), F.lit(None)))
