"""Ingest delivered CSV loan files into the loan book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.errors import MalformedInputError, MissingInputError
from riskwatch.operators import deliveries
from riskwatch.schema import LOAN_COLUMNS
from riskwatch.session import materialize
from riskwatch.sources.csv_files import read_csv
from riskwatch.sources.storage import Location, publication, resolve_workspace
from riskwatch.sources.tables import read_table


def import_loan_book(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the full loan book from the CSV file ``source``, of any size, into a typed table.

    The header must list the schema columns in order (case-insensitive). Dates and the maturity
    flag are cast to native types; unparseable values, missing numbers and empty strings become
    null.
    """
    source_file = Location(spark, str(source))
    if not source_file.exists():
        raise MissingInputError(f"The loan book {source} does not exist")
    loans_df = read_csv(source_file, LOAN_COLUMNS)
    if loans_df.columns != list(LOAN_COLUMNS):
        raise MalformedInputError(
            f"The header of {source} must be: {','.join(LOAN_COLUMNS)}"
        )
    with publication(spark, output, "loan_book") as output_dir:
        return (output_dir / "loans.parquet").write_table(
            deliveries.cast_loan_types(loans_df)
        )


def ingest_loan_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse delivered CSV files into a typed loan table, quarantining invalid files and lines.

    Every run publishes the full table, so rerunning after an interruption adds no duplicates.
    """
    files_df = read_table(spark, source, "loan_files")
    rejected_files_df, rejected_lines_df = deliveries.get_rejected_files_and_lines(
        files_df
    )
    with publication(spark, output, "ingested_loans") as output_dir:
        (output_dir / "refused_files").write_table(rejected_files_df)
        (output_dir / "refused_lines").write_table(rejected_lines_df)
        return (output_dir / "loans.parquet").write_table(
            deliveries.parse_delivered_loans(files_df).drop("delivered_at")
        )


def loan_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each delivered file for header errors, malformed lines and duplicate delivery."""
    return deliveries.audit_files(read_table(spark, source, "loan_files"))


def upsert_loan_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert new and restated loans into the loan book, using the latest delivered row per account.

    The updated book is published with a ``changes`` table. Delivered rows without an account
    number cannot be merged and are quarantined.
    """
    loans_df = read_table(spark, source, "loans")
    delivered_df = materialize(
        deliveries.parse_delivered_loans(read_table(spark, source, "loan_files"))
    )
    # The merge feeds three outputs. Persist it as Parquet, which is much smaller than a checkpoint.
    merged_df = resolve_workspace(spark, None).write_table(
        deliveries.merge_deliveries(loans_df, delivered_df)
    )
    changes_df = merged_df.filter("action != 'kept'").select(
        "loan_account_no", "action", "file_id"
    )
    with publication(spark, output, "loan_book") as output_dir:
        (output_dir / "without_account").write_table(
            delivered_df.filter(F.isnull("loan_account_no"))
        )
        (output_dir / "changes").write_table(changes_df)
        (output_dir / "loans.parquet").write_table(merged_df.drop("action", "file_id"))
    return merged_df
