"""Test parallel reads of a single large CSV file. The edge-case strings are synthetic."""

import csv
import random
from collections import Counter
from datetime import date

import pytest

from riskwatch.errors import MalformedInputError, MissingInputError
from riskwatch.plans.ingestion import import_loan_book
from riskwatch.schema import LOAN_COLUMNS
from riskwatch.sources.csv_files import read_csv
from riskwatch.sources.storage import Location
from riskwatch.sources.tables import read_table
from tests.builders import make_loan

HEADER = [*list(LOAN_COLUMNS)[:-1], "TARGET"]
EDGE_CASE_FRAGMENTS = [
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    "\\",
    " ",
    "#",
    "名前😀",
    "text",
    ",".join(HEADER),
]


def write_loans_csv(path, loans, header=HEADER, encoding="utf-8", **dialect):
    with path.open("w", newline="", encoding=encoding) as file:
        records = [map(row.get, LOAN_COLUMNS) for row in loans]
        csv.writer(file, **dialect).writerows([header, *records])
    return path


def as_tuples(loans):
    return Counter(tuple(map(row.get, LOAN_COLUMNS)) for row in loans)


@pytest.mark.parametrize(
    "dialect",
    [{"encoding": "utf-8-sig"}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}],
    ids=["byte-order mark and CRLF", "all fields quoted"],
)
def test_preserves_records_when_splits_fall_inside_quoted_fields(
    spark, tmp_path, configure, dialect
):
    rng = random.Random(4)
    loans = [
        make_loan(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=4)),
            res_city="".join(rng.choices(EDGE_CASE_FRAGMENTS, k=9)),
        )
        for _ in range(200)
    ]
    loans += [
        make_loan("long", industry="a line\n" * 3000),
        *[make_loan(None, total_income=5e-324)] * 200,
    ]
    write_loans_csv(tmp_path / "loans.csv", loans, **dialect)
    configure("spark.sql.files.maxPartitionBytes", "5000")
    assert Counter(
        map(tuple, read_table(spark, tmp_path, "loans").collect())
    ) == as_tuples(loans)


def test_file_without_multiline_fields_is_split_without_shuffle(
    spark, tmp_path, configure, capsys
):
    loans = [make_loan(f"A{i}", res_city='say "a, b"') for i in range(300)]
    write_loans_csv(tmp_path / "loans.csv", loans)
    configure("spark.sql.files.maxPartitionBytes", "5000")
    loan_book = read_table(spark, tmp_path, "loans")
    loan_book.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert loan_book.rdd.getNumPartitions() >= 10
    assert Counter(map(tuple, loan_book.collect())) == as_tuples(loans)


def test_imported_loan_book_is_typed_and_readable_by_downstream_jobs(
    spark, tmp_path, output
):
    unparseable_fields = {
        "loan_origination_date": "2025-02-30",
        "label_is_mature": " true",
    }
    dirty_loan = make_loan("B", res_city="", age=200, **unparseable_fields)
    csv_path = write_loans_csv(
        tmp_path / "export.txt", [make_loan(total_income=float("nan")), dirty_loan]
    )
    first, second = sorted(import_loan_book(spark, csv_path, output).collect())
    assert (first.loan_origination_date, first.label_is_mature) == (
        date(2025, 6, 1),
        True,
    )
    assert (
        first.total_income
        is second.loan_origination_date
        is second.label_is_mature
        is None
    )
    assert (second.res_city, second.age) == (None, 200)
    assert read_table(spark, output / "loan_book", "loans").count() == 2
    assert import_loan_book(
        spark, write_loans_csv(tmp_path / "header.csv", [])
    ).isEmpty()


def test_missing_or_malformed_files_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError):
        import_loan_book(spark, tmp_path / "absent.csv")
    header = ",".join(HEADER)
    malformed_cases = {
        "header": ",".join(reversed(HEADER)),
        "same header": "",
        "never": f'{header}\n"A1,',
    }
    for message, content in malformed_cases.items():
        (tmp_path / f"{len(content)}.csv").write_text(content)
        with pytest.raises(MalformedInputError, match=message):
            import_loan_book(spark, tmp_path / f"{len(content)}.csv")
    (tmp_path / "short.csv").write_text(f"{header}\nA1,too few fields\n")
    with pytest.raises(Exception, match="MALFORMED"):
        import_loan_book(spark, tmp_path / "short.csv")


@pytest.mark.parametrize("every", [1, 20])
def test_records_per_partition_are_bounded_for_multiline_file(
    spark, configure, tmp_path, every
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    csv_path, num_rows = tmp_path / "notes.csv", 6000
    notes = {n: "two\nlines" if n % every == 0 else "one line" for n in range(num_rows)}
    csv_path.write_text(
        "n,note\n" + "".join(f'{n},"{note}"\n' for n, note in notes.items())
    )
    df = read_csv(Location(spark, str(csv_path)), {"n": "int"})
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((row.n, row.note) for row in rows) == list(notes.items())
    assert max(Counter(row.task for row in rows).values()) < 400
