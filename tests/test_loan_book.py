"""Tests for loan book ingestion, upserts and validation."""

import math
from collections import Counter
from datetime import date

import pytest
from riskwatch.plans import ingestion
from riskwatch.schema import LOAN_COLUMNS
from tests.builders import at, finished_runs, collect_by_key, make_loan

HEADER = ",".join(LOAN_COLUMNS)


def make_csv_line(account, **overrides):
    loan = make_loan(account, **overrides)
    return ",".join(str(loan[name]) for name in LOAN_COLUMNS)


def make_delivery(
    file_id, *lines, name="extract.csv", delivered="2026-07-01T00:00:00", end="\n"
):
    content = end.join(lines) if lines else None
    return {
        "file_id": file_id,
        "file_name": name,
        "delivered_at": at(delivered),
        "content": content,
    }


# Synthetic files with deliberately malformed headers, lines and values.
FILES = [
    make_delivery(
        1,
        "\ufeff" + HEADER.upper(),
        make_csv_line(
            "A", branch_name='"North, ""old"" town"', age="38.0", label_is_mature="tRUE"
        ),
        "",
        make_csv_line(
            " B ",
            age="38.5",
            bureau_score="3000000000",
            total_income="1e4",
            gender='""',
        ),
        make_csv_line(
            "C",
            loan_origination_date="2025-6-1",
            label_is_mature=" true",
            interest_rate="+5",
        ),
        make_csv_line("too many") + ",1",
        make_csv_line("open", target='"1'),
        "",
        end="\r\n",
    ),
    make_delivery(2, HEADER.replace("age,", ""), make_csv_line("D")),
    make_delivery(3),
    make_delivery(4),
    make_delivery(5, "", name="other.csv"),
]


def test_ingestion_parses_well_formed_lines_and_quarantines_malformed_input(
    spark, source, output
):
    loans = collect_by_key(
        ingestion.ingest_loan_files(spark, source(loan_files=FILES), output), "line_no"
    )
    assert sorted(loans) == [2, 4, 5]
    valid_row = loans[2]
    bad_numbers = loans[4]
    bad_formats = loans[5]
    assert (valid_row.branch_name, valid_row.age, valid_row.target) == (
        'North, "old" town',
        38,
        0,
    )
    assert (valid_row.loan_origination_date, valid_row.label_is_mature) == (
        date(2025, 6, 1),
        True,
    )
    assert bad_numbers.loan_account_no == " B "
    assert {
        bad_numbers.age,
        bad_numbers.bureau_score,
        bad_numbers.total_income,
        bad_numbers.gender,
    } == {None}
    assert {
        bad_formats.loan_origination_date,
        bad_formats.label_is_mature,
        bad_formats.interest_rate,
    } == {None}

    (run_dir,) = finished_runs(output / "ingested_loans")
    rejected_lines = collect_by_key(
        spark.read.parquet(str(run_dir / "refused_lines")), "line_no", "reason"
    )
    assert rejected_lines == {6: "WRONG_FIELD_COUNT", 7: "UNCLOSED_QUOTE"}
    rejected_files = collect_by_key(
        spark.read.parquet(str(run_dir / "refused_files")), "file_id", "reason"
    )
    assert rejected_files == {2: "BAD_HEADER", 3: "EMPTY", 4: "EMPTY", 5: "EMPTY"}


def test_file_audit(spark, source):
    audit = collect_by_key(
        ingestion.loan_file_audit(spark, source(loan_files=FILES)), "file_id"
    )
    assert tuple(audit[1])[2:] == ("OK", [], 5, 2, False)
    assert tuple(audit[2])[2:] == ("BAD_HEADER", ["age"], 1, 1, False)
    assert tuple(audit[4])[2:] == ("EMPTY", list(LOAN_COLUMNS), 0, 0, True)
    assert not audit[3].is_resend and not audit[5].is_resend


def test_ingestion_reads_csv_directory(spark, tmp_path):
    (tmp_path / "loan_files").mkdir()
    long_text = '"' + 'a "" b, ' * 20_000 + '"'
    (tmp_path / "loan_files/july 1+2.csv").write_text(
        f"{HEADER}\n{make_csv_line('A', industry=long_text)}\n"
    )
    assert (
        ingestion.ingest_loan_files(spark, tmp_path).first().industry
        == 'a " b, ' * 20_000
    )
    assert (
        ingestion.loan_file_audit(spark, tmp_path).first().file_name == "july 1+2.csv"
    )


def test_upsert_replaces_all_rows_for_account_with_latest_record(spark, source, output):
    files = [
        make_delivery(
            9,
            HEADER,
            make_csv_line("A", age=21),
            make_csv_line("N", age=22),
            make_csv_line(""),
        ),
        make_delivery(
            1,
            HEADER,
            make_csv_line("A", age=23),
            make_csv_line("A", age=""),
            delivered="2026-07-02T00:00:00",
        ),
    ]
    loans = [
        make_loan("A"),
        make_loan("A"),
        make_loan("K"),
        make_loan("K"),
        make_loan(None),
    ]
    merged_df = ingestion.upsert_loan_deliveries(
        spark, source(loans=loans, loan_files=files), output
    )
    assert Counter(
        (r.loan_account_no, r.age, r.action, r.file_id) for r in merged_df.collect()
    ) == {
        ("A", None, "updated", 1): 1,
        ("N", 22, "inserted", 9): 1,
        ("K", 40, "kept", None): 2,
        (None, 40, "kept", None): 1,
    }
    assert (
        spark.read.parquet(str(output / "loan_book/run=000001/without_account")).count()
        == 1
    )
