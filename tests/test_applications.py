import json
import math
from datetime import date

import pytest

from riskwatch.errors import FeatureError, MissingInputError
from riskwatch.plans import applications
from riskwatch.plans.prediction_log import payload_consistency_audit
from riskwatch.schema import FEATURES, LOG_COLUMNS
from riskwatch.sources.tables import read_table
from tests.builders import (
    APPLICANT,
    at,
    collect_by_key,
    make_prediction,
    make_registry_tables,
    make_request,
)

VALID_BODY = json.dumps(APPLICANT)


def body_with_fields(**overrides):
    return json.dumps({**APPLICANT, **overrides})


def body_with_raw_json(fragment):
    return f"{VALID_BODY[:-1]}, {fragment}}}"


# Synthetic request bodies, most deliberately invalid, paired with their expected validation errors.
BODY_CASES = [
    (VALID_BODY, []),
    (f" \n{VALID_BODY}\t", []),
    (None, ["body"]),
    (" ", ["body"]),
    ("null", ["body"]),
    (f"[{VALID_BODY}]", ["body"]),
    (VALID_BODY[:-1], ["body"]),
    (VALID_BODY + " and more", ["body"]),
    (VALID_BODY + VALID_BODY, ["body"]),
    (f"{VALID_BODY},{VALID_BODY}", ["body"]),
    (VALID_BODY + ',{"_end":"0"}]}', ["body"]),
    (VALID_BODY.replace('"', "'"), ["body"]),
    (body_with_raw_json('"x": NaN'), ["body"]),
    (body_with_raw_json('"age": 040'), ["body"]),
    (body_with_raw_json('"applicant_name": "raw\ttab"'), ["body"]),
    (body_with_raw_json('"remarks": "bad \\x escape"'), ["body"]),
    (body_with_raw_json('"age": 17'), ["age"]),
    (body_with_raw_json('"age": 17, "age": 41'), []),
    (body_with_raw_json('"age": null'), ["age"]),
    (body_with_raw_json('"\\u0061ge": 17'), ["age"]),
    (body_with_raw_json('"AGE": 17, "guarantor": {"age": 3, "age": 4}'), []),
    (body_with_raw_json('"age": {"a": 1, "a": 2}'), ["age"]),
    (body_with_raw_json('"age": {"a": 1, "a": 2}, "age": 40'), []),
    (body_with_raw_json('"applicant_name": [{"a": 1, "a": 2}]'), ["applicant_name"]),
    (body_with_raw_json('"applicant_name": "back\\\\", "remarks": "\\"age\\": 3"'), []),
    (body_with_raw_json('"total_income": 2e4'), []),
    (body_with_raw_json('"down_payment_amount": 1e999'), ["down_payment_amount"]),
    (body_with_fields(age=38.0, total_income="20000.50", bureau_score="-1"), []),
    (body_with_fields(age=38.5), ["age"]),
    (body_with_fields(age=1e30), ["age"]),
    (body_with_fields(age="38\n"), ["age"]),
    (body_with_fields(total_income="2e4"), ["total_income"]),
    (body_with_fields(number_of_dependents=True), ["number_of_dependents"]),
    (body_with_fields(number_of_installments=30), ["number_of_installments"]),
    (
        body_with_fields(gender="Unknown", age=16, bureau_score=100),
        ["age", "bureau_score", "gender"],
    ),
    (body_with_fields(gender="\u00a0fEMALE\t"), []),
    (body_with_fields(gender=["Female"]), ["gender"]),
    (
        body_with_fields(res_resident_status="Living  with Parents"),
        ["res_resident_status"],
    ),
    (body_with_fields(applicant_name=7), ["applicant_name"]),
    (body_with_fields(applicant_name=None, loan_origination_date=None), []),
    (body_with_fields(loan_origination_date=""), ["loan_origination_date"]),
    (body_with_fields(loan_origination_date="2026-02-30"), ["loan_origination_date"]),
    (body_with_fields(loan_origination_date="2026-10-20"), []),
    (body_with_fields(loan_origination_date="2026-10-21"), ["future_date"]),
    (
        body_with_fields(res_years_at_current_address=10, years_in_occupation=30),
        ["address_years"],
    ),
    (body_with_fields(years_in_occupation=22), []),
    (body_with_fields(years_in_occupation=23), ["occupation_years"]),
    (body_with_fields(down_payment_amount=80000), ["down_payment_covers_cost"]),
    (body_with_fields(down_payment_amount=4000), []),
    (body_with_fields(down_payment_amount=3999.99), ["down_payment_low"]),
    (body_with_fields(down_payment_amount=48000), []),
    (body_with_fields(down_payment_amount=48000.01), ["down_payment_high"]),
    ("{}", sorted(APPLICANT)),
]


def test_invalid_requests_are_quarantined_with_errors_and_original_body(
    spark, source, output
):
    requests = [
        make_request(request_id, body)
        for request_id, (body, _) in enumerate(BODY_CASES)
    ]
    tables = source(application_requests=requests * 2)
    errors_by_id = collect_by_key(
        applications.quarantine_applications(spark, tables, output),
        "request_id",
        "errors",
    )
    assert errors_by_id == {
        request_id: errors
        for request_id, (_, errors) in enumerate(BODY_CASES)
        if errors
    }
    quarantined = spark.read.parquet(
        str(output / "quarantined_applications/run=000001/requests")
    )
    assert collect_by_key(quarantined, "request_id", "body") == {
        request_id: BODY_CASES[request_id][0] for request_id in errors_by_id
    }


def test_accepted_applications_are_normalized(spark, source):
    requests = [
        make_request(1, age="38.0", channel=" online ", applicant_name=""),
        make_request(2, applicant_name=' Zoë "Z" ', loan_origination_date="2026-06-04"),
    ]
    tables = source(application_requests=requests)
    first, second = (
        applications.accept_applications(spark, tables).orderBy("request_id").collect()
    )
    assert (first.age, first.channel, first.loan_to_income_ratio) == (38, "ONLINE", 4.0)
    assert (first.applicant_name, first.loan_origination_date) == (
        "Unknown Applicant",
        None,
    )
    assert (second.applicant_name, second.loan_origination_date) == (
        ' Zoë "Z" ',
        date(2026, 6, 4),
    )


def test_responses_include_decision_reasons_and_label_date(spark, source):
    requests = [
        make_request(1, loan_origination_date="2026-06-04"),
        make_request(2, total_income=11000, bureau_score=-1),
        make_request(3, has_existing_loan="yes"),
    ]
    tables = source(application_requests=requests, **make_registry_tables())
    low_risk, moderate_risk, high_risk = sorted(
        applications.score_application_requests(spark, tables).collect()
    )
    assert (low_risk.decision, low_risk.default_probability_percent) == (
        "APPROVED",
        "11.92%",
    )
    assert (low_risk.approval_confidence, low_risk.expected_label_date) == (
        0.8808,
        date(2026, 9, 2),
    )
    assert low_risk.risk_factors == ["No major rule-based risk factor detected"]
    assert moderate_risk.decision == "NEEDS_MANUAL_REVIEW"
    assert moderate_risk.risk_factors == [
        "No bureau history",
        "Low declared monthly income",
        "High loan-to-income ratio",
    ]
    assert moderate_risk.top_reasons[2] == "No bureau history"
    assert (high_risk.decision, high_risk.expected_label_date) == (
        "HIGH_RISK_MANUAL_REVIEW",
        date(2027, 1, 18),
    )


def test_rerun_logs_only_new_requests(spark, source, output):
    first_request = make_request(1, received="2026-10-20T09:30:07.900")
    tables = source(
        application_requests=[first_request, make_request(2, age=5)],
        **make_registry_tables(),
    )
    applications.score_application_requests(spark, tables, output)
    source(application_requests=[first_request, make_request(3)])
    applications.score_application_requests(spark, tables, output)

    log = read_table(spark, output, "prediction_log")
    assert log.dtypes == list(LOG_COLUMNS.items())
    predictions = collect_by_key(log, "prediction_id")
    assert sorted(predictions) == ["request:1", "request:3"]
    assert predictions["request:1"].prediction_timestamp == at("2026-10-20T09:30:07")
    assert predictions["request:1"].actual_target is None
    assert payload_consistency_audit(spark, output).isEmpty()


@pytest.mark.parametrize("feature", ["shoe_size", "TARGET"])
def test_rejects_model_with_invalid_feature(spark, source, feature):
    tables = source(
        application_requests=[make_request(1)],
        **make_registry_tables(features=[*FEATURES, feature]),
    )
    with pytest.raises(FeatureError, match=feature):
        applications.score_application_requests(spark, tables)


def test_scoring_without_model_raises_missing_input_error(spark, source):
    with pytest.raises(MissingInputError, match="model_versions"):
        applications.score_application_requests(
            spark, source(application_requests=[make_request(1)])
        )


def test_payload_audit_compares_by_value_and_type(spark, source):
    log = [
        make_prediction("same", input_payload_json=body_with_fields(age=40.0, extra=1)),
        make_prediction(
            "gaps",
            total_income=math.nan,
            input_payload_json=body_with_fields(total_income=None),
        ),
        make_prediction(
            "typed", input_payload_json=body_with_fields(age="40", gender="female")
        ),
        make_prediction("blanked", age=None),
        *[make_prediction("cut", input_payload_json=VALID_BODY[:50])] * 2,
    ]
    audit_failures = payload_consistency_audit(
        spark, source(prediction_log=log)
    ).collect()
    assert sorted(map(tuple, audit_failures)) == [
        ("blanked", "MISMATCH", ["age"]),
        ("cut", "UNREADABLE", []),
        ("typed", "MISMATCH", ["age", "gender"]),
    ]
