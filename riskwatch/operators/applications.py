"""Validation of JSON loan applications. All operations are stateless, so they support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.json_text import json_number, json_object, json_string
from riskwatch.functions.loans import (
    in_range,
    loan_to_income,
    worked_before_working_age,
)
from riskwatch.functions.values import (
    normalize_category,
    matching_condition_names,
    empty_string_array,
    plain_decimal,
    missing_to_null,
    parse_date,
)
from riskwatch.operators.columns import with_converted_columns
from riskwatch.schema import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    INPUTS,
    NUMERIC_INPUTS,
    RATIO_COLUMN,
    TABLE_SCHEMAS,
)

OPTIONAL_FIELDS = ("applicant_name", "loan_origination_date")
ACCEPTED_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "applicant_name": "string",
    "loan_origination_date": "date",
    **FEATURE_COLUMNS,
}
REJECTED_COLUMNS = {**TABLE_SCHEMAS["application_requests"], "errors": "array<string>"}


def _field(name: str) -> Column:
    return F.col(f"_json.{name}")


def _parse_number(value: Column) -> Column:
    return F.coalesce(json_number(value), plain_decimal(json_string(value)))


def _with_parsed_fields(requests: DataFrame) -> DataFrame:
    """Add a column per field, null on a type mismatch. Numbers stay doubles until validated."""
    df = requests.withColumn("_json", json_object("body", (*INPUTS, *OPTIONAL_FIELDS)))
    string_fields = {
        name: _field(name) for name in (*CATEGORICAL_FEATURES, *OPTIONAL_FIELDS)
    }
    df = with_converted_columns(df, string_fields, json_string)
    cleaned = {
        name: normalize_category(name, values)
        for name, values in policy.CATEGORIES.items()
    }
    cleaned["loan_origination_date"] = parse_date("loan_origination_date")
    numeric_fields = {name: _field(name) for name in NUMERIC_INPUTS}
    return with_converted_columns(
        df.withColumns(cleaned), numeric_fields, _parse_number
    )


def _is_valid(name: str) -> Column:
    value = F.col(name)
    if name in OPTIONAL_FIELDS:
        return value.isNotNull() | _field(name).isNull()
    valid = missing_to_null(name, FEATURE_COLUMNS[name]).isNotNull()
    if name in policy.APPLICATION_RANGES:
        valid &= in_range(name, policy.APPLICATION_RANGES)
    if name == "number_of_installments":
        valid &= value.isin(*policy.LOAN_TERMS)
    return valid & (value % 1 == 0) if FEATURE_COLUMNS[name] == "int" else valid


def _plausibility_rules() -> dict[str, Column]:
    """Return the cross-field rules in priority order. Each condition is true on a violation."""
    min_ratio, max_ratio = policy.DOWN_PAYMENT_SHARE_RANGE
    down_payment_ratio = F.try_divide("down_payment_amount", "loan_asset_cost")
    return {
        "address_years": F.expr(
            "res_years_at_current_address > res_years_at_current_city"
        ),
        "occupation_years": worked_before_working_age(),
        "down_payment_covers_cost": F.expr("down_payment_amount >= loan_asset_cost"),
        "down_payment_low": down_payment_ratio < min_ratio,
        "down_payment_high": down_payment_ratio > max_ratio,
        "future_date": F.col("loan_origination_date") > F.to_date("received_at"),
    }


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's cleaned fields and an ``errors`` array, which is empty if it is valid.

    ``errors`` contains ``body`` if the body is not a JSON object. Otherwise it lists all invalid
    fields or, if there are none, the first violated plausibility rule.
    """
    invalid = {name: ~_is_valid(name) for name in sorted((*INPUTS, *OPTIONAL_FIELDS))}
    errors = (
        F.when(F.isnull("_json"), F.lit(["body"]))
        .when(F.size("_invalid") > 0, F.col("_invalid"))
        .otherwise(F.slice(matching_condition_names(_plausibility_rules()), 1, 1))
    )
    # The explode blocks predicate pushdown on ``errors``, which would repeat the parsing per field.
    return (
        _with_parsed_fields(requests)
        .withColumn("_invalid", matching_condition_names(invalid))
        .withColumn("errors", F.explode(F.array(errors)))
        .drop("_json", "_invalid")
    )


def to_applications(validated: DataFrame) -> DataFrame:
    """Cast numeric fields, fill in missing applicant names and add the loan-to-income ratio."""
    name = F.col("applicant_name")
    columns = {
        field: F.col(field).try_cast(FEATURE_COLUMNS[field]) for field in NUMERIC_INPUTS
    }
    columns["applicant_name"] = F.when(name != "", name).otherwise(
        policy.UNKNOWN_APPLICANT
    )
    columns[RATIO_COLUMN] = loan_to_income()
    return validated.withColumns(columns)


def is_accepted() -> Column:
    """Return a condition that is true for requests with no validation errors."""
    return F.size("errors") == 0


def get_accepted_applications(validated: DataFrame) -> DataFrame:
    """Return the valid applications, typed, with canonical categories and all model features."""
    return to_applications(validated.filter(is_accepted())).select(*ACCEPTED_COLUMNS)


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw body and validation errors."""
    return validated.filter(~is_accepted()).select(*REJECTED_COLUMNS)


def find_payload_errors(prediction_log: DataFrame) -> DataFrame:
    """Return predictions whose stored payload is UNREADABLE or a MISMATCH with the logged inputs.

    ``fields`` lists the inputs that differ.
    """

    def is_mismatch(name: str) -> Column:
        logged = missing_to_null(name, FEATURE_COLUMNS[name])
        both_null = logged.isNull() & _field(name).isNull()
        return ~F.coalesce(F.col(f"sent_{name}") == logged, both_null)

    df = prediction_log.withColumn("_json", json_object("input_payload_json", INPUTS))
    for names, parse in (
        (NUMERIC_INPUTS, json_number),
        (CATEGORICAL_FEATURES, json_string),
    ):
        df = with_converted_columns(
            df, {f"sent_{name}": _field(name) for name in names}, parse
        )

    is_unreadable = F.isnull("_json")
    mismatches = matching_condition_names(
        {name: is_mismatch(name) for name in sorted(INPUTS)}
    )
    result = F.struct(
        F.when(is_unreadable, "UNREADABLE").otherwise("MISMATCH").alias("fault"),
        F.when(is_unreadable, empty_string_array())
        .otherwise(mismatches)
        .alias("fields"),
    )
    results = df.select("prediction_id", F.inline(F.array(result)))
    return results.filter("fault = 'UNREADABLE' OR size(fields) > 0")
