"""Table schemas, with columns in storage order, and model feature lists."""

from collections.abc import Mapping

LOAN_COLUMNS = {
    "loan_account_no": "string",
    "product_description": "string",
    "loan_origination_date": "string",
    "bureau_score": "int",
    "down_payment_amount": "double",
    "branch_name": "string",
    "res_years_at_current_city": "int",
    "res_years_at_current_address": "int",
    "interest_rate": "double",
    "loan_asset_cost": "double",
    "gender": "string",
    "channel": "string",
    "age": "int",
    "number_of_installments": "int",
    "res_city": "string",
    "res_province": "string",
    "total_income": "double",
    "asset_model": "string",
    "industry": "string",
    "nature_of_business": "string",
    "marital_status": "string",
    "manufacturer": "string",
    "occupation_type": "string",
    "res_resident_status": "string",
    "years_in_occupation": "int",
    "has_existing_loan": "string",
    "number_of_dependents": "int",
    "days_past_due": "int",
    "label_determination_date": "string",
    "label_is_mature": "string",
    "target": "int",
}
LOAN_DATE_COLUMNS = ("loan_origination_date", "label_determination_date")

# Applicant-provided inputs. The model also uses a ratio derived from asset cost and income.
NUMERIC_INPUTS = (
    "bureau_score",
    "down_payment_amount",
    "res_years_at_current_city",
    "res_years_at_current_address",
    "interest_rate",
    "loan_asset_cost",
    "age",
    "number_of_installments",
    "total_income",
    "years_in_occupation",
    "number_of_dependents",
)
CATEGORICAL_FEATURES = (
    "gender",
    "channel",
    "marital_status",
    "manufacturer",
    "occupation_type",
    "res_resident_status",
    "has_existing_loan",
)
RATIO_COLUMN = "loan_to_income_ratio"
INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_FEATURES)
NUMERIC_FEATURES = (*NUMERIC_INPUTS, RATIO_COLUMN)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
FEATURE_COLUMNS = {name: LOAN_COLUMNS.get(name, "double") for name in FEATURES}

# Columns that leak the target and must never be used as features.
LEAKAGE_COLUMNS = (
    "days_past_due",
    "label_determination_date",
    "loan_origination_date",
    "target",
    "label_is_mature",
)

LOG_COLUMNS = {
    "prediction_id": "string",
    "prediction_timestamp": "timestamp_ntz",
    "applicant_name": "string",
    "model_version": "string",
    "decision": "string",
    "default_probability": "double",
    "default_probability_percent": "string",
    "approval_confidence": "double",
    "top_reasons": "string",
    "risk_factors": "string",
    "label_status": "string",
    "expected_label_date": "string",
    "label_is_mature_at_prediction": "boolean",
    "actual_target": "int",
    "actual_days_past_due": "int",
    "actual_label_arrival_date": "string",
    "loan_origination_date": "string",
    **FEATURE_COLUMNS,
    "input_payload_json": "string",
}

TREE_NODES_TYPE = (
    "array<struct<feature: string, threshold: double, category: string, yes_node: int, "
    "no_node: int, missing_node: int, gain: double, cover: double, leaf_value: double>>"
)

TABLE_SCHEMAS = {
    "loans": LOAN_COLUMNS,
    "loan_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    "application_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "prediction_log": LOG_COLUMNS,
    "loan_outcomes": {
        "outcome_id": "bigint",
        "prediction_id": "string",
        "branch_name": "string",
        "determined_on": "date",
        "received_at": "timestamp_ntz",
        "days_past_due": "int",
    },
    "model_versions": {
        "version_id": "bigint",
        "model_name": "string",
        "version_no": "int",
        "stage": "string",
        "aliases": "array<string>",
        "run_id": "string",
        "created_at": "timestamp_ntz",
        "features": "array<string>",
        "metrics_json": "string",
    },
    "run_metrics": {
        "run_id": "string",
        "metric": "string",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
    "training_runs": {
        "run_id": "string",
        "added_by": "string",
        "classifier": "string",
        "random_seed": "int",
        "test_size": "double",
        "threshold": "double",
        "trained_on": "string",
    },
    "model_trees": {
        "tree_id": "bigint",
        "version_id": "bigint",
        "tree_no": "int",
        "nodes": TREE_NODES_TYPE,
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
