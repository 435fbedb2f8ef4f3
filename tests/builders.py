"""Builders for small test tables. All people, loans and models are synthetic."""

import json
import os
import time
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskwatch import policy
from riskwatch.models.trees import Node
from riskwatch.schema import FEATURES, LOAN_COLUMNS, TABLE_SCHEMAS, TREE_NODES_TYPE

_NODE_TYPES = [
    pa.string(),
    pa.float64(),
    pa.string(),
    *[pa.int32()] * 3,
    *[pa.float64()] * 3,
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    TREE_NODES_TYPE: pa.list_(pa.struct(zip(Node._fields, _NODE_TYPES, strict=True))),
}

APPLICANT = {
    "bureau_score": 700,
    "down_payment_amount": 20000.0,
    "res_years_at_current_city": 9,
    "res_years_at_current_address": 4,
    "interest_rate": 16.0,
    "loan_asset_cost": 80000.0,
    "age": 40,
    "number_of_installments": 24,
    "total_income": 20000.0,
    "years_in_occupation": 7,
    "number_of_dependents": 2,
    "gender": "Female",
    "channel": "DIRECT",
    "marital_status": "Single",
    "manufacturer": "Suzuki",
    "occupation_type": "Employed",
    "res_resident_status": "Owned",
    "has_existing_loan": "No",
}

# Margins: -2 for the standard applicant, +1 for a ratio of 5 or more, +1.5 for an existing loan.
TREES = [
    [
        Node("loan_to_income_ratio", 5.0, None, 1, 2, 2, 8.0, 10.0),
        Node(cover=6.0, leaf_value=-2.0),
        Node(cover=4.0, leaf_value=-1.0),
    ],
    [
        Node("has_existing_loan", None, "Yes", 1, 2, 2, 2.0, 10.0),
        Node(cover=3.0, leaf_value=1.5),
        Node(cover=7.0, leaf_value=0.0),
    ],
]


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_loan(account: str | None = "A1", **changes) -> dict:
    """Build a matured loan that passes all validation checks by default."""
    return {
        **{name: "text" for name, dtype in LOAN_COLUMNS.items() if dtype == "string"},
        **APPLICANT,
        "loan_account_no": account,
        "loan_origination_date": "2025-06-01",
        "label_determination_date": "2025-08-30",
        "label_is_mature": "True",
        "days_past_due": 0,
        "target": 0,
        **changes,
    }


def pending_loan(account: str | None = "P1", **changes) -> dict:
    dates = {
        "loan_origination_date": "2026-06-04",
        "label_determination_date": "2026-09-02",
    }
    return make_loan(account, **{"label_is_mature": "False", **dates, **changes})


def random_loans(count: int, seed: int = 1, signal: float = 1.0) -> list[dict]:
    """Generate matured 2025 loans; ``signal`` scales the effect of income and debt on defaults."""
    rng = np.random.default_rng(seed)
    loans = []
    for index in range(count):
        income = round(rng.uniform(8000, 40000), 2)
        has_existing_loan = rng.random() < 0.4
        margin = -1 + signal * ((24000 - income) / 6000 + 1.5 * has_existing_loan - 0.6)
        target = int(rng.random() < 1 / (1 + np.exp(-margin)))
        month = index % 9 + 1
        loans.append(
            make_loan(
                f"R{index:05d}",
                total_income=None if index % 50 == 0 else income,
                has_existing_loan="Yes" if has_existing_loan else "No",
                age=int(rng.integers(25, 60)),
                interest_rate=(
                    float("nan") if index % 70 == 0 else round(rng.uniform(9, 25), 2)
                ),
                loan_origination_date=f"2025-{month:02d}-10",
                label_determination_date=f"2025-{month + 3:02d}-10",
                days_past_due=120 * target,
                target=target,
            )
        )
    return loans


def make_request(
    request_id: int, body: str | None = "", received="2026-10-20T09:30:00", **changes
):
    """Build a request whose body defaults to ``APPLICANT`` with ``changes`` applied."""
    payload = json.dumps({**APPLICANT, **changes}) if body == "" else body
    return {"request_id": request_id, "received_at": at(received), "body": payload}


def make_prediction(
    prediction_id: str, probability=0.5, made="2026-03-01T10:15:00", **changes
) -> dict:
    return {
        **APPLICANT,
        "prediction_id": prediction_id,
        "prediction_timestamp": at(made),
        "model_version": "v1",
        "decision": "APPROVED",
        "default_probability": probability,
        "label_status": policy.PENDING_STATUS,
        "expected_label_date": "2026-05-30",
        "loan_to_income_ratio": 4.0,
        "input_payload_json": json.dumps(APPLICANT),
        **changes,
    }


def make_outcome(
    outcome_id,
    prediction_id,
    days_past_due,
    received="2026-06-01T08:00:00",
    branch="North",
):
    return {
        "outcome_id": outcome_id,
        "prediction_id": prediction_id,
        "days_past_due": days_past_due,
        "received_at": at(received),
        "branch_name": branch,
    }


def version(number: int, stage: str, name: str = policy.MODEL_NAME, **changes) -> dict:
    return {
        "version_id": sum(name.encode()) * 100 + number,
        "model_name": name,
        "version_no": number,
        "stage": stage,
        "aliases": [],
        "run_id": f"{name}-{number}",
        "created_at": at("2026-01-01T00:00:00"),
        "features": list(FEATURES),
        "metrics_json": json.dumps(dict.fromkeys(policy.MODEL_METRICS, 0.7)),
        **changes,
    }


def make_auc_metric(
    run_id: str, value: float | None, logged_at: str = "2026-01-01T00:00:00"
) -> dict:
    return {
        "run_id": run_id,
        "metric": "auc_roc",
        "metric_value": value,
        "logged_at": at(logged_at),
    }


def make_registry_tables(trees=TREES, **changes) -> dict[str, list[dict]]:
    """Build registry tables containing a single model version in the Production stage."""
    production_version = version(1, "Production", **changes)
    tree_rows = [
        {
            "tree_id": tree_no,
            "version_id": production_version["version_id"],
            "tree_no": tree_no,
            "nodes": [node._asdict() for node in tree],
        }
        for tree_no, tree in enumerate(trees, start=1)
    ]
    return {"model_versions": [production_version], "model_trees": tree_rows}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table, with a later mtime than its existing files."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in TABLE_SCHEMAS[name].items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{file_index}.parquet"
        )
        os.utime(
            table_dir / f"{file_index}.parquet", (time.time(), time.time() + file_index)
        )
    return str(folder)


def drop_column(source: str, table: str, column: str) -> None:
    for file in (Path(source) / f"{table}.parquet").iterdir():
        pq.write_table(pq.read_table(file).drop_columns(column), file)


def finished_runs(output_dir: Path) -> list[Path]:
    return sorted(marker.parent for marker in output_dir.glob("run=*/_FINISHED*"))


def collect_by_key(df, key_column: str, value_column: str | None = None) -> dict:
    """Collect rows, or one column's values, into a dict by key, asserting that keys are unique."""
    rows = df.collect()
    by_key = {
        row[key_column]: row if value_column is None else row[value_column]
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def pairwise_auc(scores_and_labels: list[tuple[float, int]]) -> float | None:
    """Compute a reference AUC by comparing every (default, non-default) pair of scores."""
    positives, negatives = (
        np.array([s for s, label in scores_and_labels if label == target])
        for target in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
