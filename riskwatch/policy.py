"""Credit policy constants: label definition, decision bands, limits and alert thresholds."""

from datetime import date

SEED = 42
MODEL_NAME = "default-risk"
TRAINING_RULE = "matured_labels_only"

# A loan defaults at 90 days past due, so its label is expected 90 days after origination.
DEFAULT_DAYS_PAST_DUE = 90
LABEL_WINDOW_DAYS = 90
REPORTING_GRACE_DAYS = 30
PENDING_STATUS = "PENDING, outcome observable after 90+ days"

# Default business dates for the loan book snapshot and for evaluating delayed labels.
BOOK_DATE = date(2026, 6, 4)
EVALUATION_DATE = date(2026, 10, 15)

# Decision thresholds on the probability of default, and candidates for threshold analysis.
REVIEW_THRESHOLD = 0.20
DEFAULT_THRESHOLD = 0.35
CANDIDATE_THRESHOLDS = (0.25, 0.30, 0.35, 0.40, 0.45, 0.50)

# Model governance: required metrics, minimum metric values for retraining, promotion tolerance.
MODEL_METRICS = ("auc_roc", "precision", "recall", "f1", "accuracy")
METRIC_FLOORS = {"auc_roc": 0.65, "f1": 0.45, "recall": 0.50}
PROMOTION_TOLERANCE = 0.02
MIN_RELIABLE_ROWS = 30
REPRODUCTION_TOLERANCE = 0.001

# Drift alert thresholds.
MODERATE_PSI = 0.10
SIGNIFICANT_PSI = 0.25
DRIFT_DISTANCE = 0.1
DATASET_DRIFT_SHARE = 0.5

# Data quality expectations for the loan book.
EXPECTED_LOAN_ROWS = 5000
MATURE_SHARE_RANGE = (0.75, 0.90)
NO_BUREAU_HISTORY = -1
LOAN_TERMS = (12, 18, 24, 36)

# Canonical values of the categorical features.
CATEGORIES = {
    "gender": ("Male", "Female"),
    "channel": ("DEALER", "DIRECT", "ONLINE"),
    "marital_status": ("Single", "Married", "Live-in", "Widowed/Separated"),
    "manufacturer": ("Honda", "Yamaha", "Suzuki", "Kawasaki", "Rusi", "TMX"),
    "occupation_type": (
        "Tricycle/Jeepney Driver",
        "Sari-sari Store Owner",
        "Construction Worker",
        "Employed",
        "OFW Dependent",
        "Other Self Employed",
    ),
    "res_resident_status": ("Owned", "Rented", "Living with Parents"),
    "has_existing_loan": ("Yes", "No"),
}

# Expected ranges (inclusive) for booked loans; None means no upper bound.
LOAN_RANGES = {
    "age": (18, 70),
    "total_income": (1, None),
    "loan_asset_cost": (30_000, 200_000),
    "interest_rate": (5, 30),
    "number_of_dependents": (0, 10),
    "bureau_score": (300, 900),
    "down_payment_amount": (0, None),
    "days_past_due": (0, None),
    "res_years_at_current_city": (0, None),
    "res_years_at_current_address": (0, None),
}

# Valid ranges (inclusive) for new applications.
APPLICATION_RANGES = {
    "bureau_score": (300, 900),
    "down_payment_amount": (0, None),
    "res_years_at_current_city": (0, 70),
    "res_years_at_current_address": (0, 70),
    "interest_rate": (5, 30),
    "loan_asset_cost": (30_000, 200_000),
    "age": (18, 70),
    "total_income": (5_000, 200_000),
    "years_in_occupation": (0, 60),
    "number_of_dependents": (0, 10),
}
WORKING_AGE = 18
DOWN_PAYMENT_SHARE_RANGE = (0.05, 0.60)
UNKNOWN_APPLICANT = "Unknown Applicant"
