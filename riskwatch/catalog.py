"""Catalog of the jobs available from the CLI, keyed by name."""

from riskwatch.plans import (
    applications,
    delayed_labels,
    features,
    ingestion,
    lifecycle,
    model_review,
    monitoring,
    portfolio,
    prediction_log,
    quality,
    registry,
    release,
    retraining,
    scoring,
    study,
    training,
)
from riskwatch.streaming import label_join, live, outcomes, predictions, requests

_JOBS = (
    ingestion.import_loan_book,
    ingestion.ingest_loan_files,
    ingestion.loan_file_audit,
    ingestion.upsert_loan_deliveries,
    quality.validate_loan_dataset,
    quality.loan_row_violations,
    quality.validation_by_branch,
    quality.duplicate_loan_accounts,
    quality.label_integrity_by_month,
    quality.loan_column_profile,
    quality.approx_quality_profile,
    quality.category_spelling_report,
    applications.accept_applications,
    applications.quarantine_applications,
    applications.daily_rejection_reasons,
    applications.application_risk_factors,
    applications.score_application_requests,
    applications.score_attributions,
    scoring.batch_score_pending_loans,
    scoring.score_newest_loans,
    scoring.branch_review_queue,
    scoring.attribution_summary,
    prediction_log.append_log_with_backup,
    prediction_log.prediction_log_csv_exchange,
    prediction_log.payload_consistency_audit,
    prediction_log.replay_logged_predictions,
    features.training_features,
    features.stratified_split,
    features.class_balance,
    features.one_hot_features,
    features.label_encoded_features,
    features.retraining_set,
    portfolio.maturity_split,
    portfolio.default_rate_by_occupation,
    portfolio.default_rate_by_bureau_bucket,
    portfolio.default_rate_by_income_multiple,
    portfolio.income_by_occupation,
    portfolio.asset_cost_by_manufacturer,
    portfolio.loan_to_income_summary,
    portfolio.approx_branch_quantiles,
    portfolio.correlation_matrix,
    monitoring.numeric_drift_report,
    monitoring.categorical_drift_report,
    monitoring.psi_bin_detail,
    monitoring.ks_drift,
    monitoring.chi_square_drift,
    monitoring.data_quality_report,
    monitoring.approx_numeric_drift,
    monitoring.decision_monitoring,
    monitoring.monitor_predictions,
    monitoring.data_drift_report,
    monitoring.monthly_feature_drift,
    monitoring.branch_drift,
    monitoring.weekly_score_drift,
    delayed_labels.evaluate_delayed_labels,
    delayed_labels.merge_outcomes_into_log,
    delayed_labels.threshold_sweep,
    delayed_labels.roc_curve,
    delayed_labels.monthly_model_performance,
    delayed_labels.calibration_table,
    delayed_labels.logistic_recalibration,
    delayed_labels.risk_factor_default_rates,
    delayed_labels.label_backlog_by_month,
    delayed_labels.label_delay_by_branch,
    delayed_labels.live_ab_test,
    model_review.boosting_round_curve,
    model_review.champion_challenger_comparison,
    model_review.fairness_audit,
    model_review.branch_model_performance,
    model_review.approx_model_auc,
    registry.model_registry_listing,
    registry.production_auc_lookup,
    registry.promote_candidate_models,
    registry.model_artifact_checks,
    registry.top_feature_importances,
    release.release_readiness_checks,
    requests.stream_validate_requests,
    requests.stream_score_requests,
    predictions.stream_log_dedup,
    predictions.stream_decision_windows,
    predictions.stream_drift_monitor,
    label_join.stream_label_join,
    outcomes.stream_outcome_upsert,
    outcomes.stream_delayed_performance,
    live.live_scoring_and_monitoring,
    training.train_default_model,
    training.tracked_training_run,
    training.train_random_forest,
    training.train_label_encoded_model,
    training.out_of_time_backtest,
    training.fit_rule_scorecard,
    retraining.retrain_trigger,
    retraining.retrain_and_promote,
    study.portfolio_study,
    lifecycle.model_lifecycle_run,
    lifecycle.registry_history_run,
)

JOBS = {job.__name__: job for job in _JOBS}

# Jobs whose failed checks must block downstream steps.
QUALITY_GATES = (quality.validate_loan_dataset, release.release_readiness_checks)
