-- uses: clean_log
WITH standing AS (
    SELECT DISTINCT ON (prediction_id) *
    FROM loan_outcomes
    WHERE days_past_due IS NOT NULL AND received_at::DATE <= DATE '2026-10-15'
    ORDER BY prediction_id, received_at DESC, outcome_id DESC
)
SELECT DISTINCT
    p.prediction_id,
    coalesce(due_on <= DATE '2026-10-15', false) AS label_is_mature_at_evaluation,
    coalesce((days_past_due >= 90)::INT, p.actual_target) AS actual_target,
    coalesce(days_past_due, p.actual_days_past_due) AS actual_days_past_due,
    coalesce(received_at::DATE, labelled_on) AS actual_label_arrival_date,
    CASE WHEN outcome_id IS NOT NULL THEN 'servicing' WHEN p.actual_target IS NOT NULL THEN 'log'
        ELSE 'none' END AS label_source
FROM clean_log AS p
LEFT JOIN standing AS s ON p.prediction_id = s.prediction_id AND due_on <= DATE '2026-10-15'
