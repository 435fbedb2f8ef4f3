-- uses: evaluated_predictions
SELECT DISTINCT
    score AS threshold,
    (sum(label) OVER reached)::BIGINT AS true_positive,
    (sum(1 - label) OVER reached)::BIGINT AS false_positive,
    true_positive / nullif(sum(label) OVER (), 0) AS true_positive_rate,
    false_positive / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate,
    true_positive / (true_positive + false_positive) AS precision
FROM evaluated_predictions
WINDOW reached AS (ORDER BY score DESC)
