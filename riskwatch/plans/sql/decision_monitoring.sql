SELECT decision, count(*) AS count, round(count(*) / sum(count(*)) OVER (), 4) AS share
FROM prediction_log
GROUP BY decision
