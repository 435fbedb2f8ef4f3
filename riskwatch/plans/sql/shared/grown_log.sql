-- uses: stream_score_requests
-- The stored log with one more record for each accepted request.
SELECT * FROM main.prediction_log
UNION ALL BY NAME
SELECT * EXCLUDE (request_id), 'request:' || request_id AS prediction_id FROM stream_score_requests
