-- The rows that the using statement names to_score, each with an id of its own.
SELECT *, row_number() OVER (ORDER BY to_score) AS row_id FROM to_score
