-- uses: file_lines
WITH headers AS (
    SELECT * FROM file_lines WHERE line_no = 1
), counts AS (
    SELECT
        file_id,
        count(*) AS data_lines,
        count(*) FILTER (NOT l.closed OR len(l.fields) <> len(h.fields)) AS malformed_lines
    FROM file_lines AS l JOIN headers AS h USING (file_id)
    WHERE l.line_no > 1 AND l.line <> ''
    GROUP BY file_id
)
SELECT
    file_id,
    file_name,
    CASE WHEN line IS NULL THEN 'EMPTY' WHEN is_declared_header THEN 'OK' ELSE 'BAD_HEADER' END
        AS status,
    [c FOR c IN declared IF NOT list_contains(coalesce(lowered, []), c)] AS missing_columns,
    coalesce(data_lines, 0) AS data_lines,
    coalesce(malformed_lines, 0) AS malformed_lines,
    row_number() OVER (PARTITION BY file_name, content ORDER BY delivered_at, file_id) > 1
        AS is_resend
FROM (SELECT *, (SELECT names FROM loan_columns) AS declared FROM loan_files)
LEFT JOIN headers USING (file_id)
LEFT JOIN counts USING (file_id)
