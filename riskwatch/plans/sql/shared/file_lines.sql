-- uses: loan_columns
-- Every line of every delivered file, with its fields and whether it closes its quotes.
WITH split AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM loan_files
    WHERE content <> ''
), numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM split
)
SELECT
    *,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS closed,
    [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields,
    [lower(f) FOR f IN fields] AS lowered,
    line_no = 1 AND closed AND lowered = (SELECT names FROM loan_columns) AS is_declared_header
FROM numbered
