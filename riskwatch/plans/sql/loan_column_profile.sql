-- uses: clean_loans, loan_columns
WITH figures AS (
    SELECT {
        data_type: typeof(any_value(COLUMNS(*))),
        row_count: count(*),
        missing_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        longest: max(length(COLUMNS(*)::VARCHAR))
    } AS '\0'
    FROM clean_loans
)
SELECT
    column_name,
    list_position((SELECT names FROM loan_columns), column_name) AS column_no,
    MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'DOUBLE': 'double'}[f.data_type] AS data_type,
    f.row_count,
    f.missing_count,
    f.distinct_count,
    if(f.data_type = 'VARCHAR', f.longest, NULL)::INT AS max_length
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE f)
WHERE column_no IS NOT NULL
