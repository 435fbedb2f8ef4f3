-- uses: clean_loans, numeric_features
WITH numbers AS (
    SELECT branch_name, matured, pending, feature, value
    FROM (
        UNPIVOT clean_loans ON
            bureau_score, down_payment_amount, res_years_at_current_city,
            res_years_at_current_address, interest_rate, loan_asset_cost, age,
            number_of_installments, total_income, years_in_occupation, number_of_dependents,
            loan_to_income_ratio
        INTO NAME feature VALUE value
    )
), sorted AS (
    SELECT branch_name, feature, list(value ORDER BY value) FILTER (matured) AS v
    FROM numbers
    GROUP BY branch_name, feature
    HAVING bool_or(matured) AND bool_or(pending)
), deciles AS (
    SELECT branch_name, feature, list_sort(list_distinct([
        v[p // 10 + 1] + (v[(p + 9) // 10 + 1] - v[p // 10 + 1]) * (p % 10) / 10
        FOR p IN [(len(v) - 1) * tenth FOR tenth IN range(11)]
    ])) AS edges
    FROM sorted
), bins AS (
    SELECT branch_name, feature, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge,
        bin_no = len(edges) - 1 AS is_last
    FROM (SELECT *, unnest(range(1, len(edges))) AS bin_no FROM deciles WHERE len(edges) >= 3)
), shares AS (
    SELECT
        branch_name,
        feature,
        count_if(matured) / sum(count_if(matured)) OVER whole AS reference_share,
        count_if(pending) / greatest(sum(count_if(pending)) OVER whole, 1) AS current_share
    FROM bins JOIN numbers USING (branch_name, feature)
    WHERE value >= lower_edge AND (value < upper_edge OR (is_last AND value = upper_edge))
    GROUP BY branch_name, feature, lower_edge
    WINDOW whole AS (PARTITION BY branch_name, feature)
), indexes AS (
    SELECT
        branch_name,
        feature,
        sum((if(current_share = 0, 0.0001, current_share)
                - if(reference_share = 0, 0.0001, reference_share))
            * ln(if(current_share = 0, 0.0001, current_share)
                / if(reference_share = 0, 0.0001, reference_share))) AS psi
    FROM shares
    GROUP BY branch_name, feature
), branches AS (
    SELECT
        branch_name,
        unnest((SELECT list(feature) FROM numeric_features)) AS feature,
        count(*) FILTER (matured) AS reference_rows,
        count(*) FILTER (pending) AS current_rows
    FROM clean_loans
    WHERE branch_name IS NOT NULL
    GROUP BY branch_name
)
SELECT
    *,
    CASE
        WHEN psi IS NULL THEN 'INSUFFICIENT_DATA'
        WHEN current_rows < 30 THEN 'TOO_FEW_ROWS_FOR_RELIABLE_DRIFT'
        WHEN psi < 0.10 THEN 'STABLE'
        WHEN psi < 0.25 THEN 'MODERATE_SHIFT'
        ELSE 'SIGNIFICANT_SHIFT'
    END AS status
FROM branches LEFT JOIN indexes USING (branch_name, feature)
