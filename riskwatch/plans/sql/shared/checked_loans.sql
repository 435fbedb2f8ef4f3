-- uses: clean_loans, expected_categories
-- Each loan with a map from every counted check to whether the loan offends it.
WITH members AS (
    SELECT feature, list(member) AS members FROM expected_categories GROUP BY feature
), prepared AS (
    SELECT
        *,
        count(loan_account_no) OVER (PARTITION BY loan_account_no) AS account_rows,
        (SELECT map(list(feature), list(members)) FROM members) AS sets
    FROM clean_loans
)
SELECT loan_account_no, branch_name, matured, MAP {
    'not_null:loan_account_no': loan_account_no IS NULL,
    'not_null:product_description': product_description IS NULL,
    'not_null:loan_origination_date': loan_origination_date IS NULL,
    'not_null:bureau_score': bureau_score IS NULL,
    'not_null:down_payment_amount': down_payment_amount IS NULL,
    'not_null:branch_name': branch_name IS NULL,
    'not_null:res_years_at_current_city': res_years_at_current_city IS NULL,
    'not_null:res_years_at_current_address': res_years_at_current_address IS NULL,
    'not_null:interest_rate': interest_rate IS NULL,
    'not_null:loan_asset_cost': loan_asset_cost IS NULL,
    'not_null:gender': gender IS NULL,
    'not_null:channel': channel IS NULL,
    'not_null:age': age IS NULL,
    'not_null:number_of_installments': number_of_installments IS NULL,
    'not_null:res_city': res_city IS NULL,
    'not_null:res_province': res_province IS NULL,
    'not_null:total_income': total_income IS NULL,
    'not_null:asset_model': asset_model IS NULL,
    'not_null:industry': industry IS NULL,
    'not_null:nature_of_business': nature_of_business IS NULL,
    'not_null:marital_status': marital_status IS NULL,
    'not_null:manufacturer': manufacturer IS NULL,
    'not_null:occupation_type': occupation_type IS NULL,
    'not_null:res_resident_status': res_resident_status IS NULL,
    'not_null:years_in_occupation': years_in_occupation IS NULL,
    'not_null:has_existing_loan': has_existing_loan IS NULL,
    'not_null:number_of_dependents': number_of_dependents IS NULL,
    'not_null:days_past_due': days_past_due IS NULL,
    'not_null:label_determination_date': label_determination_date IS NULL,
    'not_null:label_is_mature': label_is_mature IS NULL,
    'not_null:target': target IS NULL,
    'unique:loan_account_no': account_rows > 1,
    'range:age': age NOT BETWEEN 18 AND 70,
    'range:total_income': total_income < 1,
    'range:loan_asset_cost': loan_asset_cost NOT BETWEEN 30000 AND 200000,
    'range:interest_rate': interest_rate NOT BETWEEN 5 AND 30,
    'range:number_of_dependents': number_of_dependents NOT BETWEEN 0 AND 10,
    'range:bureau_score': bureau_score <> -1 AND bureau_score NOT BETWEEN 300 AND 900,
    'range:down_payment_amount': down_payment_amount < 0,
    'range:days_past_due': days_past_due < 0,
    'range:res_years_at_current_city': res_years_at_current_city < 0,
    'range:res_years_at_current_address': res_years_at_current_address < 0,
    'set:gender': NOT list_contains(sets['gender'], gender),
    'set:channel': NOT list_contains(sets['channel'], channel),
    'set:marital_status': NOT list_contains(sets['marital_status'], marital_status),
    'set:manufacturer': NOT list_contains(sets['manufacturer'], manufacturer),
    'set:occupation_type': NOT list_contains(sets['occupation_type'], occupation_type),
    'set:res_resident_status': NOT list_contains(sets['res_resident_status'], res_resident_status),
    'set:has_existing_loan': NOT list_contains(sets['has_existing_loan'], has_existing_loan),
    'set:number_of_installments': number_of_installments NOT IN (12, 18, 24, 36),
    'set:target': target NOT IN (0, 1),
    'set:label_is_mature': lower(label_is_mature) NOT IN ('true', 'false'),
    'pair:age': age < years_in_occupation,
    'pair:res_years_at_current_city': res_years_at_current_city < res_years_at_current_address,
    'pair:label_determination_date': determined < originated,
    'target_when_late': days_past_due >= 90 AND target <> 1,
    'target_when_current': days_past_due < 90 AND target <> 0,
    'label_maturity_consistent': NOT if(determined <= DATE '2026-06-04', matured, pending)
} AS offends
FROM prepared
