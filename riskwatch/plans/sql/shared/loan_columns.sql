-- The declared columns of the loan book, in order.
SELECT [
    'loan_account_no', 'product_description', 'loan_origination_date', 'bureau_score',
    'down_payment_amount', 'branch_name', 'res_years_at_current_city',
    'res_years_at_current_address', 'interest_rate', 'loan_asset_cost', 'gender', 'channel',
    'age', 'number_of_installments', 'res_city', 'res_province', 'total_income', 'asset_model',
    'industry', 'nature_of_business', 'marital_status', 'manufacturer', 'occupation_type',
    'res_resident_status', 'years_in_occupation', 'has_existing_loan', 'number_of_dependents',
    'days_past_due', 'label_determination_date', 'label_is_mature', 'target'
] AS names
