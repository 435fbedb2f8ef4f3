SELECT unnest([
    'bureau_score', 'down_payment_amount', 'res_years_at_current_city',
    'res_years_at_current_address', 'interest_rate', 'loan_asset_cost', 'age',
    'number_of_installments', 'total_income', 'years_in_occupation', 'number_of_dependents',
    'loan_to_income_ratio'
]) AS feature
