SELECT unnest([
    'gender', 'channel', 'marital_status', 'manufacturer', 'occupation_type',
    'res_resident_status', 'has_existing_loan'
]) AS feature
