-- The canonical spellings of each categorical feature.
SELECT feature, unnest(members) AS member
FROM (
    VALUES
        ('gender', ['Male', 'Female']),
        ('channel', ['DEALER', 'DIRECT', 'ONLINE']),
        ('marital_status', ['Single', 'Married', 'Live-in', 'Widowed/Separated']),
        ('manufacturer', ['Honda', 'Yamaha', 'Suzuki', 'Kawasaki', 'Rusi', 'TMX']),
        ('occupation_type', ['Tricycle/Jeepney Driver', 'Sari-sari Store Owner',
            'Construction Worker', 'Employed', 'OFW Dependent', 'Other Self Employed']),
        ('res_resident_status', ['Owned', 'Rented', 'Living with Parents']),
        ('has_existing_loan', ['Yes', 'No'])
) AS sets (feature, members)
