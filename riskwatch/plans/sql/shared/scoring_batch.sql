-- uses: filled_pending_loans, filled_newest_loans
SELECT * FROM filled_pending_loans
UNION ALL
SELECT * FROM filled_newest_loans WHERE NOT EXISTS (FROM filled_pending_loans)
