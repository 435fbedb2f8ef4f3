-- uses: clean_loans
SELECT * FROM clean_loans WHERE matured AND target IN (0, 1)
