-- uses: clean_log
SELECT DISTINCT * FROM clean_log
