-- uses: clean_log
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS '\0'
FROM (SELECT * EXCLUDE (due_on, labelled_on) FROM clean_log)
