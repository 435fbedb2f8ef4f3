-- uses: judged_requests
SELECT * EXCLUDE (errors) FROM judged_requests WHERE errors = []
