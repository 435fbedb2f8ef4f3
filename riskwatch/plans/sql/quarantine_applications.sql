-- uses: judged_requests
SELECT request_id, received_at, errors FROM judged_requests WHERE errors <> []
