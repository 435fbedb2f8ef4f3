-- uses: judged_requests
SELECT request_id, received_at, if(errors = [], 'accepted', 'rejected') AS status, errors
FROM judged_requests
