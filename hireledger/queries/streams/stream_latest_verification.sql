SELECT candidate_id, job_id, log_id, verified_at, actual_hash, result,
       count(*) OVER offer AS checks,
       count(*) FILTER (result = 'FAIL') OVER offer AS failures
FROM verification_log
WINDOW offer AS (PARTITION BY candidate_id, job_id)
QUALIFY row_number() OVER (offer ORDER BY verified_at DESC NULLS LAST, log_id DESC) = 1
