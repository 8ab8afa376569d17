SELECT verified_at::DATE AS day,
       count(*) AS checks,
       count(*) FILTER (result = 'PASS') AS passed,
       count(*) FILTER (result = 'FAIL') AS failed,
       count(DISTINCT (candidate_id, job_id)) AS offers,
       count(DISTINCT (candidate_id, job_id)) FILTER (result = 'FAIL') AS failing_offers,
       min(log_id) AS first_log_id,
       max(log_id) AS last_log_id
FROM verification_log
GROUP BY ALL
