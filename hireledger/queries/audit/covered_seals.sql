SELECT candidate_id, job_id, expected_hash AS offer_hash, min(log_id) AS first_log_id
FROM verification_log
WHERE result IS NOT NULL AND expected_hash IS NOT NULL
GROUP BY ALL
