WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY candidate_id, job_id ORDER BY verified_at, log_id)
           - row_number() OVER (
               PARTITION BY candidate_id, job_id, expected_hash, actual_hash, result
               ORDER BY verified_at, log_id) AS island
    FROM verification_log
    WHERE verified_at IS NOT NULL
), periods AS (
    SELECT first(log_id ORDER BY verified_at, log_id) AS first_log_id,
           candidate_id, job_id, expected_hash, actual_hash, result,
           min(verified_at) AS valid_from,
           max(verified_at) AS last_seen,
           count(*) AS checks
    FROM islands
    GROUP BY candidate_id, job_id, expected_hash, actual_hash, result, island
)
SELECT * EXCLUDE (checks),
       lead(valid_from) OVER (PARTITION BY candidate_id, job_id ORDER BY valid_from, first_log_id)
           AS valid_to,
       checks
FROM periods
