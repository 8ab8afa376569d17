WITH starts AS (
    SELECT DISTINCT job_id, verified_at AS started_at
    FROM verification_log l
    WHERE verified_at IS NOT NULL
      AND NOT EXISTS (FROM verification_log p
                      WHERE p.job_id = l.job_id AND p.verified_at < l.verified_at
                        AND p.verified_at >= l.verified_at - INTERVAL 30 MINUTE)
)
SELECT l.job_id, started_at,
       max(verified_at) AS ended_at,
       count(*) AS checks,
       count(*) FILTER (result = 'PASS') AS passed,
       count(*) FILTER (result = 'FAIL') AS failed
FROM verification_log l ASOF JOIN starts s ON s.job_id = l.job_id AND verified_at >= started_at
GROUP BY ALL
