WITH histories AS (
    SELECT candidate_id, job_id,
           list(result ORDER BY verified_at, log_id) AS results,
           list(verified_at ORDER BY verified_at, log_id) AS times
    FROM verification_log
    WHERE verified_at IS NOT NULL AND result IN ('PASS', 'FAIL')
    GROUP BY ALL
)
SELECT candidate_id, job_id,
       times[list_position(results, 'FAIL') - 1] AS last_pass_at,
       times[list_position(results, 'FAIL')] AS first_fail_at,
       (epoch_us(first_fail_at) - epoch_us(last_pass_at)) / 36e8 AS window_hours,
       len([r FOR r IN results IF r = 'FAIL']) AS failures,
       results[-1] = 'PASS' AS recovered
FROM histories
WHERE list_contains(results, 'FAIL')
