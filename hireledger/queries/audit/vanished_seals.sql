WITH stored AS (
    SELECT candidate_id, job_id, count(offer_hash) AS hashes FROM hiring_events GROUP BY ALL
)
SELECT candidate_id, job_id, expected_hash,
       CASE WHEN hashes IS NULL THEN 'offer_missing'
            WHEN hashes = 0 THEN 'hash_removed'
            ELSE 'hash_replaced' END AS finding,
       count(*) AS checks,
       min(verified_at) AS first_logged,
       max(verified_at) AS last_logged
FROM verification_log l LEFT JOIN stored USING (candidate_id, job_id)
WHERE expected_hash IS NOT NULL
  AND NOT EXISTS (FROM hiring_events e
                  WHERE e.candidate_id = l.candidate_id AND e.job_id = l.job_id
                    AND e.offer_hash = l.expected_hash)
GROUP BY ALL
