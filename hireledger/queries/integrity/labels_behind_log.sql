WITH latest AS (
    SELECT candidate_id, job_id, expected_hash AS offer_hash, log_id, verified_at, result
    FROM verification_log
    WHERE verified_at IS NOT NULL AND result IN ('PASS', 'FAIL')
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id, job_id, expected_hash ORDER BY verified_at DESC, log_id DESC
    ) = 1
)
SELECT event_id, candidate_id, job_id, created_at, verification_status, tamper_detected,
       log_id, verified_at, result
FROM hiring_events JOIN latest USING (candidate_id, job_id, offer_hash)
WHERE offer_signed_time IS NOT NULL
  AND CASE result
          WHEN 'PASS' THEN verification_status = 'verified'
          ELSE verification_status = 'tampered' AND tamper_detected = 1
      END IS NOT TRUE
