WITH offers AS (
    SELECT department, offer_hash,
           (SELECT max(verified_at) FROM verification_log l
            WHERE l.candidate_id = e.candidate_id AND l.job_id = e.job_id
              AND verified_at BETWEEN offer_signed_time AND '2025-04-01') AS latest
    FROM hiring_events e JOIN candidates USING (candidate_id)
    WHERE offer_signed_time IS NOT NULL
)
SELECT department,
       count(*) AS signed,
       count(*) - count(offer_hash) AS unhashed,
       count(offer_hash) FILTER (latest IS NULL) AS never_checked,
       count(offer_hash) FILTER (latest < '2025-03-25') AS overdue,
       count(offer_hash) FILTER (latest >= '2025-03-25') AS up_to_date
FROM offers
GROUP BY department
