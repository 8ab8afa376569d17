WITH drawn AS (
    SELECT event_id, department, candidate_id, e.job_id,
           sha256('audit-2025-04:' || event_id) AS ticket,
           count(*) OVER (PARTITION BY department) AS population
    FROM hiring_events e JOIN candidates USING (candidate_id)
    WHERE offer_signed_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY ticket) <= 25
)
SELECT * EXCLUDE (population), population / count(*) OVER (PARTITION BY department) AS weight
FROM drawn
