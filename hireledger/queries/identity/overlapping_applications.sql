WITH active AS (
    SELECT *,
           greatest(application_time, shortlist_time, interview_time, offer_generated_time,
                    offer_signed_time) AS last_time
    FROM hiring_events
    WHERE application_time IS NOT NULL
)
SELECT a.event_id AS event_id_a, b.event_id AS event_id_b, candidate_id,
       (epoch_us(least(a.last_time, b.last_time))
        - epoch_us(greatest(a.application_time, b.application_time))) / 36e8 AS overlap_hours,
       a.offer_signed_time IS NOT NULL AND b.offer_signed_time IS NOT NULL AS both_signed
FROM active a JOIN active b USING (candidate_id)
WHERE a.event_id < b.event_id AND a.job_id != b.job_id AND overlap_hours >= 0
