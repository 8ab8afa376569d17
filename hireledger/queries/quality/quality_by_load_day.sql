WITH loaded AS (
    SELECT *,
           [application_time, shortlist_time, interview_time, offer_generated_time,
            offer_signed_time] AS times,
           row_number() OVER (PARTITION BY candidate_id, job_id ORDER BY event_id) AS copy
    FROM hiring_events
)
SELECT created_at::DATE AS load_date,
       count(*) AS row_count,
       count(*) - count(application_time) AS undated,
       count(*) FILTER (true IN [times[i + 1] < times[i] FOR i IN range(1, 5)]) AS misordered,
       count(*) FILTER (list_count(times[:list_count(times)]) < list_count(times)) AS skipped,
       count(offer_signed_time) FILTER (offer_hash IS NULL) AS unhashed,
       count(*) FILTER (created_at > application_time + INTERVAL 48 HOUR) AS late,
       count(*) FILTER (copy > 1) AS repeated
FROM loaded
GROUP BY load_date
