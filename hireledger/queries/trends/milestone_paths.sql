WITH steps AS (
    SELECT DISTINCT candidate_id, job_id, event_time, milestone,
           list_position(['application_submitted', 'shortlisted', 'interview_completed',
                          'offer_generated', 'offer_signed'], milestone) AS step
    FROM milestone_feed
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL AND event_time IS NOT NULL AND step > 0
), journeys AS (
    SELECT string_agg(milestone, '>' ORDER BY event_time, step) AS route,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 36e8 AS hours
    FROM steps
    GROUP BY candidate_id, job_id
)
SELECT route,
       count(*) AS applications,
       1e2 * count(*) / (SELECT count(*) FROM journeys) AS pct,
       avg(hours) AS avg_hours
FROM journeys
GROUP BY route
