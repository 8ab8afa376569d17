WITH messages AS (
    SELECT *,
           list_position(['application_submitted', 'shortlisted', 'interview_completed',
                          'offer_generated', 'offer_signed'], milestone) AS step,
           min(event_time) FILTER (step = 1) OVER (PARTITION BY candidate_id, job_id)
               + INTERVAL 168 HOUR AS deadline
    FROM milestone_feed
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL AND event_time IS NOT NULL AND step > 0
)
SELECT candidate_id, job_id, deadline,
       arg_max(milestone, step) FILTER (event_time <= deadline) AS stage_at_deadline,
       min(event_time) FILTER (milestone = 'offer_signed') AS signed_at
FROM messages
WHERE deadline <= '2025-04-01'
GROUP BY candidate_id, job_id, deadline
HAVING stage_at_deadline != 'offer_signed'
