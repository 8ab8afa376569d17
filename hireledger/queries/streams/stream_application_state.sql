WITH applications AS (
    SELECT candidate_id, job_id,
           min(event_time) FILTER (milestone = 'application_submitted') AS application_time,
           min(event_time) FILTER (milestone = 'shortlisted') AS shortlist_time,
           min(event_time) FILTER (milestone = 'interview_completed') AS interview_time,
           min(event_time) FILTER (milestone = 'offer_generated') AS offer_generated_time,
           min(event_time) FILTER (milestone = 'offer_signed') AS offer_signed_time,
           arg_max(milestone, step) AS current_stage,
           count(DISTINCT message_id) AS messages
    FROM (SELECT *, list_position(['application_submitted', 'shortlisted', 'interview_completed',
                                   'offer_generated', 'offer_signed'], milestone) AS step
          FROM milestone_feed)
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL AND event_time IS NOT NULL AND step > 0
    GROUP BY candidate_id, job_id
)
SELECT *,
       round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6) / 100
           AS time_to_hire_hours
FROM applications
