WITH reported AS (
    SELECT candidate_id, job_id,
           min(event_time) FILTER (milestone = 'application_submitted') AS application_time,
           min(event_time) FILTER (milestone = 'shortlisted') AS shortlist_time,
           min(event_time) FILTER (milestone = 'interview_completed') AS interview_time,
           min(event_time) FILTER (milestone = 'offer_generated') AS offer_generated_time,
           min(event_time) FILTER (milestone = 'offer_signed') AS offer_signed_time,
           (SELECT max(event_id) FROM hiring_events e
            WHERE e.candidate_id = f.candidate_id AND e.job_id = f.job_id) AS target
    FROM milestone_feed f SEMI JOIN candidates USING (candidate_id)
    WHERE job_id IS NOT NULL AND event_time IS NOT NULL
      AND milestone IN ('application_submitted', 'shortlisted', 'interview_completed',
                        'offer_generated', 'offer_signed')
    GROUP BY candidate_id, job_id
), merged AS (
    SELECT event_id AS prior_event_id,
           coalesce(e.candidate_id, r.candidate_id) AS candidate_id,
           coalesce(e.job_id, r.job_id) AS job_id,
           coalesce(e.application_time, r.application_time) AS application_time,
           coalesce(e.shortlist_time, r.shortlist_time) AS shortlist_time,
           coalesce(e.interview_time, r.interview_time) AS interview_time,
           coalesce(e.offer_generated_time, r.offer_generated_time) AS offer_generated_time,
           coalesce(e.offer_signed_time, r.offer_signed_time) AS offer_signed_time,
           if(event_id IS NULL, 'pending', verification_status) AS verification_status,
           list_count([e.application_time, e.shortlist_time, e.interview_time,
                       e.offer_generated_time, e.offer_signed_time]) AS had
    FROM hiring_events e FULL JOIN reported r ON event_id = target
)
SELECT * EXCLUDE (had),
       CASE WHEN prior_event_id IS NULL THEN 'inserted'
            WHEN list_count([application_time, shortlist_time, interview_time,
                             offer_generated_time, offer_signed_time]) > had THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged
