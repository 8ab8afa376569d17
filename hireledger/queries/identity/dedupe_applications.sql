SELECT event_id, candidate_id, job_id, application_time, offer_signed_time, verification_status,
       count(*) OVER (PARTITION BY candidate_id, job_id, application_time) AS copies
FROM hiring_events
QUALIFY row_number() OVER (
    PARTITION BY candidate_id, job_id, application_time
    ORDER BY list_count([application_time, shortlist_time, interview_time, offer_generated_time,
                         offer_signed_time]) DESC, event_id DESC) = 1
