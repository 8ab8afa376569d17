SELECT DISTINCT *,
       CASE WHEN candidate_id || job_id || milestone || event_time IS NULL THEN 'incomplete'
            WHEN milestone NOT IN ('application_submitted', 'shortlisted', 'interview_completed',
                                   'offer_generated', 'offer_signed') THEN 'unknown_milestone'
            WHEN candidate_id NOT IN (SELECT candidate_id FROM candidates) THEN 'unknown_candidate'
            ELSE 'accepted' END AS outcome
FROM milestone_feed
