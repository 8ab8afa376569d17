SELECT e.* EXCLUDE (event_id, created_at), name, email, job_title, department
FROM hiring_events e JOIN candidates USING (candidate_id)
