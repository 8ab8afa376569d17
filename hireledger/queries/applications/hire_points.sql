SELECT event_id, application_time,
       round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6) / 100
           AS time_to_hire_hours,
       department, name, job_title, verification_status
FROM hiring_events JOIN candidates USING (candidate_id)
WHERE offer_signed_time IS NOT NULL
