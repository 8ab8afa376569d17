WITH listed AS (
    SELECT event_id, candidate_id, name, department, job_title, application_time, offer_signed_time,
           round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6) / 100
               AS time_to_hire_hours,
           verification_status
    FROM hiring_events JOIN candidates USING (candidate_id)
)
SELECT row_number() OVER (ORDER BY time_to_hire_hours NULLS LAST, event_id) AS list_position, *
FROM listed
