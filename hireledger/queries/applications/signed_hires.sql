SELECT event_id, candidate_id, name, job_title, department, e.job_id,
       application_time, shortlist_time, interview_time, offer_generated_time, offer_signed_time,
       round((epoch_us(shortlist_time) - epoch_us(application_time)) / 36e6) / 100
           AS hours_to_shortlist,
       round((epoch_us(interview_time) - epoch_us(shortlist_time)) / 36e6) / 100
           AS hours_to_interview,
       round((epoch_us(offer_generated_time) - epoch_us(interview_time)) / 36e6) / 100
           AS hours_to_offer,
       round((epoch_us(offer_signed_time) - epoch_us(offer_generated_time)) / 36e6) / 100
           AS hours_to_sign,
       round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6) / 100
           AS time_to_hire_hours,
       offer_hash, verification_status, tamper_detected
FROM hiring_events e JOIN candidates USING (candidate_id)
WHERE offer_signed_time IS NOT NULL
