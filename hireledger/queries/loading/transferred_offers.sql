SELECT nullif(candidate_id, '') AS candidate_id,
       nullif(e.job_id, '') AS job_id,
       application_time, shortlist_time, interview_time, offer_generated_time, offer_signed_time,
       nullif(offer_hash, '') AS offer_hash,
       nullif(offer_payload, '') AS offer_payload,
       nullif(verification_status, '') AS verification_status,
       tamper_detected,
       nullif(name, '') AS name,
       nullif(email, '') AS email,
       nullif(job_title, '') AS job_title,
       nullif(department, '') AS department
FROM hiring_events e JOIN candidates USING (candidate_id)
WHERE candidate_id <> '' AND e.job_id <> '' AND coalesce(tamper_detected, 0) IN (0, 1)
