SELECT department,
       count(*) AS applications,
       count(shortlist_time) AS shortlisted,
       count(interview_time) AS interviewed,
       count(offer_generated_time) AS offered,
       count(offer_signed_time) AS signed,
       count(*) FILTER (verification_status = 'verified') AS verified,
       count(*) FILTER (tamper_detected = 1) AS tampered,
       avg(epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS avg_tth_hours,
       coalesce(avg_tth_hours > 168, false) AS sla_alert,
       max(application_time) AS latest_application
FROM hiring_events JOIN candidates USING (candidate_id)
GROUP BY department
