SELECT job_id,
       count(*) AS applications,
       count(DISTINCT candidate_id) AS applicants,
       count(offer_generated_time) AS offers,
       count(*) FILTER (tamper_detected = 1) AS tampered,
       100 * avg((offer_signed_time IS NOT NULL)::INT) FILTER (offer_generated_time IS NOT NULL)
           AS acceptance_pct,
       min(application_time) AS opened_at,
       (epoch_us(min(offer_signed_time)) - epoch_us(opened_at)) / 36e8 AS hours_to_fill,
       median((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8) AS median_tth_hours
FROM hiring_events
GROUP BY job_id
