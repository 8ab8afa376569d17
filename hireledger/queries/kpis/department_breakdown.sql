SELECT department,
       count(*) AS total,
       count(offer_signed_time) AS signed,
       round(avg(epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e7) / 10
           AS avg_tth_hours
FROM hiring_events JOIN candidates USING (candidate_id)
GROUP BY department
