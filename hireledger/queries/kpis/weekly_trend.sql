SELECT strftime(application_time, '%Y-W%W') AS week,
       count(*) AS applications,
       count(offer_signed_time) AS offers_signed,
       round(avg(epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e7) / 10
           AS avg_tth_hours
FROM hiring_events
GROUP BY week
