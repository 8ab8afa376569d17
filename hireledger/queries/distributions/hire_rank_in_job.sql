SELECT event_id, job_id,
       (epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS tth_hours,
       count(*) OVER (PARTITION BY job_id) AS job_hires,
       rank() OVER (PARTITION BY job_id ORDER BY tth_hours) AS speed_rank,
       percent_rank() OVER (PARTITION BY job_id ORDER BY tth_hours) AS faster_share
FROM hiring_events
WHERE tth_hours IS NOT NULL
