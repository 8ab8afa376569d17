WITH hires AS (
    SELECT department, unnest(['fastest', 'slowest']) AS side, event_id, candidate_id, e.job_id,
           (epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS tth_hours
    FROM hiring_events e JOIN candidates USING (candidate_id)
    WHERE tth_hours IS NOT NULL
)
SELECT department, side,
       row_number() OVER (PARTITION BY department, side
                          ORDER BY if(side = 'fastest', 1, -1) * tth_hours, event_id)::INT AS place,
       event_id, candidate_id, job_id, tth_hours
FROM hires
QUALIFY place <= 10
