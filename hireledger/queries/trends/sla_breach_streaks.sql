WITH hires AS (
    SELECT job_id,
           date_trunc('week', application_time)::DATE AS week,
           epoch_us(offer_signed_time) - epoch_us(application_time) AS micros
    FROM hiring_events
    WHERE micros IS NOT NULL
), breaches AS (
    SELECT job_id, week FROM hires GROUP BY ALL HAVING sum(micros - 168 * 3600000000) > 0
), starts AS (
    SELECT job_id, week AS first_week
    FROM breaches b
    WHERE NOT EXISTS (FROM breaches p WHERE p.job_id = b.job_id AND p.week = b.week - 7)
)
SELECT h.job_id, first_week,
       max(week) AS last_week,
       count(DISTINCT week)::INT AS weeks,
       count(*) AS hires,
       avg(micros) / 36e8 AS avg_tth_hours
FROM (FROM hires SEMI JOIN breaches USING (job_id, week)) h
ASOF JOIN starts s ON s.job_id = h.job_id AND week >= first_week
GROUP BY ALL
