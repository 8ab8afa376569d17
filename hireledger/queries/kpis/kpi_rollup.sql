WITH detail AS (
    SELECT *, (epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS hours
    FROM hiring_events JOIN candidates USING (candidate_id)
)
SELECT CASE grouping(department, job_title) WHEN 0 THEN 'title' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       department, job_title,
       count(*) AS applications,
       count(DISTINCT candidate_id) AS applicants,
       count(offer_signed_time) AS signed,
       count(*) FILTER (tamper_detected = 1) AS tampered,
       count(*) FILTER (hours > 168) AS over_sla,
       avg(hours) AS avg_tth_hours,
       quantile_cont(hours, 0.5) AS median_tth_hours,
       quantile_cont(hours, 0.9) AS p90_tth_hours
FROM detail
GROUP BY ROLLUP (department, job_title)
HAVING count(*) > 0
