WITH hires AS (
    SELECT department,
           date_trunc('week', application_time)::DATE AS week,
           (epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS hours
    FROM hiring_events JOIN candidates USING (candidate_id)
    WHERE hours IS NOT NULL
), weeks AS (
    SELECT department,
           unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM hires
    GROUP BY department
)
SELECT w.department, week_start,
       count(*) FILTER (week = week_start) AS hires,
       avg(hours) FILTER (week = week_start) AS avg_tth_hours,
       avg_tth_hours - avg(hours) FILTER (week = week_start - 7) AS change_hours,
       avg(hours) AS moving_avg_hours
FROM weeks w
LEFT JOIN hires h ON h.department = w.department AND week BETWEEN week_start - 21 AND week_start
GROUP BY w.department, week_start
