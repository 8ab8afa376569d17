WITH arrivals AS (
    SELECT DISTINCT department, application_time AS last_application
    FROM hiring_events JOIN candidates USING (candidate_id)
    WHERE application_time <= '2025-04-01'
)
SELECT *,
       lead(last_application) OVER (PARTITION BY department ORDER BY last_application)
           AS next_application,
       (epoch_us(coalesce(next_application, '2025-04-01')) - epoch_us(last_application)) / 36e8
           AS gap_hours
FROM arrivals
QUALIFY gap_hours >= 48
