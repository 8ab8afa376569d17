WITH horizons AS (
    SELECT *, unnest([7, 14, 30]) AS horizon_days
    FROM hiring_events
    WHERE application_time IS NOT NULL
), deadlines AS (
    SELECT *, application_time + to_days(horizon_days) AS deadline FROM horizons
)
SELECT date_trunc('week', application_time)::DATE AS week_start,
       horizon_days,
       count(*) FILTER (deadline <= '2025-04-01') AS matured,
       count(*) FILTER (deadline <= '2025-04-01' AND offer_signed_time <= deadline) AS signed,
       1e2 * signed / nullif(matured, 0) AS signed_pct
FROM deadlines
GROUP BY week_start, horizon_days
