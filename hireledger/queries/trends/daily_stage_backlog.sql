WITH daily AS (
    SELECT department,
           [application_time, shortlist_time, interview_time, offer_generated_time,
            offer_signed_time]::DATE[] AS dates,
           unnest(generate_series(DATE '2024-10-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM hiring_events JOIN candidates USING (candidate_id)
), standing AS (
    SELECT *, list_max([i FOR i IN range(1, 6) IF dates[i] <= backlog_date]) AS furthest FROM daily
)
SELECT backlog_date, department,
       ['applied', 'shortlisted', 'interviewed', 'offered'][furthest] AS stage,
       count(*) AS waiting,
       count(*) FILTER (backlog_date - dates[furthest] > 30) AS stalled
FROM standing
WHERE furthest < 5
GROUP BY ALL
