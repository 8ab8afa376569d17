SELECT verification_status,
       count(*) AS status_count,
       round(count(*) * 1e3 / (SELECT count(*) FROM hiring_events)) / 10 AS pct
FROM hiring_events
GROUP BY verification_status
