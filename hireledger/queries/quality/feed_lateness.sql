WITH messages AS (
    SELECT *, count(*) AS copies FROM milestone_feed GROUP BY ALL
), judged AS (
    SELECT *,
           (epoch_us(received_at) - epoch_us(event_time)) / 36e8 AS delay,
           EXISTS (FROM messages o
                   WHERE o.candidate_id = m.candidate_id AND o.job_id = m.job_id
                     AND o.received_at < m.received_at AND o.event_time > m.event_time) AS overtaken
    FROM messages m
)
SELECT received_at::DATE AS received_date,
       sum(copies)::BIGINT AS deliveries,
       count(*) AS messages,
       count(*) FILTER (delay > 48) AS late,
       count(*) FILTER (overtaken) AS out_of_order,
       median(delay) AS median_delay_hours,
       max(delay) AS max_delay_hours
FROM judged
GROUP BY received_date
