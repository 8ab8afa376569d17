WITH offers AS (
    SELECT DISTINCT message_id AS offer_message_id, candidate_id, job_id, event_time AS offered_at,
           (SELECT min(s.event_time) FROM milestone_feed s
            WHERE s.milestone = 'offer_signed'
              AND s.candidate_id = o.candidate_id AND s.job_id = o.job_id
              AND s.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 72 HOUR)
               AS signed_at
    FROM milestone_feed o
    WHERE milestone = 'offer_generated'
      AND candidate_id IS NOT NULL AND job_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT *,
       (epoch_us(signed_at) - epoch_us(offered_at)) / 36e8 AS hours_to_sign,
       CASE WHEN signed_at IS NOT NULL THEN 'signed'
            WHEN offered_at + INTERVAL 72 HOUR <= '2025-04-01' THEN 'lapsed'
            ELSE 'open' END AS outcome
FROM offers
