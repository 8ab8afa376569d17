WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM milestone_feed
    WHERE received_at <= event_time + INTERVAL 48 HOUR
      AND milestone IN ('application_submitted', 'shortlisted', 'interview_completed',
                        'offer_generated', 'offer_signed')
)
SELECT window_start, milestone, count(DISTINCT message_id) AS messages
FROM placed
GROUP BY ALL
