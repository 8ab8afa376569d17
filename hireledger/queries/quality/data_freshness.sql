SELECT max(application_time) AS latest_event,
       coalesce(round((epoch_us(TIMESTAMP '2025-04-01') - epoch_us(latest_event)) / 36e7) / 10,
                9999) AS hours_since,
       if(hours_since < 48, 'FRESH', 'STALE') AS status,
       48 AS threshold_hrs
FROM hiring_events
