SELECT event_id,
       (epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS tth_hours,
       snapshot_id,
       avg_tth_hours AS published_avg_hours,
       tth_hours > avg_tth_hours AS slower
FROM hiring_events
LEFT JOIN (FROM metric_snapshots WHERE isfinite(avg_tth_hours))
       ON snapshot_time <= offer_signed_time
WHERE tth_hours IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY snapshot_time DESC, snapshot_id DESC) = 1
