WITH dates AS (
    SELECT unnest(generate_series(DATE '2024-10-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE
               AS snapshot_date
), known AS (
    SELECT snapshot_date, event_id,
           CASE WHEN offer_signed_time::DATE <= snapshot_date
                THEN round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6)
           END AS centi
    FROM dates LEFT JOIN hiring_events ON application_time::DATE <= snapshot_date
)
SELECT snapshot_date,
       count(event_id) AS total_candidates,
       count(centi) AS signed_count,
       round_even(signed_count * 1e3 / nullif(total_candidates, 0), 0) / 10 AS signed_pct,
       round_even(sum(centi) / (signed_count * 10), 0) / 10 AS avg_tth_hours,
       round_even(median(centi) / 10, 0) / 10 AS median_tth_hours,
       round_even(min(centi) / 10, 0) / 10 AS fastest_hrs,
       round_even(max(centi) / 10, 0) / 10 AS slowest_hrs
FROM known
GROUP BY snapshot_date
