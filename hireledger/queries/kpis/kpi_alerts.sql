WITH timed AS (
    SELECT *, round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6) AS centi
    FROM hiring_events
), kpis AS (
    SELECT count(*) AS total_candidates,
           count(offer_signed_time) AS signed_count,
           count(*) FILTER (verification_status = 'verified') AS verified_count,
           count(*) FILTER (tamper_detected = 1) AS tampered_count,
           round_even(signed_count * 1e3 / nullif(total_candidates, 0), 0) / 10 AS signed_pct,
           round_even(verified_count * 1e3 / nullif(total_candidates, 0), 0) / 10 AS verified_pct,
           round_even(sum(centi) / (count(centi) * 10), 0) / 10 AS avg_tth_hours,
           round_even(median(centi) / 10, 0) / 10 AS median_tth_hours,
           round_even(min(centi) / 10, 0) / 10 AS fastest_hrs,
           round_even(max(centi) / 10, 0) / 10 AS slowest_hrs
    FROM timed
), age AS (
    SELECT epoch_us(TIMESTAMP '2025-04-01') - epoch_us(max(application_time)) AS micros
    FROM hiring_events
), rules (metric, current_value, threshold) AS (
    SELECT 'avg_tth_hours', avg_tth_hours, 168e0 FROM kpis
    UNION ALL SELECT 'slowest_hrs', slowest_hrs, 720 FROM kpis
    UNION ALL SELECT 'signed_pct', signed_pct, 80 FROM kpis
    UNION ALL SELECT 'verified_pct', verified_pct, 100 FROM kpis
    UNION ALL SELECT 'tampered_count', tampered_count, 0 FROM kpis
    UNION ALL SELECT 'hours_since', coalesce(round(micros / 36e7) / 10, 9999), 48 FROM age
    UNION ALL SELECT 'mean_median_gap', round(avg_tth_hours - median_tth_hours, 1), NULL FROM kpis
)
SELECT *,
       coalesce(CASE WHEN metric LIKE '%pct' THEN current_value < threshold
                     WHEN metric = 'hours_since' THEN current_value >= threshold
                     ELSE current_value > threshold END, false) AS triggered
FROM rules
