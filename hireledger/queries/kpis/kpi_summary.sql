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
)
SELECT * FROM kpis
