WITH hires AS (
    SELECT round((epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e6) AS centi
    FROM hiring_events
    WHERE centi IS NOT NULL
), overall AS (
    SELECT min(centi) - if(min(centi) = max(centi), 50, 0) AS low,
           max(centi) + if(min(centi) = max(centi), 50, 0) AS high,
           round_even(sum(centi) / (count(*) * 10), 0) / 10 AS mean_hours,
           round_even(median(centi) / 10, 0) / 10 AS median_hours
    FROM hires
    HAVING count(*) > 0
), bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin FROM overall
)
SELECT bin,
       (20 * low + (high - low) * (bin - 1)) / 2000 AS lower_hours,
       (20 * low + (high - low) * bin) / 2000 AS upper_hours,
       (SELECT count(*) FROM hires
        WHERE 20 * (centi - low) >= (high - low) * (bin - 1)
          AND (20 * (centi - low) < (high - low) * bin OR bin = 20)) AS hires,
       mean_hours, median_hours
FROM bins
