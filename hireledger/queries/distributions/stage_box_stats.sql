WITH complete AS (
    SELECT [application_time, shortlist_time, interview_time, offer_generated_time,
            offer_signed_time] AS times,
           unnest([1, 2, 3, 4]) AS i
    FROM hiring_events
    WHERE list_count(times) = 5
), waits AS (
    SELECT 'hours_to_' || ['shortlist', 'interview', 'offer', 'sign'][i] AS stage,
           round((epoch_us(times[i + 1]) - epoch_us(times[i])) / 36e6) AS centi
    FROM complete
), quartiles AS (
    SELECT stage, quantile_cont(centi, 0.25) AS low, quantile_cont(centi, 0.75) AS high
    FROM waits
    GROUP BY stage
), judged AS (
    SELECT *, centi BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM waits JOIN quartiles USING (stage)
)
SELECT stage,
       count(*) AS hires,
       avg(centi) / 100 AS mean_hours,
       low / 100 AS q1,
       median(centi) / 100 AS median_hours,
       high / 100 AS q3,
       min(centi) FILTER (inside) / 100 AS lower_whisker,
       max(centi) FILTER (inside) / 100 AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM judged
GROUP BY stage, low, high
