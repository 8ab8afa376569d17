WITH RECURSIVE hires AS (
    SELECT department, epoch_us(offer_signed_time) - epoch_us(application_time) AS micros
    FROM hiring_events JOIN candidates USING (candidate_id)
    WHERE micros IS NOT NULL
), passes (department, hires, rounds, remaining) AS (
    SELECT department, count(*), 0, list(micros) FROM hires GROUP BY department
    UNION ALL
    SELECT department, hires, rounds + 1,
           [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation] AS inside
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation
          FROM passes)
    WHERE len(inside) < len(remaining)
)
SELECT department, hires, len(remaining) AS kept, rounds,
       list_avg(remaining) / 36e8 AS mean_hours,
       list_stddev_pop(remaining) / 36e8 AS stddev_hours
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY department)
