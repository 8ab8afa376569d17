WITH reached AS (
    SELECT department,
           [application_time, shortlist_time, interview_time, offer_generated_time,
            offer_signed_time] AS times,
           unnest([1, 2, 3, 4]) AS i
    FROM hiring_events JOIN candidates USING (candidate_id)
), steps AS (
    SELECT department, i,
           count(times[i]) AS entered,
           count(times[i]) FILTER (list_count(times[i + 1:]) = 0) AS lost,
           1e2 * lost / nullif(entered, 0) AS lost_pct
    FROM reached
    GROUP BY department, i
)
SELECT department, ['shortlist', 'interview', 'offer', 'sign'][i] AS step, entered, lost, lost_pct,
       lost > 0 AND rank() OVER (PARTITION BY department ORDER BY lost_pct DESC NULLS LAST, i) = 1
           AS is_worst
FROM steps
