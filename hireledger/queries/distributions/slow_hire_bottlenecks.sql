WITH detail AS (
    SELECT event_id, department,
           (epoch_us(offer_signed_time) - epoch_us(application_time)) / 36e8 AS tth_hours,
           [application_time, shortlist_time, interview_time, offer_generated_time,
            offer_signed_time] AS times,
           unnest([1, 2, 3, 4]) AS i
    FROM hiring_events JOIN candidates USING (candidate_id)
), stages AS (
    SELECT *,
           (epoch_us(times[i + 1]) - epoch_us(times[i])) / 36e8 AS stage_hours,
           median(stage_hours) OVER (PARTITION BY department, i) AS norm
    FROM detail
)
SELECT event_id, department, tth_hours,
       if(stage_hours IS NULL, NULL, ['shortlist', 'interview', 'offer', 'sign'][i])
           AS slowest_stage,
       stage_hours,
       if(stage_hours IS NULL, NULL, norm) AS department_median_hours
FROM stages
WHERE tth_hours > 720
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY stage_hours DESC NULLS LAST, i) = 1
