WITH texts AS (
    SELECT row_no, milestone, text,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d[T ](\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['local', 'hour', 'sign', 'hours', 'minutes']) AS part
    FROM event_intake UNPIVOT INCLUDE NULLS (text FOR milestone IN (
        application_time, shortlist_time, interview_time, offer_generated_time, offer_signed_time))
), times AS (
    SELECT *,
           coalesce(TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT), 0) AS shift,
           CASE WHEN part.hour < '24' AND shift <= 18 * 60 AND text NOT LIKE '0000%'
                THEN TRY_CAST(part.local AS TIMESTAMP)
                     + to_minutes(if(part.sign = '+', -shift, shift))
           END AS time
    FROM texts
)
SELECT row_no,
       max(time) FILTER (milestone = 'application_time') AS application_time,
       max(time) FILTER (milestone = 'shortlist_time') AS shortlist_time,
       max(time) FILTER (milestone = 'interview_time') AS interview_time,
       max(time) FILTER (milestone = 'offer_generated_time') AS offer_generated_time,
       max(time) FILTER (milestone = 'offer_signed_time') AS offer_signed_time,
       (count(text) - count(time))::INT AS unreadable
FROM times
GROUP BY row_no
