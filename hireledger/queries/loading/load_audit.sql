WITH known AS (
    SELECT candidate_id FROM candidates
    UNION
    SELECT candidate_id FROM candidate_intake WHERE COLUMNS(*) IS NOT NULL
), sound AS (
    SELECT * FROM event_intake
    WHERE batch_id NOT IN (
        SELECT batch_id FROM event_intake
        WHERE candidate_id IS NULL OR job_id IS NULL OR candidate_id NOT IN (FROM known)
           OR verification_status NOT IN ('pending', 'verified', 'tampered', 'not_signed'))
), texts AS (
    SELECT row_no, offer_hash, unnest(range(5)) AS step,
           unnest([application_time, shortlist_time, interview_time, offer_generated_time,
                   offer_signed_time]) AS text
    FROM sound
), parts AS (
    SELECT *,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d[T ](\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['local', 'hour', 'sign', 'hours', 'minutes']) AS part
    FROM texts
), milestones AS (
    SELECT *,
           coalesce(TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT), 0) AS shift,
           CASE WHEN part.hour < '24' AND shift <= 18 * 60 AND text NOT LIKE '0000%'
                THEN TRY_CAST(part.local AS TIMESTAMP)
                     + to_minutes(if(part.sign = '+', -shift, shift))
           END AS time
    FROM parts
), applications AS (
    SELECT offer_hash, list(time ORDER BY step) AS times FROM milestones GROUP BY row_no, offer_hash
), counts AS (
    SELECT count(*) AS loaded,
           count(*) - count(times[1]) AS undated,
           count(*) FILTER (true IN [times[i + 1] < times[i] FOR i IN range(1, 5)]) AS misordered,
           count(*) FILTER (list_count(times[:list_count(times)]) < list_count(times)) AS skipped,
           count(times[5]) FILTER (offer_hash IS NULL) AS unhashed,
           count(*) FILTER (times[1] < TIMESTAMP '2025-04-01' - INTERVAL 48 HOUR) AS late
    FROM applications
)
SELECT fault, loaded, faulty, 100 * faulty / nullif(loaded, 0) AS pct
FROM counts UNPIVOT (faulty FOR fault IN (undated, misordered, skipped, unhashed, late))
