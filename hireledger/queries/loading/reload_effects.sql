WITH rejected AS (
    SELECT batch_id FROM event_intake
    WHERE candidate_id IS NULL OR job_id IS NULL
       OR candidate_id NOT IN (
           SELECT candidate_id FROM candidate_intake WHERE COLUMNS(*) IS NOT NULL)
       OR verification_status NOT IN ('pending', 'verified', 'tampered', 'not_signed')
), stored AS (
    SELECT candidate_id, job_id, count(*) AS stored_rows, list_distinct(list(offer_hash)) AS held
    FROM hiring_events
    GROUP BY ALL
), sent AS (
    SELECT candidate_id, job_id,
           count(*) FILTER (sound) AS loaded_rows,
           count(*) FILTER (NOT sound) AS rejected_rows,
           list_distinct(list(offer_hash) FILTER (sound)) AS coming
    FROM (SELECT *, batch_id NOT IN (FROM rejected) AS sound FROM event_intake)
    GROUP BY ALL
), failures AS (
    SELECT candidate_id, job_id, count(*) AS failed_checks
    FROM verification_log
    WHERE result = 'FAIL'
    GROUP BY ALL
), compared AS (
    SELECT candidate_id, job_id,
           coalesce(stored_rows, 0) AS stored_rows,
           coalesce(loaded_rows, 0) AS loaded_rows,
           coalesce(rejected_rows, 0) AS rejected_rows,
           coalesce(held, []) AS held,
           coalesce(coming, []) AS coming
    FROM stored FULL JOIN sent USING (candidate_id, job_id)
)
SELECT candidate_id, job_id,
       CASE WHEN stored_rows = 0 THEN 'new'
            WHEN loaded_rows = 0 AND rejected_rows > 0 THEN 'rejected'
            WHEN loaded_rows = 0 THEN 'lost'
            WHEN list_has_all(coming, held) THEN 'kept'
            WHEN len(coming) = 0 THEN 'unsealed'
            ELSE 'resealed' END AS effect,
       stored_rows, loaded_rows, rejected_rows,
       coalesce(failed_checks, 0) AS failed_checks,
       len([seal FOR seal IN held IF NOT list_contains(coming, seal)]) AS seals_lost
FROM compared LEFT JOIN failures USING (candidate_id, job_id)
WHERE stored_rows + loaded_rows > 0
