WITH known AS (
    SELECT candidate_id FROM candidates
    UNION
    SELECT candidate_id FROM candidate_intake
    WHERE candidate_id || name || email || job_id || job_title || department IS NOT NULL
)
SELECT 'candidate_intake' AS table_name, row_no AS row_id, column_name, 'not_null' AS rule
FROM candidate_intake UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (candidate_id, name, email, job_id, job_title, department))
WHERE cell IS NULL
UNION ALL
SELECT 'event_intake', row_no, column_name, 'not_null'
FROM event_intake UNPIVOT INCLUDE NULLS (cell FOR column_name IN (candidate_id, job_id))
WHERE cell IS NULL
UNION ALL
SELECT 'candidate_intake', row_no, 'candidate_id', 'primary_key'
FROM candidate_intake i
WHERE candidate_id IN (SELECT candidate_id FROM candidates)
   OR EXISTS (FROM candidate_intake o WHERE o.candidate_id = i.candidate_id AND o.row_no < i.row_no)
UNION ALL
SELECT 'event_intake', row_no, 'verification_status', 'allowed_values'
FROM event_intake
WHERE verification_status NOT IN ('pending', 'verified', 'tampered', 'not_signed')
UNION ALL
SELECT 'hiring_events', event_id, 'verification_status', 'allowed_values'
FROM hiring_events
WHERE verification_status NOT IN ('pending', 'verified', 'tampered', 'not_signed')
UNION ALL
SELECT 'verification_log', log_id, 'result', 'allowed_values'
FROM verification_log
WHERE result NOT IN ('PASS', 'FAIL')
UNION ALL
SELECT 'hiring_events', event_id, 'candidate_id', 'foreign_key'
FROM hiring_events ANTI JOIN candidates USING (candidate_id)
UNION ALL
SELECT 'event_intake', row_no, 'candidate_id', 'foreign_key'
FROM event_intake ANTI JOIN known USING (candidate_id)
WHERE candidate_id IS NOT NULL
