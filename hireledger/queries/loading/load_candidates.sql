SELECT * FROM candidates
UNION ALL
SELECT * EXCLUDE (row_no), TIMESTAMP '2025-04-01'
FROM candidate_intake ANTI JOIN candidates USING (candidate_id)
WHERE candidate_id || name || email || job_id || job_title || department IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY candidate_id)
