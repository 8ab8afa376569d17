WITH entries AS (
    SELECT verified_at::DATE AS day,
           log_id >> 12 AS segment,
           log_id,
           [log_id::VARCHAR, candidate_id, job_id, verified_at::VARCHAR,
            expected_hash, actual_hash, result, notes] AS fields,
           [coalesce(strlen(field) || ':' || field, '-') FOR field IN fields] AS spelled,
           sha256(array_to_string(spelled, '')) AS entry
    FROM verification_log
    WHERE verified_at IS NULL OR verified_at < TIMESTAMP '2025-04-01'
)
SELECT day,
       segment,
       count(*) AS entries,
       min(log_id) AS first_log_id,
       max(log_id) AS last_log_id,
       sha256(string_agg(entry, '' ORDER BY entry)) AS digest
FROM entries
GROUP BY ALL
